"""Chat transcripts as training windows with a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import ship_package

START, END = "<|im_start|>", "<|im_end|>"
_OPEN = re.compile(r"<(\\*)\|")
_SHUT = re.compile(r"<\\(\\*)\|")
_WORDS = re.compile(r"\S+")
WINDOWS = ("conv_id long, window long, text string, n_tokens long, n_context int, "
           "loss array<struct<start:int,stop:int>>")
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where there are some already."""
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The exact inverse of ``escape``."""
    return _SHUT.sub(r"<\1|", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _tokens(role: str, text: str) -> int:
    """Tokens of a turn, estimated as its words and the four marks around it."""
    return sum(1 for _ in _WORDS.finditer(text)) + 4


class _Windows:
    """Builds the windows of one conversation as its turns arrive, holding one window at most."""

    def __init__(self, conv, budget: int, history: int):
        self.conv, self.budget, self.history = conv, budget, history
        self.system: tuple | None = None
        self.turns: list[tuple] = []
        self.context = self.number = 0
        self.total = 0  # prefix sum of the tokens of all turns so far
        self.start = 0  # value of the prefix sum where the window begins, context included

    def add(self, role: str, text: str) -> Iterator[tuple]:
        size = _tokens(role, text)
        if len(self.turns) > self.context and self.total + size - self.start > self.budget:
            yield self.close()
            self.carry(size)
        if role == "system" and not self.turns and self.number == 0:
            self.system = (role, text, size)
        self.turns.append((role, text, size))
        self.total += size

    def carry(self, coming: int) -> None:
        """Open the next window with the system turn and the latest turns that fit beside the coming one."""
        kept: deque[tuple] = deque()
        room = min(self.history, self.budget - coming - (self.system[2] if self.system else 0))
        for turn in reversed(self.turns):
            if turn is self.system or (room := room - turn[2]) < 0:
                break
            kept.appendleft(turn)
        if self.system:
            kept.appendleft(self.system)
        self.turns, self.context = list(kept), len(kept)
        self.start = self.total - sum(t[2] for t in kept)

    def close(self) -> tuple:
        parts, loss, at = [], [], 0
        for i, (role, text, _) in enumerate(self.turns):
            head, body = f"{START}{_role(role)}\n", escape(text)
            if role == "assistant" and i >= self.context:
                loss.append({"start": at + len(head), "stop": at + len(head) + len(body)})
            parts.append(f"{head}{body}{END}\n")
            at += len(parts[-1])
        self.number += 1
        return (self.conv, self.number - 1, "".join(parts), self.total - self.start, self.context, loss)


def format_windows(conversations: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Training windows of every conversation: ``conv_id``, ``turn``, ``role`` and ``text`` rows in turn order.

    Prefix sums of the turns' tokens decide where a window ends, always between
    turns. Each later window starts with the system turn, if the conversation
    opened with one, and with the latest turns worth up to ``history`` tokens;
    what is repeated carries no loss, so every assistant text is learned once. A
    turn larger than ``budget`` gets a window of its own and is kept whole.

    Returns ``conv_id``, ``window`` from 0, the ``text`` in which turns are
    marked and control strings inside texts are escaped, ``n_tokens``,
    ``n_context`` (repeated turns at its start) and ``loss``, the code-point
    ranges to learn. Null roles and texts are empty; null turns come last; equal
    turn numbers are ordered by role and text; rows with a null ``conv_id`` form
    one conversation. An empty table gives an empty result. Turns stream through
    a task in order, so a very long conversation needs no more memory.
    """
    ship_package(conversations.sparkSession)
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for batch in batches:
            out = []
            for conv, role, text in zip(batch["conv_id"].tolist(), batch["role"], batch["text"]):
                conv = None if conv is None else int(conv)
                if now is None or now.conv != conv:
                    if now is not None:
                        out.append(now.close())
                    now = _Windows(conv, budget, history)
                out.extend(now.add(role, text))
            yield _frame(out)
        if now is not None:
            yield _frame([now.close()])

    return (rows.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
            .withColumn("conv_id", F.col("conv_id").cast("string")).mapInPandas(run, WINDOWS))


def _frame(rows: list[tuple], columns: str = "conv_id window text n_tokens n_context loss") -> pd.DataFrame:
    """A batch of results. Ids pass as exact integers; beside a null, pandas would otherwise make them floats."""
    names = columns.split()
    frame = pd.DataFrame([r[1:] for r in rows], columns=names[1:])
    frame.insert(0, names[0], pd.array([r[0] for r in rows], dtype="Int64"))
    return frame


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted window, unescaped: role and text."""
    turns = []
    for part in text.split(START)[1:]:
        role, _, body = part[: -len(END) - 1].partition("\n")
        turns.append((_read_role(role), unescape(body)))
    return turns


def read_back(windows: DataFrame) -> DataFrame:
    """What training windows hold of every conversation, read from the formatted text alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` over role, line break, text
    and line break of each turn, ``loss_chars`` and ``loss_sha256`` over all text
    under the loss mask, unescaped, and ``formatted_chars``. Digests grow window by
    window, so a long conversation needs no more memory than one window.
    """
    ship_package(windows.sparkSession)

    names = " ".join(c.split()[0] for c in DIGESTS.split(", "))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None

        def result() -> tuple:
            turns, every, chars, loss, size = state
            return now[0], turns, every.hexdigest(), chars, loss.hexdigest(), size

        for batch in batches:
            out = []
            for conv, text, context, spans in zip(batch["conv_id"].tolist(), batch["text"], batch["n_context"], batch["loss"]):
                conv = None if conv is None else int(conv)
                if now != (conv,):
                    if now is not None:
                        out.append(result())
                    now, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text)[context:]:
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for span in spans:
                    learned = unescape(text[span["start"]:span["stop"]])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
            yield _frame(out, names)
        if now is not None:
            yield _frame([result()], names)

    return (windows.select("conv_id", "window", "text", "n_context", "loss").repartition("conv_id")
            .sortWithinPartitions("conv_id", "window").withColumn("conv_id", F.col("conv_id").cast("string"))
            .mapInPandas(run, DIGESTS))

