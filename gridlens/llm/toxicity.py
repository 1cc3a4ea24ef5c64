"""Toxicity of whole texts by a weighted finite-state grammar over clauses.

Transducers for insults, targets, threats, reported speech and negation are composed into one, which
reads a clause's words and sums the weights of the arcs it takes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.session import materialize, ship_package

# Function words of the grammar's transducers in English, German, French and Spanish.
TARGETS = """you your yours you're u he she they them him her these those
du dich dir dein deine ihr euch sie tu toi te vous votre ton ta il elle ils eux
usted ustedes vosotros él ella ellos""".split()
NEGATIONS = """not no never isn't aren't don't without nicht kein keine nie ohne
ne pas jamais aucun sans nunca sin ni""".split()
REPORTS = """said says wrote called calls quote quoted sagte sagt schrieb nannte
dit disait écrit appelé dijo dice escribió llamó""".split()
THREATS = """kill hurt destroy beat murder töten umbringen schlagen zerstören tuer
frapper détruire matar golpear destruir""".split()
# Insults known before any label is seen.
INSULTS = "idiot moron stupid scum worthless pathetic".split()

#: Prefixes by which invented or inflected words can share one lexicon entry.
STEMS = (4, 5, 6)
#: What the arcs of the transducers can weigh, with the weights known before any label is seen.
WEIGHTS = {"insult": 4.0, "aimed insult": 1.0, "threat": 3.0, "reported insult": -2.0, "negated insult": -2.0,
           "reported threat": -2.5, "negated threat": -2.5}
_PRIOR = np.array(list(WEIGHTS.values()))

# Each transducer reads the marks of a clause from left to right. An arc leads from a state and a mark to the next
# state, the mark that the next transducer reads ("" for none) and the weight gained; None ends the path. Marks
# without an arc are handed on as they are. The first insult and the first threat of a clause speak for it.
INSULT_ARCS = {("", "insult"): ("met", "insult", "insult"), ("met", "insult"): ("met", "", "")}
# Whether a clause is aimed at someone may show only after the insult, so both readings are followed from the start;
# "aimed?" is accepted once a target came and "free" if none did. A threat aimed at nobody ("kill time") is none.
TARGET_ARCS = {("aimed?", "target"): ("aimed", "target", ""), ("free", "target"): None,
               ("aimed?", "insult"): ("aimed?", "insult", "aimed insult"), ("aimed", "insult"): ("aimed", "insult", "aimed insult"),
               ("free", "threat"): ("free", "", "")}
THREAT_ARCS = {("", "threat"): ("met", "threat", "threat"), ("met", "threat"): ("met", "", "")}
REPORT_ARCS = {("", "report"): ("said", "report", ""), ("said", "insult"): ("said", "", "reported insult"),
               ("said", "threat"): ("said", "", "reported threat")}
NEGATION_ARCS = {("", "negation"): ("not", "negation", ""), ("not", "insult"): ("not", "", "negated insult"),
                 ("not", "threat"): ("not", "", "negated threat")}
CHAIN = [INSULT_ARCS, TARGET_ARCS, THREAT_ARCS, REPORT_ARCS, NEGATION_ARCS]
STARTS = [("", "free", "", "", ""), ("", "aimed?", "", "", "")]


def compose(chain: list[dict], starts: list[tuple], marks: list[str]) -> dict:
    """One transducer that does what ``chain`` does in turn; its states are tuples of theirs.

    Its arcs lead from a state and a mark to the next state and the positions of all weights gained.
    """
    arcs: dict = {}
    todo, names = list(starts), list(WEIGHTS)
    while todo:
        state = todo.pop()
        for mark in marks:
            after, gained, read = [], [], mark
            for part, inner in zip(chain, state):
                arc = part.get((inner, read), (inner, read, ""))
                if arc is None:
                    break
                inner, read, weight = arc
                after.append(inner)
                gained += [names.index(weight)] if weight else []
            else:
                arcs[state, mark] = tuple(after), gained
        todo += {s for s, _ in arcs.values()} - {s for s, _ in arcs} - set(todo)
    return arcs


_MARKS = {w: mark for mark, words in [("threat", THREATS), ("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS)]
          for w in words}
_ARCS = compose(CHAIN, STARTS, ["insult", "threat", "report", "negation", "target"])
_CLAUSE = re.compile(r"[.!?;:\n|]+")
_WORD = re.compile(r"\w+(?:['’]\w+)?")


@dataclass
class Grammar:
    """Lexicon of insults (whole words and stems) and the weights of the transducers' arcs."""

    words: frozenset[str] = frozenset(INSULTS)
    stems: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: _PRIOR.copy())
    bias: float = -2.5

    def __post_init__(self) -> None:
        whole = [re.escape(w) + r"\b" for w in sorted(self.words | set(THREATS))]
        self._hits = re.compile(rf"(?<!\w)(?:{'|'.join(whole + [re.escape(s) for s in sorted(self.stems)])})")

    def mark(self, word: str) -> str | None:
        """What ``word`` is to the transducers; function words are never insults."""
        known = _MARKS.get(word)
        insult = known in (None, "threat") and (word in self.words or any(word[:n] in self.stems for n in STEMS))
        return "insult" if insult else known

    def clause(self, words: list[str]) -> list[int]:
        """Positions of the weights that a clause gains on the path that the composed transducer accepts."""
        marks = [m for m in map(self.mark, words) if m]
        for state in STARTS:
            gained: list[int] = []
            for mark in marks:
                state, more = _ARCS.get((state, mark), (None, []))
                gained += more
            if state and state[1] != "aimed?":
                return gained
        return []

    def features(self, text: str) -> np.ndarray:
        """How often the clauses of the whole text gain each weight."""
        counts = np.zeros(len(WEIGHTS))
        low, after = text.lower(), 0
        while hit := self._hits.search(low, after):
            stop = _CLAUSE.search(low, hit.end())
            stop = stop.start() if stop else len(low)
            start = max(low.rfind(c, after, hit.start()) for c in ".!?;:\n|") + 1 or after
            np.add.at(counts, self.clause(_WORD.findall(low[start:stop])), 1)
            after = max(stop, hit.end())
        return counts

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Probability from the weights gained; the first clause that gains a weight counts most."""
        return 1 / (1 + np.exp(-(np.log2(1 + counts) @ self.weights + self.bias)))


def _lexicon(labelled: DataFrame, least: int) -> tuple[set[str], set[str]]:
    """Words and stems that toxic texts share and clean ones lack.

    Spark counts every word and stem per label and keeps those that clean texts practically never
    use. Of them the driver, which gets no more than the labelled texts hold, picks few that cover the
    toxic texts, each text up to three times, so that chance words of repeated texts stay out.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}_]+)"), F.lit(1)))

    def stems(n: int) -> Column:
        longer = F.filter("w", lambda x: F.length(x) > n)
        return F.transform(longer, lambda x: F.concat(F.substring(x, 1, n), F.lit("*")))

    found = (labelled.withColumn("w", words)
             .select("doc_id", "toxic", F.explode(F.array_distinct(F.concat("w", *map(stems, STEMS)))).alias("term"))
             .groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"),
                                  F.collect_set(F.when(F.col("toxic") == 1, F.col("doc_id"))).alias("docs"))
             .where((F.col("bad") >= least) & (F.col("good") * 50 <= F.col("bad"))).select("term", "docs").toPandas())
    cover = dict(zip(found["term"], found["docs"]))
    need = {d: 3 for docs in cover.values() for d in docs}
    picked: list[str] = []
    # Prefer wide cover; of equals the longer entry, which is the more specific. What an entry adds only ever falls, so
    # one that still adds what it did when it was queued is the best of all.
    queue = [(-len(cover[t]), i, t) for i, t in enumerate(sorted(cover, key=lambda t: (len(t), t), reverse=True))]
    heapify(queue)
    while queue:
        gain, place, term = heappop(queue)
        stem = term.rstrip("*")
        adds = sum(need[d] > 0 for d in cover[term])
        if adds < least or any(stem.startswith(p) or p.startswith(stem) for p in (x.rstrip("*") for x in picked)):
            continue
        if adds < -gain:
            heappush(queue, (-adds, place, term))
            continue
        picked.append(term)
        for d in cover[term]:
            need[d] -= 1
    return {t for t in picked if t[-1] != "*"}, {t[:-1] for t in picked if t[-1] == "*"}


def _allowed(weights: np.ndarray) -> np.ndarray:
    """Insults and threats never speak for a text, and being reported or negated takes away no more than they add."""
    insult, aimed, threat = np.maximum(weights[:3], 0)
    return np.array([insult, aimed, threat, *np.clip(weights[3:], [-insult, -insult, -threat, -threat], 0)])


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = 12_000, least: int = 3,
        rounds: int = 300) -> Grammar:
    """Learn a grammar from the texts that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    At most ``max_texts`` labelled texts are used, chosen by a hash of the id;
    rows without text or label are left out. The insult lexicon comes from them,
    as do the weights, by logistic regression that starts from and
    leans towards the built-in ones. Texts that repeat an id share its label, and a label given twice counts as
    toxic if either says so. Without any labelled text the built-in grammar is returned.
    """
    ship_package(docs.sparkSession)
    marked = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    rows = materialize(docs.select(F.col("doc_id").cast("long"), "text").where("text is not null").join(chosen, "doc_id"))
    words, stems = _lexicon(rows, least)
    grammar = Grammar(frozenset(INSULTS) | words, frozenset(stems))

    counts = rows.select("toxic", _features(F.col("text"), grammar).alias("x")).toPandas()
    if not len(counts):
        return grammar
    x = np.log2(1 + np.stack(counts["x"].to_numpy()))
    y = counts["toxic"].to_numpy(float)
    w, b = grammar.weights.copy(), grammar.bias
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-(x @ w + b))) - y
        w = _allowed(w - 2.0 * (error @ x / len(y) + 1e-3 * (w - _PRIOR)))
        b -= 2.0 * error.mean()
    return Grammar(grammar.words, grammar.stems, w, min(b, -1.0))


def _features(text: Column, grammar: Grammar) -> Column:
    @F.pandas_udf("array<double>")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([grammar.features(t or "") for t in texts])
    return run(text)


def score(docs: DataFrame, grammar: Grammar, text_col: str = "text", out_col: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` and ``out_col``, the toxicity from 0 to 1 of the whole text.

    Null and empty texts match no clause and get the lowest score. A column of
    the same name is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(grammar.score(np.array([grammar.features(t or "") for t in part]).reshape(-1, len(WEIGHTS))))

    return docs.withColumn(out_col, run(F.col(text_col)))
