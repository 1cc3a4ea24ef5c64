"""Language-model scores from a hashed maximum-entropy model with class-factored softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import isqrt
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.text import counted_words, small_batches, utf8
from gridlens.session import materialize, ship_package

CLASSES = 32  # classes of frequent words
SPELLED = 32  # classes of all other words, by their first letters
BATCH = 4096
LARGEST = 20.0  # of a weight
END = b"\n"  # no word holds a line break, so it can stand for the end of a text


def table_sizes(tokens: int) -> tuple[int, int, int]:
    """Words in a class of frequent words, hashed context words, and hashed pairs of a class with one.

    All grow with the ``tokens`` learned from. The weights take about 5 KB times
    ``tokens ** 0.4``: 8 MB for a hundred million tokens, 1 GB for twenty trillion.
    """
    slots = 2 + int(tokens ** 0.25 / 2)
    contexts = 4 * SPELLED + int(5 * tokens ** 0.4)
    return slots, contexts, 128 * contexts // slots


def spelled_class(word: bytes) -> int:
    """The class of a less frequent word, from its first letters."""
    return CLASSES + crc32(word[:3]) % SPELLED


@dataclass
class Vocabulary:
    """The most frequent words with their counts, most frequent first, and corpus totals."""

    words: dict[bytes, int]
    counts: np.ndarray
    total: int
    distinct: int
    class_total: np.ndarray  # tokens in each spelled class
    class_distinct: np.ndarray

    def __post_init__(self) -> None:
        self.slots, self.contexts, self.pairs = table_sizes(self.total)
        n, half = len(self.words), self.contexts // 2
        number = np.arange(n)
        spelled = np.fromiter(map(spelled_class, self.words), np.int64, n)
        frequent = number < CLASSES * self.slots
        # Ranks are dealt out in turn, so that every class has frequent and rarer words.
        self.word_class = np.where(frequent, number % CLASSES, spelled)
        folded = half + (number * 2654435761 >> 7) % (half - SPELLED)
        self.context = np.where(number < half, number, folded)

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Word numbers (-1 if not among the frequent), classes, features and the other words."""
        tokens = text.lower().split()
        tokens.append(END)
        number = np.fromiter(map(self.words.get, tokens, repeat(-1)), np.int64, len(tokens))
        kind, context = self.word_class[number], self.context[number]
        rare = np.flatnonzero(number < 0)
        others = [tokens[i] for i in rare.tolist()]
        kind[rare] = spelled = np.fromiter(map(spelled_class, others), np.int64, len(others))
        context[rare] = self.contexts - 1 - (spelled - CLASSES)
        return number, kind, self.features(context), others

    def features(self, context: np.ndarray) -> np.ndarray:
        """Hashed features of every position: the bigram's and the skip-gram's context word."""
        one = np.concatenate([[0], context[:-1]])
        two = np.concatenate([[0, 0], context])[: len(context)]
        return np.stack([one, self.contexts + two])

    def inner(self, kind: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """Hashed features of a word in its class."""
        return (kind * 7919 + feature * 104729) % self.pairs


class Model:
    """Weights of both softmax layers; features are the last word and, skipping it, the one before."""

    def __init__(self, vocabulary: Vocabulary):
        kinds, slots = CLASSES + SPELLED, vocabulary.slots
        mass = np.zeros(kinds)
        np.add.at(mass, vocabulary.word_class, vocabulary.counts * (np.arange(len(vocabulary.counts)) < CLASSES * slots))
        mass[CLASSES:] = vocabulary.class_total
        inner = np.zeros(CLASSES * slots)
        inner[: min(len(inner), len(vocabulary.counts))] = vocabulary.counts[: len(inner)]
        # Both layers start from the plain frequencies.
        mass, inner = (mass + 1) / (mass + 1).sum(), inner.reshape(slots, CLASSES).T + 0.1
        self.parts = [np.log(mass).astype(np.float32)[None], np.zeros((2 * vocabulary.contexts, kinds), np.float32),
                      np.log(inner / inner.sum(1, keepdims=True)).astype(np.float32),
                      np.zeros((vocabulary.pairs, slots), np.float32)]


def _softmax(start: np.ndarray, weights: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    """Probabilities per position. Start values are at most 0 and weights at most LARGEST, so nothing overflows."""
    x = weights[features[0]]
    for f in features[1:]:
        x += weights[f]
    x += start
    np.exp(x, out=x)
    x /= x.sum(1, keepdims=True)
    return x


def _log10(start: np.ndarray, weights: np.ndarray, features: list[np.ndarray], target: np.ndarray) -> np.ndarray:
    """Log10 probability of every position's target."""
    x = weights[features[0]]
    for f in features[1:]:
        x += weights[f]
    x += start
    own = x[np.arange(len(x)), target]
    np.exp(x, out=x)
    return (own - np.log(x @ np.ones(x.shape[1], np.float32))) / np.log(10)


def _sums(rows: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Sum of each run of ``count`` rows from ``first``: short runs together, the rest of long ones apart."""
    out = rows[first]
    for i in range(1, 8):
        longer = np.flatnonzero(count > i)
        if not len(longer):
            return out
        out[longer] += rows[first[longer] + i]
    for r in np.flatnonzero(count > 8).tolist():
        out[r] += rows[first[r] + 8:first[r] + count[r]].sum(0)
    return out


def _learn(p: np.ndarray, target: np.ndarray, weights: np.ndarray, seen: np.ndarray, features: list[np.ndarray],
           rate: float) -> None:
    """One gradient step of a batch for every kind of feature; a feature's steps shrink with what it has seen."""
    p[np.arange(len(p)), target] -= 1
    for feature in features:
        order = np.argsort(feature, kind="stable")
        rows, first = np.unique(feature[order], return_index=True)
        step = _sums(p[order], first, np.diff(first, append=len(order)))
        seen[rows] += np.einsum("ij,ij->i", step, step)
        step *= (rate / np.sqrt(seen[rows] + 1.0)).astype(np.float32)[:, None]
        weights[rows] = np.clip(weights[rows] - step, -LARGEST, LARGEST)


def _batches(texts: Iterator[bytes], vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, ...]]:
    """Positions of many texts, gathered into batches."""
    held, size = [], 0
    for text in texts:
        number, kind, features, _ = vocabulary.read(text)
        for at in range(0, len(number), BATCH):
            held.append((number[at:at + BATCH], kind[at:at + BATCH], features[:, at:at + BATCH]))
            size += len(held[-1][0])
            if size >= BATCH:
                yield tuple(np.concatenate(x, axis=-1) for x in zip(*held))
                held, size = [], 0
    if held:
        yield tuple(np.concatenate(x, axis=-1) for x in zip(*held))


def _round(docs: DataFrame, shared, rate: float) -> list[np.ndarray]:
    """Gradient updates over all of ``docs``: every task starts from the shared weights, and their results are averaged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, parts = shared.value
        class_start, class_weights, word_start, word_weights = (p.copy() for p in parts)
        seen_class, seen_word = np.zeros(len(class_weights)), np.zeros(len(word_weights))
        texts = (t for b in small_batches(batches) for t in utf8(b.column(0)))
        tokens = 0
        for number, kind, features in _batches(texts, vocabulary):
            tokens += len(number)
            features = list(features)
            _learn(_softmax(class_start, class_weights, features), kind, class_weights, seen_class, features, rate)
            known = kind < CLASSES
            k, inner = kind[known], [vocabulary.inner(kind[known], f[known]) for f in features]
            if len(k):
                _learn(_softmax(word_start[k], word_weights, inner), number[known] // CLASSES, word_weights, seen_word,
                       inner, rate)
        if tokens:
            # Tasks are summed in groups that grow with the square root of their number, and so are the groups.
            group = isqrt(TaskContext.get().partitionId())
            for layer, (weights, old) in enumerate(((class_weights, parts[1]), (word_weights, parts[3]))):
                for row in range(0, len(weights), 1024):
                    change = (weights[row:row + 1024] - old[row:row + 1024]).astype(np.float16)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([layer]), pa.array([row]), pa.array([group]), pa.array([float(tokens)]),
                         pa.array([change.tobytes()])], names=["layer", "row", "salt", "tokens", "change"])

    def mean(group: pd.DataFrame) -> pd.DataFrame:
        tokens = group["tokens"].sum()
        change = sum(np.frombuffer(c, np.float16).astype(float) * (n / tokens) for c, n in zip(group["change"], group["tokens"]))
        return group.head(1).assign(tokens=tokens, change=[change.astype(np.float16).tobytes()])

    schema = "layer long, row long, salt long, tokens double, change binary"
    changes = docs.select("text").mapInArrow(run, schema)
    changes = changes.groupBy("layer", "row", "salt").applyInPandas(mean, schema)
    changes = changes.groupBy("layer", "row").applyInPandas(mean, schema).toPandas()
    parts = [p.copy() for p in shared.value[1]]
    for r in changes.itertuples():
        weights = parts[1 + 2 * r.layer]
        weights[r.row:r.row + 1024] += np.frombuffer(r.change, np.float16).reshape(-1, weights.shape[1])
    return parts


def _commonest(counts: DataFrame, most: int) -> DataFrame:
    """The words above the lowest frequency that keeps them at ``most`` or fewer.

    Frequencies are compared in sixteenths of a power of two, so that the driver
    sees a few hundred sums instead of sorted words from every task.
    """
    level = F.floor(16 * F.log2("n"))
    sums = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    held, least = 0, 1 << 20
    for row in sums:
        held += row["count"]
        if held > most:
            break
        least = row["level"]
    return counts.where(level >= least)


def score(docs: DataFrame, learn_from: Column, frequent: int = 150_000, rounds: int = 2, rate: float = 0.3,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model learned from the rows that ``learn_from`` picks.

    A token is a lower-cased word or the end of a text. The model first gives the
    probability of a token's class, then of the token in its class; both depend
    on the two words before it. Frequent words share small classes whose inner
    probabilities are learned too; in the others, set by spelling, a word counts
    by its frequency. The numbers of contexts, of pairs and of words whose inner
    probabilities are learned grow with the tokens (see ``table_sizes``). All chosen texts are learned from: each of ``rounds`` parts
    of them makes one distributed pass of gradient updates. Workers hold the
    ``frequent`` commonest words; counts of the others are joined.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in the chosen
    texts), ``train_tokens`` (tokens in these), ``base_score`` (the same sum for
    add-one word frequencies without context) and ``score``. A null or blank text
    is one end token. Rows that repeat an id are scored each on its own. With
    nothing to learn from every word is unknown; an empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(learn_from, F.lit(False)).alias("learn"))
    train = rows.where("learn")
    ends = train.count()
    spelled = (F.crc32(F.substring("word", 1, 3)) % SPELLED).cast("int")
    counts = materialize(counted_words(train).withColumn("spelled", spelled))
    top = _commonest(counts, frequent).toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words = [END, *map(bytes, top["word"])]
    many = np.concatenate([[ends], top["n"].to_numpy(np.int64)]).astype(np.int64)
    sums = counts.groupBy("spelled").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas().set_index("spelled")
    sums = sums.reindex(range(SPELLED), fill_value=0)
    total, distinct = int(sums["n"].sum()) + ends, int(sums["v"].sum()) + bool(ends)
    learned = top[["spelled", "n"]][: CLASSES * table_sizes(total)[0] - 1]
    inner = learned.groupby("spelled")["n"].agg(["sum", "count"]).reindex(range(SPELLED), fill_value=0)
    vocabulary = Vocabulary({w: i for i, w in enumerate(words)}, many, total, distinct,
                            (sums["n"] - inner["sum"]).to_numpy(float), (sums["v"] - inner["count"]).to_numpy(float))
    parts = Model(vocabulary).parts
    for r in range(rounds if ends else 0):
        part = train.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == r)
        parts = _round(part, spark.sparkContext.broadcast((vocabulary, parts)), rate)
    shared = spark.sparkContext.broadcast((vocabulary, parts))
    base = float(np.log10(total + distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, (class_start, class_weights, word_start, word_weights) = shared.value
        log_count = np.log10(v.counts + 1.0)
        log_class = np.log10(v.class_total + v.class_distinct + 1)
        for batch in small_batches(batches, 64):
            read = [v.read(text) for text in utf8(batch.column(1))]
            number, kind, features = (np.concatenate(x, axis=-1) for x in list(zip(*read))[:3])
            log = np.zeros(len(number))
            for at in range(0, len(number), BATCH):
                n, k, f = number[at:at + BATCH], kind[at:at + BATCH], list(features[:, at:at + BATCH])
                here = log[at:at + BATCH]
                here += _log10(class_start, class_weights, f, k)
                known = k < CLASSES
                kk = k[known]
                here[known] += _log10(word_start[kk], word_weights, [v.inner(kk, x[known]) for x in f], n[known] // CLASSES)
                here[~known] -= log_class[k[~known] - CLASSES]
                here[~known & (n >= 0)] += log_count[n[~known & (n >= 0)]]
            size = np.array([len(x[0]) for x in read])
            first = np.cumsum(size) - size
            held = number >= 0
            seen = np.add.reduceat(held & (v.counts[number] > 0), first, dtype=np.int64)
            plain = np.add.reduceat(np.where(held, log_count[number], 0.0), first) - base * size
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size), pa.array(seen), pa.array(plain), pa.array(np.add.reduceat(log, first)),
                 pa.array([x[3] for x in read], pa.list_(pa.binary()))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score", "others"])

    scored = rows.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double, others array<binary>")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.explode("others").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return (scored.drop("others").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
                    (F.col("score") + more).alias("score")))
