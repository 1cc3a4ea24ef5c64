"""Exact top-k search by BM25 over sharded inverted indexes with block-max pruning."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.text import WORD_PATTERN, counted_words, small_batches, utf8, word_count
from gridlens.session import ship_package

K1, B = 1.2, 0.75
BLOCK = 64  # texts of similar length that share one upper bound per common word
COMMON = 8  # a word is common if more than one text in so many has it
DIGITS = 9  # of a score, so that equal texts tie whatever order their words are summed in


class Index:
    """Inverted index of one shard's texts, ordered by length.

    ``words`` numbers the shard's words and ``lists`` are the texts in these
    numbers. Rarer words keep posting lists. A common word keeps its share for
    every text and the largest share of each block of texts; these rows have at
    most ``COMMON`` times as many cells as there are postings.
    """

    def __init__(self, ids: list[int], lists: list[np.ndarray], words: dict[bytes, int], mean_length: float):
        order = np.argsort([len(x) for x in lists], kind="stable")
        self.ids, self.words, n = np.array(ids, np.int64)[order], words, len(lists)
        length = np.array([len(lists[i]) for i in order], np.int64)
        word = np.concatenate([lists[i] for i in order]).astype(np.int64)
        keys, tf = np.unique(word * n + np.repeat(np.arange(n), length), return_counts=True)
        word, self.text = np.divmod(keys, n)
        self.share = tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[self.text] / mean_length))
        texts = np.bincount(word, minlength=len(words))
        self.start = np.concatenate([[0], np.cumsum(texts)])
        common = np.flatnonzero(texts * COMMON > n)
        self.row = np.full(len(words), -1)
        self.row[common] = np.arange(len(common))
        self.common = np.zeros((len(common), n))
        for row, w in zip(self.common, common):
            at = slice(self.start[w], self.start[w + 1])
            row[self.text[at]] = self.share[at]
        self.most = np.maximum.reduceat(self.common, np.arange(0, n, BLOCK), axis=1)
        self.block = np.arange(n) // BLOCK

    def contenders(self, words: np.ndarray, idf: np.ndarray, k: int, query: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The texts that may be among the ``k`` best, and their scores.

        Rare words are summed first. What the common words can still add to a text
        is bounded by its block's largest shares. The full scores of the texts that
        lead so far give a k-th score, which rules out every text whose bound is
        lower. More common words are summed only while many texts are left.
        """
        n, row = len(self.ids), self.row[words]
        rare = row < 0
        first, stop = self.start[words[rare]], self.start[words[rare] + 1]
        lists = [slice(a, b) for a, b in zip(first.tolist(), stop.tolist())]
        part = np.zeros(n)
        if lists:
            share = np.concatenate([self.share[x] for x in lists]) * np.repeat(idf[rare], stop - first)
            part += np.bincount(np.concatenate([self.text[x] for x in lists]), share, n)
        part[self.ids == query] = -np.inf
        left, weight = row[~rare], idf[~rare]
        order = np.argsort(-weight * self.most[left].max(axis=1))
        left, weight = left[order], weight[order]
        step = 1 + len(left) // 6
        while True:
            least = 0.0
            if n > k:
                lead = np.argpartition(part, -min(n, 4 * k))[-min(n, 4 * k):]
                full = part[lead] + weight @ self.common[left[:, None], lead]
                least = max(0.0, np.partition(full, -k)[-k] - 10.0 ** -DIGITS)
            bound = part + (weight @ self.most[left])[self.block]
            open_ = np.flatnonzero((bound >= least) & (bound > 0))
            if len(open_) * 32 <= n or not len(left):
                return open_, part[open_] + weight @ self.common[left[:, None], open_]
            for row, w in zip(left[:step], weight):
                part += w * self.common[row]
            left, weight = left[step:], weight[step:]

    def search(self, words: np.ndarray, idf: np.ndarray, k: int, query: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best texts other than those of id ``query``; ties go to the smaller id."""
        texts, scores = self.contenders(words, idf, k, query)
        scores = np.round(scores, DIGITS)
        kept = scores > 0
        if kept.sum() > k:
            kept &= scores >= np.partition(scores, -k)[-k]
        ids, scores = self.ids[texts[kept]], scores[kept]
        best = np.lexsort((ids, -scores))[:k]
        return ids[best], scores[best]

    def answer(self, packed: bytes, k: int) -> pa.RecordBatch:
        """Search for every query of a packed block."""
        block = pa.ipc.open_stream(packed).read_next_batch()
        queries, sizes, terms, idf = (block[c].flatten().to_numpy() for c in ("queries", "sizes", "terms", "idf"))
        number = np.array([self.words.get(w, -1) for w in block["words"].flatten().to_pylist()], np.int64)
        found = []
        for query, own in zip(queries.tolist(), np.split(terms, np.cumsum(sizes)[:-1])):
            own = own[number[own] >= 0]
            ids, scores = self.search(number[own], idf[own], k, query)
            found.append((np.full(len(ids), query), ids, scores))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "doc_id", "score"])


def _pack(terms: pa.Table) -> pa.Table:
    """A block of queries as one compressed value that names each of its words once."""
    terms = terms.sort_by([("id", "ascending"), ("word", "ascending")])
    words = terms["word"].combine_chunks().dictionary_encode()
    idf = np.zeros(len(words.dictionary))
    idf[words.indices.to_numpy()] = terms["idf"].to_numpy()
    queries, sizes = np.unique(terms["id"].to_numpy(), return_counts=True)
    columns = {"queries": queries, "sizes": sizes, "terms": words.indices, "words": words.dictionary, "idf": idf}
    block = pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(c)], pa.array(c)) for c in columns.values()],
                                       names=list(columns))
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(block)
    return pa.table({"ask": terms["ask"][:1], "text": pa.array([out.getvalue().to_pybytes()], pa.binary())})


def search(docs: DataFrame, is_query: Column, k: int = 10, shard: int = 8_000_000, ask_block: int = 4096,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` other texts of highest BM25 score for every text that ``is_query`` picks.

    All distinct words of a query's whole text count once each. Document
    frequencies, the number of texts and their mean length are those of the whole
    table, so that scores from different shards compare and the best of all
    shards' results are the exact answer. A shard holds texts of about ``shard``
    words and is indexed once; the queries pass it in blocks of about ``ask_block``.
    Work grows with the number of queries times shards, which is the nature of an
    exhaustive exact search.

    Returns ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``, rounded to nine
    decimals; ties go to the smaller id, and no row of the query's own id is
    returned. Texts that share no word with a query are not returned, so blank
    and null ones never are. Rows without an id take no part; rows that repeat
    an id are ranked each on its own. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(is_query, F.lit(False)).alias("q")).where("id is not null")
    texts, words, asked = rows.agg(F.count("*"), F.sum(word_count(F.col("text"))), F.count_if("q")).first()
    result = "query_id long, doc_id long, score double"
    if not words or not asked:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    mean, shards, asks = words / texts, -(-(words + texts) // shard), -(-asked // ask_block)

    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    own_words = F.array_distinct(F.regexp_extract_all(lower, F.lit(f"({WORD_PATTERN})"), F.lit(1)))
    terms = (rows.where("q").select("id", F.explode(own_words).alias("word"))
             .select("id", F.col("word").cast("binary")).distinct())
    idf = F.log(1 + (texts - F.col("n") + 0.5) / (F.col("n") + 0.5))
    queries = (terms.join(counted_words(rows, once_per_text=True), "word")
               .select(F.pmod(F.xxhash64("id"), F.lit(asks)).cast("int").alias("ask"), "id", "word", idf.alias("idf"))
               .groupBy("ask").applyInArrow(_pack, "ask int, text binary"))

    # Each shard reads its texts first, then every block of queries.
    stored = rows.select(F.pmod(F.xxhash64("id", "text"), F.lit(shards)).cast("int").alias("shard"),
                         F.lit(-1).alias("ask"), "id", F.col("text").cast("binary").alias("text"))
    wanted = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "ask",
                            F.lit(0).cast("long").alias("id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = index = None
        for batch in small_batches(batches):
            for place, ask, doc, text in zip(*(batch.column(i).to_pylist() for i in range(3)), utf8(batch.column(3))):
                if place != now:
                    now, index, ids, lists = place, None, [], []
                    numbers = defaultdict(count().__next__)
                if ask < 0:
                    tokens = text.lower().split()
                    ids.append(doc)
                    lists.append(np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens)))
                elif ids:
                    index = index or Index(ids, lists, numbers, mean)
                    lists = []
                    yield index.answer(text, k)

    found = (stored.unionByName(wanted).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "ask")
             .mapInArrow(run, result))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))
