"""Word splitting shared by the text operators.

A word is a run of bytes other than space and the controls 0x09 to 0x0D.
``bytes.split`` and ``bytes.lower`` follow exactly this rule on UTF-8 (they
leave every non-ASCII byte alone), so workers handle words as bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that few long texts are held as Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def counted_words(docs: DataFrame, text_col: str = "text", once_per_text: bool = False,
                  held: int = 300_000) -> DataFrame:
    """How often each lower-cased (A-Z) word occurs in all texts: ``word`` (bytes) and ``n``.

    With ``once_per_text`` it counts texts instead. Tasks sum what they read,
    in tables of about ``held`` words, before anything is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                             names=["word", "n"])
            counts.clear()
            return out

        for batch in small_batches(batches):
            for text in utf8(batch.column(0)):
                words = text.lower().split()
                counts.update(set(words) if once_per_text else words)
                if len(counts) > held:
                    yield flush()
        yield flush()

    return docs.select(text_col).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
