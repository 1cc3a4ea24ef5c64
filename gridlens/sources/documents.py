"""Document files turned into text with a caller's page extractor."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.session import ship_package

PAGE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
])


def extract_pages(files: DataFrame, extractor: Callable[[bytes], list[str]], id_col: str = "file_id",
                  content_col: str = "content") -> DataFrame:
    """One row per page: ``doc_id, page`` (1-based), its text, or the extraction error."""
    ship_package(files.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for doc_id, content in zip(pdf[id_col], pdf[content_col]):
                try:
                    pages = extractor(bytes(content) if content is not None else b"")
                    rows += [(doc_id, i + 1, p, None) for i, p in enumerate(pages)] or [(doc_id, 0, None, None)]
                except Exception as exc:
                    rows.append((doc_id, 0, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=["doc_id", "page", "text", "error"])

    return files.select(F.col(id_col), F.col(content_col)).mapInPandas(run, PAGE_SCHEMA)


def extract_documents(files: DataFrame, extractor: Callable[[bytes], list[str]], id_col: str = "file_id",
                      content_col: str = "content") -> DataFrame:
    """Page texts joined with newlines in page order, then stripped: ``doc_id, n_pages, text, error``.

    A document's pages are gathered in one group, bounded by the file's size.
    """
    pages = extract_pages(files, extractor, id_col, content_col)
    ordered = F.array_sort(F.collect_list(F.when(F.col("page") > 0, F.struct("page", "text"))))
    joined = F.array_join(F.transform(ordered, lambda x: x["text"]), "\n")
    return (pages.groupBy("doc_id")
                 .agg(F.count_if(F.col("page") > 0).alias("n_pages"), joined.alias("_t"),
                      F.max("error").alias("error"))
                 .select("doc_id", "n_pages",
                         F.when(F.col("error").isNull(), F.regexp_replace("_t", r"^\s+|\s+$", "")).alias("text"),
                         "error"))
