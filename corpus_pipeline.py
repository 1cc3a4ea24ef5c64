"""From raw documents to token ids: toxicity, near duplicates, source mixture, encoding.

Each stage is ``f(spark, docs, data_dir) -> DataFrame``; its result is written
as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import bpe, jobs, mixture, simhash, toxicity
from gridlens.session import materialize, shared_dir
from gridlens.sources.tables import load


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored key per row, as ids may be null or repeat."""
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.5; null and blank texts stay."""
    labels = load(spark, data_dir, "labels").where(jobs.fold(F.col("doc_id"), 5) != 0)
    scored = toxicity.score(docs, toxicity.fit(docs, labels), out_col="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of the smallest id of every near-duplicate group.

    Rows that repeat an id and its text become one; documents without an id stay,
    and so do different texts under one id.
    """
    keyed = _keyed(docs)
    extra = simhash.near_duplicates(keyed, row_col="_row").where("doc_id != component_id").select("_row")
    return keyed.join(extra, "_row", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The words that the mixture takes: one document per text and pass over its source."""
    keyed = _keyed(docs)
    _, spans = mixture.mix(keyed, row_col="_row")
    return mixture.mixed_texts(keyed, spans, row_col="_row").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its token ids and their number."""
    return bpe.encode(docs, jobs.rank_file()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; what a stage leaves lies in the shared checkpoint folder."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = shared_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
