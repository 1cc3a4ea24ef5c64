"""Jobs ``f(spark, data_dir) -> DataFrame`` that apply the operators to stored tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import (ann, bm25, bpe, chat, html, maxent, merkle, mixture, sharding, simhash, toxicity, urls,
                          whitening)
from gridlens.operators.ranking import numbered
from gridlens.sources.tables import load

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Which hosts and paths a crawl may keep: verdict, host, path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def rank_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def fold(doc_id: Column, folds: int) -> Column:
    """A text's fold by the CRC-32 of its id as text, for splits that never change."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors by inner product, for every twentieth id of ``embeddings``."""
    return ann.nearest(load(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(load(spark, data_dir, "documents"))


def tokenized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = rank_file()
    ids = bpe.encode(load(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    joined = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
                      F.sha2(bpe.decode(F.col("ids"), spark, ranks), 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mixture with weights 3, 1, 2 takes of every document."""
    per_doc, _ = mixture.mix(load(spark, data_dir, "documents"))
    return per_doc.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs, held_out = load(spark, data_dir, "documents").select("doc_id", "text"), fold(F.col("doc_id"), 5) == 0
    grammar = toxicity.fit(docs, load(spark, data_dir, "labels").where(~held_out))
    return (toxicity.score(docs, grammar, out_col="score")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = html.extract(load(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's url."""
    return urls.judge(load(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def matching_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best other documents by BM25 for every hundredth id, its whole text being the query."""
    return bm25.search(load(spark, data_dir, "documents"), F.col("doc_id") % 100 == 0, k=10)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a language model learned outside the held-out seventh."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = maxent.score(load(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def chat_windows(conversations: DataFrame) -> DataFrame:
    """Turn and loss digests of every conversation, read back from its training windows."""
    return chat.read_back(chat.format_windows(conversations))


def sharded_texts(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and place in it of every document, and the shard it would have with one more.

    The id alone decides the shard; a document without an id goes by its text. The shard
    added last opens a region of its own, so no document moves between old shards.
    """
    docs = load(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"))
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.col("text_crc32").cast("string")))
    now = sharding.even_shards(shards)
    grown = [*now, sharding.Shard(shards, "new", "new")]
    placed = sharding.place(sharding.place(docs, now, key), grown, key, out_col="grown_shard")
    return (numbered(placed, "shard", ["doc_id", "text_crc32"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    F.col("position").alias("slot"), "grown_shard"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding, one row each."""
    rows, found = whitening.whiten(load(spark, data_dir, "embeddings").select("vec_id", "embedding"), components=4)
    explained = F.array(*[F.lit(float(e)) for e in (found.explained if found else [])]).cast("array<double>")
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("_i", "whitened"))
            .select("vec_id", (F.col("_i") + 1).alias("component"), F.lit(found.count if found else 0).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("_i")).alias("explained"),
                    F.lit(found.identity_error if found else 0.0).alias("identity_error")))


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof in the dataset's Merkle tree, checked after a third of all texts were lower-cased."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = merkle.field_digest([*fields, F.translate("text", capitals, capitals.lower())])
    leaves = load(spark, data_dir, "documents").select(
        "doc_id", "lang", merkle.field_digest([*fields, F.col("text")]).alias("leaf"), F.when(fold(F.col("doc_id"), 3) == 0, changed).alias("changed"))
    proofs = merkle.manifest(leaves, "lang", "doc_id", keep=["doc_id", "changed"])
    siblings = F.array_join(F.transform("path", lambda at: F.concat(at["left"], at["right"])), "")
    return (proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          merkle.fold(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
