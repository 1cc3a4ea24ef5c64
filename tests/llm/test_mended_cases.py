"""Inputs on which the training-data operators once lost or mixed up rows. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm import ann, bpe, chat, html, mixture
from gridlens.llm.jobs import rank_file

LONG = " ".join(["This made-up paragraph is long enough to carry an article."] * 6)
TALK = " ".join(["I never agree with anything that is written here."] * 20)


def test_outliers_beside_a_dense_cluster_find_all_their_neighbours(spark):
    rng = np.random.default_rng(4)
    x = np.vstack([np.eye(16)[0] + rng.normal(size=(3000, 16)) / 1000, -np.eye(16)[0] + rng.normal(size=(5, 16)) / 1000])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = ann.nearest(df, F.col("vec_id") >= 2990, k=20).collect()
    for q in range(3000, 3005):
        scores = x @ x[q]
        scores[q] = -np.inf
        mine = [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q]
        assert mine == np.argsort(-scores, kind="stable")[:20].tolist()
    assert len(got) == 15 * 20


def test_large_conversation_ids_beside_a_missing_one(spark):
    big = 2 ** 53 + 1
    rows = [(big, 0, "user", "a"), (big - 1, 0, "user", "b"), (None, 0, "user", "c"), (big, 1, "assistant", "d")]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1))
    assert {r.conv_id for r in windows.collect()} == {big, big - 1, None}
    assert {(r.conv_id, r.n_turns) for r in chat.read_back(windows.coalesce(1)).collect()} == {(big, 2), (big - 1, 1), (None, 1)}


def test_mixed_texts_of_documents_with_any_column_names(spark):
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.concat(F.lit("one two three "), "id").alias("text"),
                                  F.lit("s").alias("source"), *[F.lit(c).alias(c) for c in ("pass", "_id", "spans", "doc", "a.b")])
    _, spans = mixture.mix(docs, block=16, shards=2)
    texts = mixture.mixed_texts(docs, spans)
    assert texts.columns == docs.columns and texts.where("pass = 'pass' and text like 'one%'").count() >= 50


@pytest.mark.parametrize("comments", ['<section class="comments">{}</section>', '<div class="comments">{}</div>',
                                      '<ol class="commentlist"><li>{}</ol>', '<div class="cookie-notice"><p>{}</div>'])
@pytest.mark.parametrize("page", ["<article><h1>T</h1><p>{0}{1}</article>", "<article><h1>T</h1><p>{0}</article>{1}",
                                  "<div><h1>T</h1><p>{0}</div>{1}", "{1}<main><h1>T</h1><p>{0}</main>"])
def test_comments_and_notices_stay_out_however_long_they_are(comments, page):
    assert html.main_text(page.format(LONG, comments.format(f"<p>{TALK}"))) == f"T\n{LONG}"


def test_sources_of_an_article_stay_and_links_elsewhere_go():
    links = "<ul><li><a>First source</a><li><a>Second source</a><li><a>Third source</a></ul>"
    page = f"<article><h1>T</h1><p>{LONG}<h2>Sources</h2>{links}<section id=discussion><p>More</section></article>"
    assert html.main_text(page) == f"T\n{LONG}\nSources\nFirst source\nSecond source\nThird source\nMore"
    assert html.main_text(f"<article><h1>T</h1><p>{LONG}<h2>Related articles</h2>{links}</article>") == f"T\n{LONG}"


def test_extraction_keeps_every_page(spark):
    pages = [(1, "u", f"<article><h1>A &amp; B</h1><p>{LONG}</article>", "clash"), (2, None, None, None), (3, "", "", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in html.extract(df).collect()}
    assert got == {1: f"A & B\n{LONG}", 2: "", 3: ""} and html.extract(df.limit(0)).count() == 0


def test_decoding_of_missing_empty_and_unknown_ids(spark):
    rows = [(0, []), (1, None), (2, [72, 105]), (3, []), (4, [105]), (5, None)] * 30
    tokens = {i: t for t, i in bpe.read_ranks(rank_file()).items()}
    df = spark.createDataFrame(rows, "k int, ids array<int>").coalesce(1)
    for r in df.withColumn("back", bpe.decode(F.col("ids"), spark, rank_file())).collect():
        assert r.back == (None if r.ids is None else b"".join(tokens[i] for i in r.ids))
    with pytest.raises(Exception, match="unknown token id|out of bounds"):
        df.select(bpe.decode(F.array(F.lit(10 ** 7)), spark, rank_file())).collect()
