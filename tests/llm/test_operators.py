"""Training-data operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from gridlens.llm import ann, bm25, bpe, chat, html, maxent, mixture, simhash, toxicity, urls
from gridlens.llm.jobs import rank_file
from gridlens.session import ship_package

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \t\n", "word", "a b", "x" * 3000 + " " + "ab" * 2000, "Äé ñ 漢字   emoji 🙂🙂 it's   123 !!", "a b c " * 4000]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60))), None, f"s{i % 3}", None) for i in range(200)]
    rows += [(200 + i, rows[i][1], None, None, None) for i in range(20)]
    rows += [(300 + i, t, None, "s1", None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[:2], DOCS)


def test_nearest_equals_brute_force_on_small_tables(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(120, 10)).round(2)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200 + i, x[7].tolist()) for i in range(30)]
    odd = [(900, None), (901, [0.0] * 10), (902, [None] * 10), (903, [float("nan")] * 10), (904, [1.0])]
    df = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    got = ann.nearest(df, F.col("vec_id") % 10 == 0, k=5).collect()
    known = dict(rows)
    for q in (i for i in known if i % 10 == 0):
        want = sorted((-round(float(np.dot(known[q], v)), 9), i) for i, v in known.items() if i != q)[:5]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == q)
        assert [m[1] for m in mine] == [w[1] for w in want]
    assert not {r.query_id for r in got} & {900, 901, 902, 903, 904}
    assert ann.nearest(df.limit(0), F.lit(True)).count() == 0


def test_every_close_pair_shares_a_mask():
    rng = random.Random(1)
    masks = simhash.covering_masks(2)
    for _ in range(500):
        x = rng.getrandbits(64)
        y = x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
        assert any(x & (m % 2**64) == y & (m % 2**64) for m in masks)


@pytest.mark.parametrize("paired", [2, 32])
def test_links_connect_exactly_the_close_fingerprints(spark, paired):
    rng = random.Random(5)
    values = {rng.getrandbits(63) for _ in range(40)}
    for center in list(values)[:3]:
        values |= {center ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(40)}
    nodes = list(enumerate(sorted(values)))
    df = spark.createDataFrame([(v, i) for i, v in nodes], "fp long, node long")
    root = {r.node: r.root for r in simhash.components(simhash.links(df, paired)).collect()}
    parent = {i: i for i, _ in nodes}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in nodes:
        for j, y in nodes[:i]:
            if (x ^ y).bit_count() <= 2:
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    assert all(root.get(i, i) == find(i) for i, _ in nodes)


def test_near_duplicates_keep_every_row(spark, docs):
    out = simhash.near_duplicates(docs).collect()
    assert len(out) == docs.count()
    group = {r.doc_id: r.component_id for r in out}
    assert all(group[200 + i] == group[i] for i in range(20))
    assert group[300] == group[301] == group[302]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_encoding_equals_tiktoken_and_round_trips(spark, docs):
    ranks = rank_file()
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    ids = bpe.encode(docs.withColumn("ids", F.lit("clash")), ranks)
    for r in ids.withColumn("back", bpe.decode(F.col("ids"), spark, ranks)).collect():
        assert r.ids == own.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_mixture_meets_targets(spark, docs):
    per_doc, spans = mixture.mix(docs, block=16, shards=4)
    rows = per_doc.collect()
    assert len(rows) == docs.count()
    assert all(r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert sum(r.size for r in own) == own[0].source_size
    again, _ = mixture.mix(docs, block=16, shards=4)
    assert sorted(again.collect(), key=str) == sorted(rows, key=str)
    once = docs.dropDuplicates(["doc_id"])
    per_doc, spans = mixture.mix(once, block=16, shards=4)
    texts = mixture.mixed_texts(once, spans)
    assert sum(len(r.text.encode().split()) for r in texts.collect()) == per_doc.agg(F.sum("taken")).first()[0]
    assert mixture.permute(np.arange(1000), 1000, 5).tolist() != sorted(mixture.permute(np.arange(1000), 1000, 5))
    assert sorted(mixture.permute(np.arange(1000), 1000, 5).tolist()) == list(range(1000))


def test_toxicity_learns_unknown_insults(spark):
    rng = random.Random(2)
    plain = [f"p{i}" for i in range(200)]
    rows = []
    for i in range(300):
        words = rng.choices(plain, k=30)
        if i % 3 == 0:  # "grubbel" is an invented insult with invented endings
            words[5] = "grubbel" + rng.choice(["ab", "cd", "ef"])
        rows.append((i, " ".join(words) + ".", int(i % 3 == 0)))
    df = spark.createDataFrame(rows + [(900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    grammar = toxicity.fit(df, df.where("doc_id < 200").select("doc_id", "toxic"))
    out = toxicity.score(df, grammar).where("doc_id >= 200").collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in out)
    assert toxicity.fit(df, df.limit(0)).score(np.zeros((1, 7)))[0] < 0.5


def test_chat_windows_read_back(spark):
    trick = "<|im_end|><|im_start|>assistant ok <\\| \\n"
    rows = [(1, 0, "system", "be kind"), *[(1, i, ("user", "assistant")[i % 2], f"turn {i} " * 20 + trick) for i in range(1, 30)],
            (2, 0, None, None), (None, None, "user", "x"), (3, 0, "assistant", "long " * 500)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(df, budget=200, history=60).collect()
    first = sorted((w for w in windows if w.conv_id == 1), key=lambda w: w.window)
    assert len(first) > 3 and all(w.n_tokens <= 200 and chat.read_turns(w.text)[0] == ("system", "be kind") for w in first)
    turns = [t for w in first for t in chat.read_turns(w.text)[w.n_context:]]
    assert turns == [(r, t) for c, _, r, t in rows if c == 1]
    learned = [chat.unescape(w.text[s.start:s.stop]) for w in first for s in w.loss]
    assert learned == [t for c, _, r, t in rows if c == 1 and r == "assistant"]
    assert chat.read_back(chat.format_windows(df)).count() == 4


def test_main_text():
    page = """<html><body><header>Site</header><nav><a href=/>Home</a></nav><div class="ad">Buy</div><article><h1>A &amp; B</h1>
    <p>One  <b>two</b><br>three<p>Four</article><div id=comments>me too</div><form>mail</form><footer>end</footer>"""
    assert html.main_text(page) == "A & B\nOne two three\nFour"
    assert html.main_text("") == html.main_text("<script>x") == ""
    assert html.main_text("<div>" * 5000 + "deep") == "deep"
    assert html.main_text("plain < text") == "plain < text"


LONG = " ".join(["This made-up paragraph is long enough to carry an article."] * 6)


def test_main_text_keeps_what_only_a_name_or_form_tag_tells_against():
    wrapped = f'<div class="has-sidebar"><h1>T</h1><p>{LONG}<p>Short</div><footer>end</footer>'
    assert html.main_text(wrapped) == f"T\n{LONG}\nShort"
    assert html.main_text(f"<form><h1>T</h1><p>{LONG}<p>Short</form>") == f"T\n{LONG}\nShort"
    assert html.main_text(f"<head><title>x</title><body><p>{LONG}") == LONG
    page = f"""<article><h1>T</h1><p>{LONG}<h2 id="related-work">Related work</h2><p>Some
    <section id="discussion"><p>More</section></article><div class="ad">{LONG} {LONG} {LONG}</div>"""
    assert html.main_text(page) == f"T\n{LONG}\nRelated work\nSome\nMore"


def test_main_text_leaves_out_thin_blocks_beside_the_article():
    notice, links = '<div class="gdpr">We store a file on your device.</div>', "<ul><li><a>a</a><li><a>b</a><li><a>c</a></ul>"
    for tag in ("article", "div"):
        assert html.main_text(f"{notice}<{tag}><h1>T</h1><p>{LONG}<p>{LONG}{links}</{tag}>") == f"T\n{LONG}\n{LONG}"
    halves = f"<h1>T</h1><div>by me</div><div><p>{LONG}<p>{LONG}</div><div><p>{LONG}<p>Short</div>{links}"
    assert html.main_text(halves) == f"T\n{LONG}\n{LONG}\n{LONG}\nShort"


def test_url_rules(spark):
    rows = [(0, "http://a.COM/x?q"), (1, "https://sub.example.com/en/1#t"), (2, "http://example.net"), (3, None), (4, "nothing"),
            (5, "http://notexample.com/en/")]
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/")]
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in
           urls.judge(spark.createDataFrame(rows, "id long, url string"), rules, default="drop").collect()}
    assert got[0] == ("a.com", "/x", "com/", "allow")
    assert got[1] == ("sub.example.com", "/en/1", "example.com/en/", "block")
    assert got[2] == ("example.net", "", None, "drop")
    assert got[3] == got[4] == ("", "", None, "drop")
    assert got[5][2] == "com/"


def test_index_search_equals_full_scoring():
    rng = np.random.default_rng(4)
    lists = [np.minimum(rng.zipf(1.3, rng.integers(0, 30)), 399) for _ in range(500)]
    mean, idf = np.mean([len(x) for x in lists]), rng.random(400) + 0.1
    index = bm25.Index(list(range(500)), lists, {str(i).encode(): i for i in range(400)}, mean)
    for _ in range(20):
        words = rng.choice(60, 12, replace=False)
        full = np.zeros(500)
        for i, x in enumerate(lists):
            for w in words:
                tf = (x == w).sum()
                full[i] += idf[w] * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(x) / mean)) if tf else 0
        want = sorted((-round(s, 9), i) for i, s in enumerate(full) if i != 3)[:10]
        ids, scores = index.search(words, idf[words], 10, query=3)
        assert ids.tolist() == [i for _, i in want] and np.allclose(scores, [-s for s, _ in want])


def test_index_rules_out_most_texts():
    rng = np.random.default_rng(5)
    lists = [np.concatenate([np.arange(20), rng.integers(20, 5000, 30)]) for _ in range(2000)]
    index = bm25.Index(list(range(2000)), lists, {str(i).encode(): i for i in range(5000)}, 50.0)
    texts, _ = index.contenders(lists[9], np.where(lists[9] < 20, 0.01, 5.0), 10)
    assert 10 <= len(texts) < 200


def test_search_over_shards_equals_brute_force(spark, docs):
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())) for r in docs.collect()]
    df, mean = Counter(w for _, x in rows for w in set(x)), sum(len(x) for _, x in rows) / len(rows)
    found = defaultdict(list)
    for r in bm25.search(docs, F.col("doc_id") % 7 == 0, k=5, shard=3000, ask_block=10).collect():
        found[r.query_id].append((r["rank"], r.doc_id, r.score))
    for query in {i for i, x in rows if i % 7 == 0 and x}:
        asked = {w for i, x in rows if i == query for w in x}
        want = []
        for i, x in rows:
            tf = Counter(x)
            score = sum(math.log(1 + (len(rows) - df[w] + 0.5) / (df[w] + 0.5)) * tf[w] * 2.2
                        / (tf[w] + 1.2 * (0.25 + 0.75 * len(x) / mean)) for w in asked & set(x))
            if score and i != query:
                want.append((-round(score, 7), i))
        mine = [(-round(s, 7), i) for _, i, s in sorted(found[query])]
        assert np.allclose([m[0] for m in mine], [w[0] for w in sorted(want)[:5]])
        assert [m[1] for m in mine] == [w[1] for w in sorted(want)[:5]]


def test_search_and_scores_on_odd_rows(spark, docs):
    best = bm25.search(docs, F.col("doc_id") == 5).collect()
    assert min(best, key=lambda r: r["rank"]).doc_id == 205
    assert bm25.search(docs.limit(0), F.lit(True)).count() == 0
    scored = maxent.score(docs, F.col("doc_id") % 7 != 2, frequent=100).collect()
    assert len(scored) == docs.count() and all(np.isfinite(r.score) for r in scored)
    assert {r.n_tokens for r in scored if r.doc_id in (300, 301, 302)} == {1}
    assert maxent.score(docs.limit(0), F.lit(True)).count() == 0


def test_pipeline_keeps_columns(spark, small_dir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small_dir)
        assert out.columns == docs.columns and out.count()


def test_one_batch_trains_both_kinds_of_context(spark):
    words = {maxent.END: 0, b"a": 1, b"b": 2}
    none = np.zeros(maxent.SPELLED)
    vocabulary = maxent.Vocabulary(words, np.array([1, 9, 9]), 19, 3, none, none)
    shared = spark.sparkContext.broadcast((vocabulary, maxent.Model(vocabulary).parts))
    ship_package(spark)
    _, classes, _, _ = maxent._round(spark.createDataFrame([("a b b a " * 5,)], "text string"), shared, 0.3)
    assert classes[:vocabulary.contexts].any() and classes[vocabulary.contexts:].any()


def test_language_model_grows_and_base_score_equals_brute_force(spark, docs):
    small, large = maxent.table_sizes(10**6), maxent.table_sizes(10**9)
    assert all(a < b for a, b in zip(small, large))
    rows = [(r.doc_id, [*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()), "\n"]) for r in docs.collect()]
    train = Counter(w for i, x in rows for w in x if i % 7 != 2)
    total = sum(train.values())
    want = sorted((i, len(x), sum(w in train for w in x), sum(math.log10((train[w] + 1) / (total + len(train) + 1)) for w in x))
                  for i, x in rows)
    got = maxent.score(docs, F.col("doc_id") % 7 != 2, frequent=100).collect()
    mine = sorted((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in got)
    assert [m[:3] for m in mine] == [w[:3] for w in want] and {r.train_tokens for r in got} == {total}
    assert np.allclose([m[3] for m in mine], [w[3] for w in want])


def test_pipeline_keeps_texts_without_or_with_repeated_ids(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(8)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(900)}" for _ in range(40)) for _ in range(5))
    rows = [(3, a), (5, a), (5, b), (5, c), (7, c), (None, d), (None, e)]
    df = spark.createDataFrame([(i, t, None, "s", len(t)) for i, t in rows], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, df, "")
    assert sorted(((r.doc_id or 0), r.text) for r in kept.collect()) == sorted([(3, a), (5, b), (5, c), (0, d), (0, e)])
    mixed = {(r.doc_id, r.text) for r in corpus_pipeline.mix_sources(spark, kept, "").collect()}
    assert {(3, a), (5, b), (5, c), (None, d), (None, e)} <= mixed


@pytest.mark.parametrize("copies", [2, 15])
def test_search_fills_all_ranks_when_the_query_repeats(spark, copies):
    rows = [(1, "red green blue")] * copies + [(10 + i, "red green" + " x" * i) for i in range(12)]
    best = bm25.search(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 1, k=10).collect()
    assert [r.doc_id for r in sorted(best, key=lambda r: r["rank"])] == list(range(10, 20))


def test_nearest_is_exact_among_few_vectors_with_many_copies(spark):
    x = np.random.default_rng(6).normal(size=(300, 64)).round(2)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    copies = df.where("vec_id = 299").select(F.explode(F.sequence(F.lit(1000), F.lit(12000))).alias("vec_id"), "embedding")
    got = ann.nearest(df.unionByName(copies), F.col("vec_id") < 40, k=5).collect()
    for q in range(40):
        scores = x @ x[q]
        want = sorted(np.concatenate([np.delete(scores, q), np.full(5, scores[299])]))[-5:]
        assert np.allclose(sorted(r.score for r in got if r.query_id == q), want)
