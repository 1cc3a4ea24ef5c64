"""The dataset manifest against a tree built node by node. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

from gridlens.llm import jobs

DOCS = "doc_id long, text string, lang string, source string, n_chars long, leaf string, path string"
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, text, lang, source, n_chars) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every leaf what stands left and right of it on each level."""
    paths = [[] for _ in leaves]
    level, at = leaves, list(range(len(leaves)))
    while len(level) > 1:
        for i, where in enumerate(at):
            run = where // 8 * 8
            paths[i].append(("".join(level[run:where]), "".join(level[where + 1:run + 8])))
        level = [digest(*level[i:i + 8]) for i in range(0, len(level), 8)]
        at = [i // 8 for i in at]
    return level[0], paths


def expected(rows: list[tuple]) -> set[tuple]:
    by_lang: dict = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf_of(*row), row))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: tree([leaf for *_, leaf, _ in sorted(by_lang[lang], key=lambda r: r[:3])]) for lang in langs}
    root, tops = tree([trees[lang][0] for lang in langs])
    out = set()
    for lang, top in zip(langs, tops):
        subroot, paths = trees[lang]
        for (*_, leaf, row), path in zip(sorted(by_lang[lang], key=lambda r: r[:3]), paths):
            node, text = leaf, row[1]
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and text is not None:
                node = leaf_of(row[0], text.translate(CAPITALS), *row[2:])
            for left, right in path + top:
                node = digest(left, node, right)
            proof = digest(*[left + right for left, right in path + top])
            out.add((row[0], leaf, subroot, root, proof, node, node == root))
    return out


def stored(spark, tmp_path, rows: list[tuple]) -> str:
    clashing = [(*r, "clash", "clash") for r in rows]
    spark.createDataFrame(clashing, DOCS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_proofs_equal_a_tree_built_node_by_node(spark, tmp_path):
    rng = random.Random(5)
    langs = ["en"] * 30 + ["de", None, "", "zz"]  # "en" needs more than one block
    rows = [(i * 7, rng.choice(["Abc é", "", "no capitals", None, "漢字 X"]), rng.choice(langs), rng.choice(["s", None]), i)
            for i in range(700)]
    rows += [(9999, "alone", "one", None, None), (None, "A", "en", None, None), (7, "again", "en", "s", 1)] + rows[:1]
    got = jobs.verified_documents(spark, stored(spark, tmp_path, rows)).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == expected(rows)


def test_a_single_document_is_the_root_and_an_empty_table_stays_empty(spark, tmp_path):
    row = jobs.verified_documents(spark, stored(spark, tmp_path / "one", [(1, "a", None, None, None)])).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest("")
    assert jobs.verified_documents(spark, stored(spark, tmp_path / "none", [])).count() == 0
