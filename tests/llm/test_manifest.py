"""Merkle manifests against a plain-Python tree.  All rows are made up."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from flowtally.llm.manifest import build_manifest, root_from, row_hash, verify_documents


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of hashes, and each one's (before, after) hashes by level."""
    owners, paths = [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(leaves) > 1:
        runs = [range(s, min(s + 8, len(leaves))) for s in range(0, len(leaves), 8)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    paths[leaf].append(("".join(leaves[run.start:i]), "".join(leaves[i + 1:run.stop])))
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        leaves = [sha("".join(leaves[run.start:run.stop])) for run in runs]
    return leaves[0], paths


def expected(rows: list[tuple]) -> tuple[str, dict]:
    """Root and (subroot, path) by (id, group) for rows (id, group, digest) of unique ids."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    below = {g: tree([r[2] for r in groups[g]]) for g in names}
    root, above = tree([below[g][0] for g in names])
    return root, {(r[0], g): (below[g][0], below[g][1][i] + above[k])
                  for k, g in enumerate(names) for i, r in enumerate(groups[g])}


SCHEMA = "id long, group string, digest string, path string, at int"


def test_manifest_equals_plain_tree(spark):
    ids = [*range(-70, 90), *range(1 << 20, (1 << 20) + 30), (1 << 62) + 5, -(1 << 62), 63, 64, 127, 128, None]
    rows = [(i, [None, "", "en", "fr", "é"][k % 5] if k % 3 else "en", sha(str(k)), "odd", 1)
            for k, i in enumerate(dict.fromkeys(ids))] + [(7, f"g{g:02}", sha(f"g{g}"), "odd", 1) for g in range(12)]
    root, paths = expected(rows)
    got = build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert got.columns == ["id", "group", "digest", "at", "subroot", "root", "path"]
    got = got.withColumn("again", root_from(F.col("digest"), F.col("path"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, [tuple(p) for p in r.path]) == paths[r.id, r.group]
        assert r.root == r.again == root


def test_repeated_ids_have_leaves_of_their_own(spark):
    rows = [(i % 5, "en", sha(str(i % 40)), "odd", 1) for i in range(90)] + [(None, None, sha("x"), None, None)] * 9
    got = build_manifest(spark.createDataFrame(rows, SCHEMA))
    got = got.withColumn("again", root_from(F.col("digest"), F.col("path"))).collect()
    assert sorted((r.id or -1, r.digest) for r in got) == sorted((r[0] or -1 if r[0] != 0 else -1, r[2]) for r in rows)
    assert {r.root for r in got} == {r.again for r in got} and len({r.root for r in got}) == 1


@pytest.mark.parametrize("n", [0, 1])
def test_smallest_tables(spark, n):
    got = build_manifest(spark.createDataFrame([(5, "en", sha("x"), "odd", 1)][:n], SCHEMA)).collect()
    assert [(r.root, r.subroot, r.path) for r in got] == [(sha("x"), sha("x"), [])] * n


def test_row_hash_tells_null_from_text(spark):
    rows = spark.createDataFrame([(1, None, "é"), (1, "-", "é")], "a int, b string, c string")
    assert [r[0] for r in rows.select(row_hash(F.col("a"), F.col("b"), F.col("c"))).collect()] == [
        sha("1:1-2:é"), sha("1:11:-2:é")]


def test_changed_documents_fail(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").collect()

    def leaf(d, text):
        values = [d.doc_id, d.source, d.lang, d.n_chars, text]
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    root, paths = expected([(d.doc_id, d.lang, leaf(d, d.text)) for d in docs])
    got = {r.doc_id: r for r in verify_documents(spark, sf_small).collect()}
    assert len(got) == len(docs)
    for d in docs:
        r, text = got[d.doc_id], d.text
        if text and zlib.crc32(str(d.doc_id).encode()) % 3 == 0:
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        subroot, path = paths[d.doc_id, d.lang]
        folded = leaf(d, text)
        for before, after in path:
            folded = sha(before + folded + after)
        assert tuple(r) == (d.doc_id, leaf(d, d.text), subroot, root, sha("".join(b + a for b, a in path)), folded,
                            text == d.text)
