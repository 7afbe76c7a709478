"""Merkle manifests against a plain Python tree."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from autovalue.llm import merkle

SCHEMA = "doc_id long, text string, source string, rank long, tree string, level0 string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def fold(level):
    """Root of a list of digests, and each one's siblings from the lowest level up."""
    paths, place = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for path, at in zip(paths, place):
            run = at - at % 3
            path.append(("".join(level[run:at]), "".join(level[at + 1:run + 3])))
        place = [at // 3 for at in place]
        level = [sha(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], paths


def leaf(doc_id, text, source):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text, source)))


def expected(rows):
    groups = defaultdict(list)
    for d, t, s in rows:
        groups[s].append((d, leaf(d, t, s)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [fold([h for _, h in sorted(groups[s])]) for s in names]
    root, above = fold([r for r, _ in trees])
    return root, {(d, h): [*p, *up] for s, (_, paths), up in zip(names, trees, above)
                  for (d, h), p in zip(sorted(groups[s]), paths)}


def manifest_of(spark, rows):
    # The extra columns have the names of the operator's own.
    df = spark.createDataFrame([(*r, 7, "x", "y") for r in rows], SCHEMA)
    return merkle.build_manifest(df, merkle.row_digest(["doc_id", "text", "source"]), "source", "doc_id", ["doc_id", "rank"])


def test_proofs_equal_a_plain_tree(spark):
    rows = [(i, f"text {i}\n" if i % 5 else None, "big") for i in range(2200)]     # more than one page
    rows += [(9000 + i, "", None) for i in range(729)] + [(9800, "ü\0z", ""), (9801, "one", "Ω"), (9802, "two", "Ω")]
    manifest = manifest_of(spark, rows)
    root, paths = expected(rows)
    assert manifest.root() == root
    found = merkle.proofs(manifest, manifest.leaves.select("tree", "rank", "row")).withColumn(
        "root", merkle.folded(F.col("digest"), F.col("proof"))).collect()
    assert len(found) == len(rows) and {r["root"] for r in found} == {root}
    assert all([tuple(s) for s in r["proof"]] == paths[r["row"]["doc_id"], r["digest"]] for r in found)


def test_single_requests_and_altered_rows(spark):
    rows = [(i, f"text {i}", "ab"[i % 2]) for i in range(1700)]
    manifest = manifest_of(spark, rows)
    one, = merkle.proofs(manifest, manifest.leaves.filter("row.doc_id = 1501").select("tree", "rank")).withColumns({
        "right": merkle.folded(F.col("digest"), F.col("proof")),
        "wrong": merkle.folded(F.sha2(F.lit("other"), 256), F.col("proof"))}).collect()
    assert one["digest"] == leaf(*rows[1501]) and one["right"] == manifest.root() != one["wrong"]


def test_repeated_rows_one_row_and_none(spark):
    rows = [(1, "same", "s")] * 2000 + [(1, "other", "s")]
    manifest = manifest_of(spark, rows)
    assert manifest.root() == expected(rows)[0]
    found = merkle.proofs(manifest, manifest.leaves.select("tree", "rank"))
    assert found.select(merkle.folded(F.col("digest"), F.col("proof"))).distinct().collect() == [(manifest.root(),)]
    assert found.count() == 2001
    alone = manifest_of(spark, [(None, None, None)])
    row, = merkle.proofs(alone, alone.leaves.select("tree", "rank")).collect()
    assert alone.root() == row["digest"] == row["subroot"] == leaf(None, None, None) and row["proof"] == []
    empty = manifest_of(spark, [])
    assert empty.root() is None and merkle.proofs(empty, empty.leaves.select("tree", "rank")).count() == 0
