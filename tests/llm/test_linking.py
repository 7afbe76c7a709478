"""Connected groups of chains, rings and a hot node."""

from __future__ import annotations

from pyspark.sql import functions as F

from autovalue.llm import linking, near_duplicates


def test_long_chain_in_few_steps(spark, monkeypatch):
    steps, store = [], linking.stored
    monkeypatch.setattr(linking, "stored", lambda df, name: steps.append(name) or store(df, name))
    chain = spark.range(1, 1001).select("id", (F.col("id") - 1).alias("pivot"))
    groups = linking.connected_groups(chain)
    assert steps.count("moves") < 25
    assert groups.count() == 1001 and groups.filter("group != 0").isEmpty()


def test_groups_of_several_shapes(spark):
    star = [(i, 5000) for i in range(100, 900)]
    rings = [(1000 + i, 1000 + i // 7 * 7 + (i + 1) % 7) for i in range(70)]
    links = spark.createDataFrame([*star, *rings, (7, 7), (3, 2), (2, 3)], "id long, pivot long")
    got = {r["id"]: r["group"] for r in linking.connected_groups(links).collect()}
    assert got == {**{i: 100 for i, _ in star}, 5000: 100, **{1000 + i: 1000 + i // 7 * 7 for i in range(70)}, 7: 7, 2: 2, 3: 2}
    assert linking.connected_groups(links.filter("false")).count() == 0


def test_repeated_rows_come_out_once_each(spark):
    rows = [(4, "some words of a text"), (4, "some words of a text"), (3, "some words of a text"), (9, None), (9, None)]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in groups.collect()) == [(3, 3), (4, 3), (4, 3), (9, 9), (9, 9)]
