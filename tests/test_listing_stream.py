"""The cleaning stream keeps every ad once, in one of two tables, through repeats, stops and restarts."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from autovalue.operators import cleaning
from autovalue.plans.listings import prepared_rows
from autovalue.sources.tables import read_listings
from autovalue.streaming import listings as ads
from autovalue.streaming.batches import state_on_disk
from tests.conftest import assert_same_rows


@pytest.fixture
def source(spark, tables_dir, scratch_dir):
    """Three files of ads; the last repeats ads of the first, long after them."""
    raw, folder = read_listings(spark, tables_dir), scratch_dir + "/ads"
    for part in (F.col("listing_id") % 3 == 0, F.col("listing_id") % 3 > 0, F.col("listing_id") % 9 == 0):
        raw.filter(part).coalesce(1).write.mode("append").parquet(folder)
    return folder


def run(spark, source, scratch_dir):
    query = ads.start_cleaning(spark, source, scratch_dir + "/out", scratch_dir + "/checkpoint", max_files_per_trigger=1)
    query.awaitTermination()


def check_tables(spark, tables_dir, folder):
    raw = read_listings(spark, tables_dir)
    clean, rejected = ads.read_ads(spark, folder, "clean"), ads.read_ads(spark, folder, "rejected")
    ids = [r[0] for r in clean.select("listing_id").unionByName(rejected.select("listing_id")).collect()]
    assert sorted(ids) == sorted(r[0] for r in raw.select("listing_id").distinct().collect())
    want = prepared_rows(raw, strict=False).dropDuplicates(["listing_id"])
    assert clean.columns == want.columns
    assert_same_rows(clean.collect(), want.collect())
    assert_same_rows(rejected.collect(), cleaning.rejected_listings(raw).dropDuplicates(["listing_id"]).collect())


def test_each_ad_once_over_several_batches(spark, tables_dir, source, scratch_dir):
    run(spark, source, scratch_dir)
    check_tables(spark, tables_dir, scratch_dir + "/out")
    read_listings(spark, tables_dir).limit(50).coalesce(1).write.mode("append").parquet(source)
    run(spark, source, scratch_dir)
    check_tables(spark, tables_dir, scratch_dir + "/out")


def test_stop_between_the_two_tables(spark, tables_dir, source, scratch_dir, monkeypatch):
    calls = []

    def fails_once(raw):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped between the writes")
        return cleaning.rejected_listings(raw)

    monkeypatch.setitem(ads.TABLES, "rejected", fails_once)
    with pytest.raises(Exception, match="stopped between the writes"):
        run(spark, source, scratch_dir)
    assert len(glob.glob(scratch_dir + "/out/clean/batch=*")) == 2     # the second batch wrote one table only
    monkeypatch.undo()
    run(spark, source, scratch_dir)
    check_tables(spark, tables_dir, scratch_dir + "/out")


def test_stop_after_a_batch_was_published(spark, tables_dir, source, scratch_dir, monkeypatch):
    publish, calls = ads.publish_batch, []

    def stops_after(batch, number, folder):
        publish(batch, number, folder)
        calls.append(number)
        if len(calls) == 2:
            raise RuntimeError("stopped before the checkpoint")

    monkeypatch.setattr(ads, "publish_batch", stops_after)
    with pytest.raises(Exception, match="stopped before the checkpoint"):
        run(spark, source, scratch_dir)
    run(spark, source, scratch_dir)
    assert calls.count(1) == 2
    check_tables(spark, tables_dir, scratch_dir + "/out")


def test_nothing_read_yet(spark, scratch_dir):
    assert ads.read_ads(spark, scratch_dir + "/none", "clean").count() == 0


def test_state_settings_hold_only_inside(spark):
    name = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    before = spark.conf.get(name, None)
    with state_on_disk(spark):
        assert spark.conf.get(name) == "true"
    assert spark.conf.get(name, None) == before
