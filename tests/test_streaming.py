"""Streaming scoring and error counts: any batching, restarts from the checkpoint, no loss or repeats."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from autovalue.operators import scoring
from autovalue.operators.model import fit_price_model
from autovalue.sources.tables import read_requests
from autovalue.streaming import requests as streams
from tests.conftest import assert_same_rows

TRAIN = "company string, model string, year int, kms_driven long, fuel_type string, Price long"


@pytest.fixture(scope="module")
def model(spark):
    # Made-up training listings for the test.
    rows = [("Maruti", "Swift", 2015, 35000, "Petrol", 450000), ("Tata", "Nano", 2014, 20000, "Diesel", 120000),
            ("Tata", "Nexon", 2019, 15000, "Diesel", 900000), ("Maruti", "Alto", 2012, 60000, "Petrol", 200000)]
    return fit_price_model(spark.createDataFrame(rows, TRAIN))


def write_parts(df, folder, parts):
    """Split ``df`` into ``parts`` Parquet files named in arrival order."""
    indexed = df.withColumn("_part", F.abs(F.hash("request_id")) % parts)
    for i in range(parts):
        indexed.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:02d}")
    return [f"{folder}/part{i:02d}" for i in range(parts)]


def stage(paths, inbox, upto):
    """Make the first ``upto`` part files visible in the stream's input folder."""
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = f"{inbox}/{os.path.basename(p)}-{f}"
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def test_stream_scoring_restarts_without_loss_or_repeats(spark, model, tables_dir, scratch_dir):
    req = read_requests(spark, tables_dir)
    paths = write_parts(req, scratch_dir + "/parts", 4)
    inbox = scratch_dir + "/inbox"
    os.makedirs(inbox)
    sink, ckpt = scratch_dir + "/sink", scratch_dir + "/ckpt"
    stage(paths, inbox, 2)
    streams.start_scoring(spark, inbox, model, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    first = spark.read.parquet(sink).count()
    stage(paths, inbox, 4)
    streams.start_scoring(spark, inbox, model, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    streams.start_scoring(spark, inbox, model, sink, ckpt).awaitTermination()
    out = spark.read.parquet(sink)
    assert 0 < first < out.count() == req.count()
    assert_same_rows(out.collect(), scoring.score_requests(req, model).select(*out.columns).collect())


def test_stream_error_counts_match_batch(spark, model, tables_dir, scratch_dir):
    req = read_requests(spark, tables_dir)
    paths = write_parts(req, scratch_dir + "/parts", 3)
    inbox = scratch_dir + "/inbox"
    os.makedirs(inbox)
    table, ckpt = scratch_dir + "/counts", scratch_dir + "/ckpt"
    stage(paths, inbox, 1)
    streams.start_error_counts(spark, inbox, model.vocabulary, table, ckpt).awaitTermination()
    stage(paths, inbox, 3)
    streams.start_error_counts(spark, inbox, model.vocabulary, table, ckpt,
                               max_files_per_trigger=1).awaitTermination()
    got = streams.error_counts_table(spark, table).collect()
    expected = scoring.error_summary(scoring.validate_requests(req, model.vocabulary)).collect()
    assert len(got) == 6
    assert_same_rows(got, expected)
