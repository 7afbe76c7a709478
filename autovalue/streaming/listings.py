"""Continuous cleaning of scraped ads into a clean and a rejected table.

Each ad is kept once, however often and however far apart it is scraped: the
ids seen so far are streaming state.  There is no watermark, so nothing is
dropped for lateness and the state grows with the number of ads; it lives in
RocksDB on the executors' disks, with its changes in the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from autovalue.operators import cleaning, features
from autovalue.sources.tables import LISTINGS_SCHEMA
from autovalue.streaming.batches import read_batches, state_on_disk, write_batch


def clean_rows(raw: DataFrame) -> DataFrame:
    return features.extract_model(cleaning.clean_listings(raw, strict=False))


# The tables that a cleaning stream writes, each with how it follows from raw ads.
TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {"clean": clean_rows, "rejected": cleaning.rejected_listings}


def publish_batch(batch: DataFrame, number: int, folder: str) -> None:
    """Write one batch of new ads to both tables."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(batch, TABLES, number, folder)
    finally:
        batch.unpersist()


def start_cleaning(spark: SparkSession, source: str, folder: str, checkpoint: str, *,
                   available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start cleaning the ad files under ``source`` into the tables in ``folder``."""
    reader = spark.readStream.schema(LISTINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).dropDuplicates(["listing_id"]).writeStream
              .foreachBatch(partial(publish_batch, folder=folder)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_on_disk(spark):
        return writer.start()


def read_ads(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The ads of all complete batches in the table ``clean`` or ``rejected``, each once."""
    return read_batches(spark, folder, name, TABLES[name](spark.createDataFrame([], LISTINGS_SCHEMA)).schema)
