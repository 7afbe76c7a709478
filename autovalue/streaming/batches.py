"""Tables written by ``foreachBatch`` that count every batch once.

A batch writes its rows to folders of its own and then adds one row to the
table ``batches``, which names them.  Readers take only what that table names,
so a batch that was stopped between its writes does not count, one that is
repeated after a restart counts once, and no file is ever replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# State in RocksDB.  Each batch adds its changes to the checkpoint folder instead of a copy of the whole state,
# and no lookup comes before a write only to report the number of keys.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BATCHES_SCHEMA = "batch bigint, attempt string"
PLACE = (T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType()))


def write_batch(batch: DataFrame, tables: dict[str, Callable[[DataFrame], DataFrame]], number: int, folder: str) -> None:
    """Write the tables that follow from one batch, then make their rows visible together."""
    attempt = "run-" + uuid.uuid4().hex
    for name, rows in tables.items():
        rows(batch).write.parquet(f"{folder}/{name}/batch={number}/attempt={attempt}")
    batch.sparkSession.createDataFrame([(number, attempt)], BATCHES_SCHEMA).coalesce(1).write.mode("append").parquet(folder + "/batches")


def read_batches(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """The rows of all complete batches in one table, each batch once; empty before the first."""
    try:
        batches = spark.read.schema(BATCHES_SCHEMA).parquet(folder + "/batches")
        rows = spark.read.schema(T.StructType([*schema.fields, *PLACE])).parquet(f"{folder}/{name}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    # One row for each batch; the join prunes the folders of incomplete ones.
    complete = batches.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return rows.join(F.broadcast(complete), ["batch", "attempt"]).select(*schema.names)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; a query takes the session's settings as it starts."""
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    for name, value in STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
