"""Token ids as Parquet files that allow selective reads.

``write_token_files`` stores one row per document in ascending id order: the
ids as a dictionary-encoded list column, and its id, place and length as
delta-encoded integers.  Row groups and pages have set sizes and the files
carry page indexes, so a reader that filters on ``doc_id`` opens only the
pages it needs, and one that wants lengths never reads ids.

Null texts count as empty: such a document holds only the end id.  Repeated
document ids keep a row each, in no set order among themselves.  An empty
table gives empty files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autovalue.llm.tokens import END_ID, map_token_ids
from autovalue.operators.ranking import small_or_plain

SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 1000


def token_rows(df: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None,
               end_id: int = END_ID) -> DataFrame:
    """Documents in ascending id order with their ids, end id included, and their place in the partition."""
    end = np.array([end_id], "<u4").tobytes()

    def build(batch: pa.RecordBatch, ids: list[bytes], state: dict) -> pa.RecordBatch:
        length = np.array([len(x) // 4 + 1 for x in ids], np.int64)
        offsets = np.concatenate([[0], np.cumsum(length)])
        values = np.frombuffer(b"".join(x + end for x in ids), "<i4")
        start = state.get("read", 0) + offsets[:-1]
        state["read"] = state.get("read", 0) + int(offsets[-1])
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(np.full(len(ids), TaskContext.get().partitionId(), np.int32)), pa.array(start),
            pa.array(length), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values)),
        ], ["doc_id", "shard", "shard_start", "n_tokens", "ids"])

    rows = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return map_token_ids(rows, "text", vocabulary, build, SCHEMA)


def write_token_files(rows: DataFrame, path: str) -> None:
    """Write the rows of ``token_rows`` with controlled encodings, row groups and pages."""
    options = {
        "parquet.writer.version": "PARQUET_2_0", "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size": PAGE_BYTES, "parquet.page.row.count.limit": PAGE_ROWS,
        "parquet.enable.dictionary": "true", "compression": "zstd",
    } | {f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "shard_start", "n_tokens")}
    rows.write.options(**options).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents with ``start``, the number of ids of all documents before them.

    Filters on ``doc_id`` reach the row groups and pages.  The place of each
    file comes from its total length: one row per file, summed over the
    lengths alone.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
              .select(F.col("shard"), F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first")))
    return files.join(small_or_plain(shards), "shard").select(
        "doc_id", (F.col("first") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def token_checksums(files: DataFrame) -> DataFrame:
    """Replace the ids by their unsigned CRC-32 as little-endian 32-bit integers."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            raw = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4").tobytes())
            cut = (4 * ids.offsets.to_numpy().astype(np.int64)).tolist()
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(cut, cut[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(crc, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(build, "doc_id long, start long, n_tokens long, ids_crc32 long")
