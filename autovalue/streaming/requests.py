"""Streaming request scoring and running error counts.

Both queries read request files with a fixed schema, so no inference runs
on a stream, and keep their progress in a checkpoint folder: a stopped and
restarted query resumes from the last committed batch, losing and repeating
nothing.

- Scoring is stateless: each batch is validated and priced with a model
  loaded once when the query starts (its lookups are static, broadcast
  sides of a stream-static join), and appended to a Parquet file sink whose
  commit log makes the output exactly-once.
- Error monitoring keeps one running count per error value (six keys, so the
  state stays tiny whatever the volume).  Late rows count like any other:
  there is no watermark and nothing is evicted.  Each batch rewrites the
  complete counts to a table, so a replayed batch writes the same content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from autovalue import params
from autovalue.operators import scoring
from autovalue.operators.model import PriceModel
from autovalue.sources.tables import REQUESTS_SCHEMA


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def scored_schema(spark: SparkSession, model: PriceModel) -> T.StructType:
    """Schema of the scored rows, so the sink can be read even before its first file."""
    return scoring.score_requests(spark.createDataFrame([], REQUESTS_SCHEMA), model).schema


def read_scored(spark: SparkSession, sink: str, model: PriceModel) -> DataFrame:
    """The committed rows of a scoring sink (its commit log decides which files count)."""
    return spark.read.schema(scored_schema(spark, model)).parquet(sink)


def start_scoring(spark: SparkSession, source: str, model: PriceModel, sink: str, checkpoint: str, *,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start scoring the request files under ``source`` into a Parquet sink at ``sink``."""
    scored = scoring.score_requests(request_stream(spark, source, max_files_per_trigger), model)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_error_counts(spark: SparkSession, source: str, vocabulary: Sequence[str], table: str, checkpoint: str, *,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping running request counts per first failing check, rewritten to ``table`` each batch."""
    validated = scoring.validate_requests(request_stream(spark, source, max_files_per_trigger), vocabulary)
    counts = validated.groupBy("error").agg(F.count(F.lit(1)).alias("requests"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def error_counts_table(spark: SparkSession, table: str) -> DataFrame:
    """The published counts as exactly six rows (null error for valid requests), zeros included."""
    schema = "error string, requests bigint"
    try:
        counts = spark.read.schema(schema).parquet(table)
    except AnalysisException:
        # No batch has run yet: every count is zero.
        counts = spark.createDataFrame([], schema)
    e = F.col("error")
    names = list(params.REQUEST_ERRORS)
    agg = counts.agg(F.sum(F.when(e.isNull(), F.col("requests"))).alias("_valid"),
                     *[F.sum(F.when(e == n, F.col("requests"))).alias(f"_e{i}") for i, n in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(n).alias("error"), F.col(f"_e{i}").alias("requests"))
                     for i, n in enumerate(names)],
                   F.struct(F.lit(None).cast("string").alias("error"), F.col("_valid").alias("requests")))
    return agg.select(F.inline(rows)).select("error", F.coalesce(F.col("requests"), F.lit(0)).cast("bigint")
                                             .alias("requests"))
