"""Daily figures of the served model over a request stream.

Each request counts once, however often it is retried, on the UTC day it was
made.  Every batch adds its own sums for the days it touches, so a late request
corrects its day without the earlier ones being read again, and a day's row is
the sum over the batches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from autovalue.functions.dates import utc_day
from autovalue.operators import scoring
from autovalue.operators.model import PriceModel
from autovalue.streaming.batches import read_batches, state_on_disk, write_batch
from autovalue.streaming.requests import request_stream

COUNTS = ("requests", "refused", "fallback", "priced")
SUMS = T.StructType([T.StructField("day", T.DateType()), *(T.StructField(c, T.LongType()) for c in COUNTS),
                     T.StructField("total", T.DoubleType())])


def daily_sums(requests: DataFrame, model: PriceModel) -> DataFrame:
    """Counts and total price of each day's requests, which must be distinct."""
    scored = scoring.mark_seen(scoring.mark_seen(scoring.score_requests(requests, model), model.company, "company", "_c"),
                               model.model, "model", "_m")
    valid = F.col("error").isNull()
    return scored.groupBy(utc_day(F.col("requested_at")).alias("day")).agg(
        F.count("*").alias("requests"), F.count_if(~valid).alias("refused"),
        F.count_if(valid & (F.col("_c").isNull() | F.col("_m").isNull())).alias("fallback"),
        F.count("price").alias("priced"), F.sum("price").alias("total"))


def publish_days(batch: DataFrame, number: int, folder: str, model: PriceModel) -> None:
    write_batch(batch, {"days": partial(daily_sums, model=model)}, number, folder)


def start_daily_figures(spark: SparkSession, source: str, model: PriceModel, folder: str, checkpoint: str, *,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start adding up the request files under ``source`` by day."""
    writer = (request_stream(spark, source, max_files_per_trigger).dropDuplicates(["request_id"]).writeStream
              .foreachBatch(partial(publish_days, folder=folder, model=model)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_on_disk(spark):
        return writer.start()


def read_days(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each day with a request, as of the last complete batch."""
    days = read_batches(spark, folder, "days", SUMS).groupBy("day").agg(*[F.sum(c).alias(c) for c in (*COUNTS, "total")])
    return days.select("day", "requests", "refused", "fallback", F.try_divide("total", "priced").alias("mean_price"))
