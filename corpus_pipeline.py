"""Prepare a corpus for training in five stages.

Low-quality documents go, repeated lines are cut out, one document of each
group of near-duplicates stays, sources are mixed to their target shares, and
the result is packed into training sequences.  Each stage gets the session,
the documents that the stage before it kept, and the folder of tables; ``run``
writes every stage's result to the shared folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue.llm import jobs, line_dedup, line_quality, near_duplicates, packing, source_mixing
from autovalue.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base rules and consist mostly of content lines."""
    field = line_quality.train_line_field(jobs.labelled(spark, sf_dir, "quality"), good="label")
    return line_quality.kept_rows(docs, field)


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out repeated lines; documents left without a word go."""
    cut = line_dedup.without_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).filter(F.col("text").rlike(source_mixing.WORD))


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of lowest id of each group."""
    return near_duplicates.first_of_groups(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some more than once, so that sources reach their shares of words."""
    return source_mixing.mix_documents(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences; one row per piece."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("near-duplicate removal", near_deduplication),
    ("source mixing", source_mixture),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
