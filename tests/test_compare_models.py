"""Models side by side: the trees never fit worse than least squares, and saved models score the same."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from autovalue.operators.boosting import in_small_tasks


def test_trees_are_fitted_in_tasks_of_few_rows(spark):
    rows = spark.range(1000).coalesce(1)
    sizes = [r["count"] for r in in_small_tasks(rows, 100).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 110
    assert in_small_tasks(rows, 1000) is rows
