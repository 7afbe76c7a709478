"""Reading raw and vendor listing CSV files.

Fields are read as text with a fixed header, ``"`` as both quote and escape
character (so doubled quotes inside a quoted field are one quote), and no
trimming.  NA words are nulled afterwards, exactly, as a pandas-style reader
would.  Files stay splittable: multi-line records are opt-in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue.functions.text import null_na

ROW_NUMBER_HEADERS = ("_c0", "Unnamed: 0")


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Headed CSV with every column as text; no schema inference, blanks kept."""
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", multiline).option("encoding", "UTF-8")
            .csv(path))


def read_listings_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Raw listing files: all columns text, NA words null in every column; extra columns pass through."""
    df = read_csv_text(spark, path, multiline)
    return df.select(*[null_na(F.col(f"`{c}`")).alias(c) for c in df.columns])


def read_golden_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Vendor's cleaned listings: the unnamed row-number column dropped, year int, Price and distance bigint."""
    df = read_csv_text(spark, path, multiline)
    df = df.drop(*[c for c in df.columns if c in ROW_NUMBER_HEADERS or c == ""])
    types = {"year": "int", "Price": "bigint", "kms_driven": "bigint"}
    return df.select(*[
        (null_na(F.col(f"`{c}`")).cast(types[c]) if c in types else null_na(F.col(f"`{c}`"))).alias(c)
        for c in df.columns
    ])
