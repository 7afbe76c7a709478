"""Title truncation at single spaces, then model extraction at runs of white space."""

from __future__ import annotations

from pyspark.sql import functions as F

from autovalue.functions import text

# Made-up titles for the test.
CASES = [
    # company, name, truncated, model
    ("Maruti", "Maruti Suzuki Swift Dzire VDI", "Maruti Suzuki Swift", "Swift"),
    ("Hyundai", "Hyundai Santro Xing XO", "Hyundai Santro Xing", "Santro"),
    ("Hyundai", "Hyundai Grand i10", "Hyundai Grand i10", "Grand"),
    ("Land", "Land Rover Freelander 2", "Land Rover Freelander", "Rover"),
    ("Maruti", "Maruti Alto LXi", "Maruti Alto LXi", "LXi"),
    ("Maruti", "Maruti Suzuki", "Maruti Suzuki", "Suzuki"),
    ("Maruti", "Maruti  Suzuki Swift", "Maruti  Suzuki", "Suzuki"),
    ("Tata", "Tata", "Tata", "Tata"),
    ("Ford", None, None, None),
    ("Ford", " ", " ", None),
    ("Tata", " A B C", " A B", "B"),
    ("Tata", "Tata Nano XE LX", "Tata Nano XE", "Nano"),
    ("maruti", "maruti suzuki alto", "maruti suzuki alto", "suzuki"),
    (None, "Škoda Octavia RS", "Škoda Octavia RS", "Octavia"),
    ("Tata", "Tata\tNano", "Tata\tNano", "Nano"),
    ("Tata", "Tata\u00a0Nano XE LX", "Tata\u00a0Nano XE LX", "Nano"),
]


def test_truncate_then_extract(spark):
    df = spark.createDataFrame([(c, n) for c, n, _, _ in CASES], "company string, name string")
    t = text.truncate_title(F.col("name"))
    out = df.select(t.alias("t"), text.model_word(t, F.col("company")).alias("m")).collect()
    assert [(r["t"], r["m"]) for r in out] == [(t_, m) for _, _, t_, m in CASES]


def test_titles_are_split_by_a_simple_pattern(spark, capsys):
    spark.range(1).select(text.title_words(F.col("id").cast("string"))).explain()
    assert ", [^ ]+, 0)" in capsys.readouterr().out
