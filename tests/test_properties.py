"""Properties over generated listings: cleaning partitions the input, the split is exact and stable."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from autovalue import params
from autovalue.operators import cleaning, split

TEXT = st.one_of(st.none(), st.sampled_from(["", "NA", "nan", "2014", "2014.0", " 2014", "12,000 kms", "45000kms",
                                             "Ask For Price", "4,25,000", "0", "LPG", "Petrol", "x y"]))
ROW = st.tuples(st.integers(1, 40), TEXT, TEXT, TEXT, TEXT)
RAW = "listing_id long, name string, company string, year string, Price string, kms_driven string, fuel_type string"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=40))
def test_kept_plus_dropped_is_the_input(spark, rows):
    df = spark.createDataFrame([(i, "Tata Nano", "Tata", y, p, k, f) for i, y, p, k, f in rows], RAW)
    tagged = cleaning.tag_listings(df, strict=False).cache()
    audit = cleaning.drop_audit(tagged, params.DROP_MODE_REASONS).collect()
    kept = cleaning.typed_clean(tagged).count()
    dropped = cleaning.rejected_listings(df).count()
    assert kept + dropped == len(rows) == audit[0]["rows_in"]
    assert sum(r["rows_dropped"] for r in audit) == dropped and audit[0]["rows_kept"] == kept
    tagged.unpersist()


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 60), max_size=80), st.sampled_from([0.1, 0.2, 0.5]))
def test_split_is_exact_and_disjoint(spark, ids, fraction):
    df = spark.createDataFrame([(i,) for i in ids], "listing_id long")
    hs = split.fit_hash_split(df, fraction=fraction, leaf_rows=4)
    flagged = hs.flag(df).collect()
    assert len(flagged) == len(ids)
    assert sum(r["is_test"] for r in flagged) == math.ceil(round(fraction * 10) * len(ids) / 10)


WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
TITLE = st.text(alphabet=st.sampled_from(list(WHITESPACE) + list("ab Z\u00e9\u0660\u200b")), max_size=12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), TITLE), st.sampled_from(["Maruti", "Tata", None])),
                min_size=1, max_size=30))
def test_titles_follow_python_splitting(spark, rows):
    from pyspark.sql import functions as F

    from autovalue.functions import text

    df = spark.createDataFrame(list(enumerate(rows)), "i int, r struct<name:string, company:string>")
    t = text.truncate_title(F.col("r.name"))
    got = df.select("i", t.alias("t"), text.model_word(t, F.col("r.company")).alias("m")).orderBy("i").collect()
    for row, (name, company) in zip(got, rows):
        if name is None:
            assert (row["t"], row["m"]) == (None, None)
            continue
        truncated = " ".join(name.split(" ")[:3])
        words = truncated.split()
        if company == "Maruti" and len(words) >= 3:
            model = words[2]
        else:
            model = words[1] if len(words) >= 2 else (words[0] if words else None)
        assert (row["t"], row["m"]) == (truncated, model)
