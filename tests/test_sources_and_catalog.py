"""CSV readers, the catalog document and its lookups, on small made-up inputs."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from autovalue.operators import catalog
from autovalue.sources.csv import read_golden_csv, read_listings_csv
from tests.conftest import assert_same_rows

# Made-up listing rows for the test: quoted commas, doubled quotes, blanks, NA words, Unicode.
LISTINGS_CSV = '''listing_id,name,company,year,Price,kms_driven,fuel_type,extra
"1","Maruti Suzuki Swift, VDI","Maruti","2014","4,25,000","28,000 kms","Petrol","x"
"2","Tata ""Nano"" XE","Tata","NA","","null"," Diesel","y"
"3","  Škoda  Octavia ","","n/a","Ask For Price","#N/A","Null",""
4,,Ford,2015,100,10 kms,NaN,z
'''

GOLDEN_CSV = ''',name,company,year,Price,kms_driven,fuel_type
"0","Maruti Suzuki Swift","Maruti","2014","425000","28000","Petrol"
"1","Tata ""Nano"" XE","","2015","100000","NA","Diesel"
'''


def test_listings_csv(spark, scratch_dir):
    path = scratch_dir + "/listings.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(LISTINGS_CSV)
    got = read_listings_csv(spark, path).collect()
    assert_same_rows(got, [
        ("1", "Maruti Suzuki Swift, VDI", "Maruti", "2014", "4,25,000", "28,000 kms", "Petrol", "x"),
        ("2", 'Tata "Nano" XE', "Tata", None, None, None, " Diesel", "y"),
        ("3", "  Škoda  Octavia ", None, None, "Ask For Price", None, "Null", None),
        ("4", None, "Ford", "2015", "100", "10 kms", None, "z"),
    ])


def test_golden_csv_drops_row_numbers_and_types(spark, scratch_dir):
    for name, text in (("with_index.csv", GOLDEN_CSV),
                       ("without_index.csv", "\n".join(line.split(",", 1)[1] for line in GOLDEN_CSV.splitlines()))):
        path = f"{scratch_dir}/{name}"
        with open(path, "w", encoding="utf-8") as f:
            f.write(text + "\n")
        df = read_golden_csv(spark, path)
        assert df.columns == ["name", "company", "year", "Price", "kms_driven", "fuel_type"]
        assert dict(df.dtypes)["Price"] == "bigint" and dict(df.dtypes)["year"] == "int"
        assert_same_rows(df.collect(), [("Maruti Suzuki Swift", "Maruti", 2014, 425000, 28000, "Petrol"),
                                        ('Tata "Nano" XE', None, 2015, 100000, None, "Diesel")])


DOC = json.dumps({"Tata": ["Nano", "Nexon", "Nano"], "BMW": ["X1"], "Tata ": [], "audi": ["A4"]})


def test_catalog_options_and_pairs(spark):
    doc = spark.createDataFrame([(1, DOC)], "doc_id long, body string")
    opts = {r["company"]: (r["models"], r["position"]) for r in catalog.catalog_options(doc).collect()}
    assert opts == {"Tata": (["Nano", "Nexon", "Nano"], 2), "BMW": (["X1"], 1), "Tata ": ([], 3),
                    "audi": (["A4"], 4)}
    pairs = sorted(tuple(r) for r in catalog.catalog_pairs(doc).collect())
    assert pairs == [("BMW", 1, "X1"), ("Tata", 1, "Nano"), ("Tata", 2, "Nexon"), ("Tata", 3, "Nano"),
                     ("audi", 1, "A4")]


def test_request_lookups_and_gaps(spark):
    doc = spark.createDataFrame([(1, DOC)], "doc_id long, body string")
    req = spark.createDataFrame([(1, "Tata", "Nano"), (2, "tata", "Nano"), (3, None, "X1"), (4, "BMW", None),
                                 (5, "BMW", "X1")], "request_id long, company string, model string")
    models = {r["request_id"]: r["models"] for r in
              catalog.request_model_options(req, catalog.catalog_options(doc)).collect()}
    assert models == {1: ["Nano", "Nexon", "Nano"], 2: [], 3: [], 4: ["X1"], 5: ["X1"]}
    hits = {r["request_id"]: r["in_catalog"] for r in catalog.request_catalog_check(req, catalog.catalog_pairs(doc))
            .collect()}
    assert hits == {1: True, 2: False, 3: False, 4: False, 5: True}
    clean = spark.createDataFrame([("Tata", "Nano"), ("Tata", "Zest"), ("BMW", None), (None, "X")],
                                  "company string, model string")
    gaps = sorted(tuple(r) for r in catalog.catalog_gaps(catalog.catalog_pairs(doc), clean).collect())
    assert gaps == [("BMW", "X1", "catalog_only"), ("Tata", "Nexon", "catalog_only"),
                    ("Tata", "Zest", "listings_only"), ("audi", "A4", "catalog_only")]
    derived = {r["company"]: r["models"] for r in catalog.catalog_from_listings(
        clean.withColumn("model", F.col("model"))).collect()}
    assert derived == {"Tata": ["Nano", "Zest"], "BMW": []}
