"""Importance resampling against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from autovalue.llm import importance
from autovalue.operators.ranking import ranked

SCHEMA = "doc_id long, text string, score string, rank long"


def expected(texts, target, percent, run_words, buckets):
    def runs(text):
        words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, run_words + 1)
                for i in range(len(words) - n + 1)], len(words)

    found = {d: runs(t) for d, t in texts}
    own, aim = Counter(b for r, _ in found.values() for b in r), Counter(b for t in target for b in runs(t)[0])
    s, t = sum(own.values()), sum(aim.values())
    rows = {}
    for d, (bs, words) in found.items():
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * (s + buckets) / ((own[b] + 1) * (t + buckets)))) for b in bs)
        h = int(hashlib.sha256(f"2024:{d}".encode()).hexdigest()[:8], 16)
        rows[d] = [d, len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words]
    able = sorted((r for r in rows.values() if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for i, r in enumerate(able[:percent * len(able) // 100]):
        r[4] = i + 1
    return sorted(tuple(r[:5]) for r in rows.values())


@pytest.mark.parametrize("run_words, percent", [(1, 10), (2, 55)])
def test_equals_plain_python(spark, run_words, percent):
    draw = random.Random(1)
    words = ["Car", "engine", "ÉTÉ", "année", "42", "x-y", "b_c", "road", "今天", "wheel", "\x7f", "sky"]
    texts = [(i, " ".join(draw.choice(words) for _ in range(draw.randint(1, 60)))) for i in range(900)]
    texts += [(900, None), (901, ""), (902, "-- !"), *((903 + i, "Car engine " * 15) for i in range(300))]
    target = ["car engine road", None, "wheel " * 9]
    df = spark.createDataFrame([(*r, "x", 1) for r in texts], SCHEMA)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample(df, aim, percent=percent, run_words=run_words, buckets=50)
    assert sorted(tuple(r) for r in found.collect()) == expected(texts, target, percent, run_words, 50)


def test_cutoff_among_ties_with_a_coarse_sketch(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 100)
                                    .cast("long").alias("score"))
    order = sorted(((-r["score"], r["doc_id"]) for r in rows.collect()))
    for draws in (1, 40, 3200, 5000):
        score, last = importance.cutoff(rows, draws, 5000, accuracy=20)
        assert (-score, last) == order[draws - 1]


def test_repeats_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "word " * 30, "x", 1)] * 40, SCHEMA)
    found = importance.resample(df, df, percent=10).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4] and len(found) == 40
    none = df.filter(F.lit(False))
    assert importance.resample(none, df).count() == 0 and importance.resample(df, none).count() == 40


def test_ranks_within_groups(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 7).cast("string")).alias("g"))
    found = ranked(rows, [F.col("id").desc()], ["g"]).collect()
    for g in {r["g"] for r in found}:
        own = sorted((r for r in found if r["g"] == g), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(own[0]["size"])) and [-r["id"] for r in own] == sorted(-r["id"] for r in own)
