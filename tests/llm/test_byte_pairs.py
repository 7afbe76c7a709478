"""Byte-pair ids of chunked texts equal those of whole texts, and decode to the same bytes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from autovalue.llm import byte_pairs

SCHEMA = "doc_id long, text string, ids string, key long"


@pytest.fixture(scope="module")
def whole():
    return byte_pairs.encoder(byte_pairs.read_ranks(), byte_pairs.PATTERN)


def mixed_texts(n):
    # Made-up text of pieces at which matches begin and end in unusual ways.
    draw = random.Random(3)
    pieces = [" ", "  ", "\n", "\n\n ", "a", " the", "'re", "'s", "'", "12", "!!", "今天", "\xa0", "\x85", "\x1c", "é", "\t", "🎉",
              "ab" * 30, "=" * 70]
    return ["".join(draw.choice(pieces) for _ in range(draw.randint(1, 500))) for _ in range(n)]


@pytest.mark.parametrize("chunk, overlap", [(50, 12), (200, 40)])
def test_ids_equal_those_of_whole_texts(spark, whole, chunk, overlap):
    texts = [None, "", "a" * 900, " " * 700, "\n" * 300 + "b", *mixed_texts(150)]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(df, chunk=chunk, overlap=overlap)).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == whole(text) and bytes(r["decoded"]) == text.encode()


def test_repeated_rows_and_empty_tables(spark, whole):
    text = " ".join(mixed_texts(40))
    df = spark.createDataFrame([(1, text, "x", 1)] * 3 + [(None, "short", "x", 1)], SCHEMA)
    found = byte_pairs.encode_texts(df, chunk=300, overlap=40).collect()
    assert sorted((r["doc_id"] or 0, r["ids"]) for r in found) == [(0, whole("short")), *[(1, whole(text))] * 3]
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(df.filter(F.lit(False)))).count() == 0
