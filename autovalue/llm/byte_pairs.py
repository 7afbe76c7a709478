r"""Byte-level BPE encoding and decoding of whole texts by a file of ranks.

A text is split by a pattern, and each match is merged to tokens by itself.
Long texts are cut into overlapping chunks that are split in parallel.  A
match depends only on the text behind its start, so where two neighbouring
chunks both begin a match, they agree from there on: the text is stitched at
the first such place, and the pieces between stitches are encoded on their
own.  Texts with a gap that has no common place (one word or run of symbols
longer than the overlap) are cut anew into larger chunks, up to the whole
text, so ids always equal those of the text encoded at once.

Decoding joins the bytes of the ids, whatever characters they cut apart.

Null and empty texts have no ids.  Rows with equal ids are encoded each on
their own; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autovalue.llm.storage import stored
from autovalue.llm.text_arrays import chunks

RANKS = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No match depends on more characters behind its end, or behind its start if it is shorter.
LOOKAHEAD = 3

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 1_000
GROWTH = 8


def read_ranks(path: str | None = None) -> bytes:
    """The given rank file, or the default one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return f.read()


def parsed(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


def encoder(ranks: bytes, pattern: str) -> Callable[[str], list[int]]:
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=parsed(ranks), special_tokens={}).encode_ordinary


def id_lists(ids: list[list[int]]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])))


def encode_column(df: DataFrame, key: str, ranks, pattern: str) -> DataFrame:
    """Replace the column ``text`` by ``ids``; ``key`` gives the other columns with their types."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encoder(ranks.value, pattern)
        for batch in chunks(batches, "text"):
            texts = batch.column("text").to_pylist()
            others = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), id_lists([ids(t) if t else [] for t in texts])],
                                             [*others, "ids"])

    return df.mapInArrow(encode, f"{key}, ids array<int>")


def match_starts(text: str, pattern: str, chunk: int, overlap: int) -> tuple[list[int], list[int]]:
    """Where matches begin in the first ``overlap`` characters, and behind the first ``chunk`` ones, counted from there.

    The second list leaves out starts that the cut end of the text may have
    moved, and those behind white space, which a match can share out only if
    it sees the next character.
    """
    import regex

    starts = [m.start() for m in regex.finditer(pattern, text)]
    return ([p for p in starts if p < overlap],
            [p - chunk for p in starts if chunk <= p <= len(text) - LOOKAHEAD and not text[p - 1].isspace()])


def encode_long(texts: DataFrame, ranks, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """Ids of texts (key, text) by chunks that many tasks share; ``key`` must be unique."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                at = range(0, max(len(text) - overlap, 1), chunk)
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array([key] * len(at), pa.int64()), "chunk": pa.array(range(len(at)), pa.int32()),
                    "text": pa.array([text[a:a + chunk + overlap] if a != at[-1] else text[a:] for a in at])})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            head, tail = zip(*(match_starts(t, pattern, chunk, overlap) for t in batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("chunk"), pa.array(head, pa.list_(pa.int32())),
                                              pa.array(tail, pa.list_(pa.int32()))], ["key", "chunk", "head", "tail"])

    parts = stored(texts.mapInArrow(cut, "key long, chunk int, text string").repartition("key", "chunk"), "chunks")
    starts = parts.mapInArrow(split, "key long, chunk int, head array<int>, tail array<int>")
    along = Window.partitionBy("key").orderBy("chunk")
    stitches = stored(starts.select("key", "chunk", F.when(F.col("chunk") == 0, 0).otherwise(
        F.array_min(F.array_intersect("head", F.lag("tail").over(along)))).alias("begin"))
        .select("*", F.lead("begin").over(along).alias("next"),
                F.count_if(F.col("begin").isNull()).over(Window.partitionBy("key")).alias("gaps")), "stitches")
    pieces = parts.join(stitches.filter("gaps = 0"), ["key", "chunk"]).select("key", "chunk", F.when(
        F.col("next").isNull(), F.expr("substring(text, begin + 1)")).otherwise(
        F.expr(f"substring(text, begin + 1, {chunk} + next - begin)")).alias("text"))
    found = encode_column(pieces, "key long, chunk int", ranks, pattern).groupBy("key").agg(
        F.flatten(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).getField("ids")).alias("ids"))
    gaps = stitches.filter("gaps > 0").select("key", "chunk")
    if gaps.isEmpty():
        return found
    last = F.col("chunk") == F.max("chunk").over(Window.partitionBy("key"))
    own = parts.join(gaps, ["key", "chunk"]).select("key", "chunk", F.when(last, F.col("text")).otherwise(
        F.substring("text", 1, chunk)).alias("text"))
    whole = own.groupBy("key").agg(F.array_join(
        F.array_sort(F.collect_list(F.struct("chunk", "text"))).getField("text"), "").alias("text"))
    return found.unionByName(encode_long(whole, ranks, pattern, GROWTH * chunk, GROWTH * overlap))


def encode_texts(df: DataFrame, doc_id: str = "doc_id", text: str = "text", ranks: str | None = None,
                 pattern: str = PATTERN, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of its whole text."""
    shared = df.sparkSession.sparkContext.broadcast(read_ranks(ranks))
    rows = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    is_long = F.coalesce(F.length("text") > chunk + overlap, F.lit(False))
    short = encode_column(rows.filter(~is_long), "doc_id long", shared, pattern)
    long = stored(rows.filter(is_long).withColumn("key", F.monotonically_increasing_id()), "long-texts")
    if long.isEmpty():
        return short
    ids = encode_long(long.select("key", "text"), shared, pattern, chunk, overlap)
    return short.unionByName(long.select("key", "doc_id").join(ids, "key").select("doc_id", "ids"))


def decode_ids(df: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the column ``ids`` of a table (doc_id, ids) stands for."""
    shared = df.sparkSession.sparkContext.broadcast(read_ranks(ranks))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = parsed(shared.value)
        token = np.empty(max(ranks.values()) + 1, object)
        token[list(ranks.values())] = list(ranks)
        for batch in batches:
            ids = batch.column("ids")
            cut = ids.offsets.to_numpy()
            each = token[ids.values.to_numpy(zero_copy_only=False)]
            decoded = pa.array([b"".join(each[a:b]) for a, b in zip(cut, cut[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, decoded], ["doc_id", "ids", "decoded"])

    return df.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
