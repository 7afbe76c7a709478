"""Pack documents into training sequences of a fixed number of tokens.

Hierarchical residual packing: pieces are dealt to nodes of bounded size,
each node packs its pieces best-fit decreasing, and the sequences it leaves
emptiest go up a tree, where they are packed again as whole items.  After a
node's own packing at most one of its sequences is no more than half full,
and two sequences fit together only if one of them is, so a node sends up
only its ``carry`` emptiest; all others are final.

A document is its ids and an end id.  Only documents longer than a sequence
are cut; their first piece takes the remainder.  Null texts count as empty,
repeated document ids are packed as documents of their own, and an empty
table gives no rows.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autovalue.llm.storage import stored
from autovalue.llm.tokens import END_ID, map_token_ids

SEQUENCE_TOKENS = 1024
NODE_PIECES = 50_000
FAN_IN = 16
CARRY = 256


def cut_pieces(df: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None,
               capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: its document, number, first token, length and the checksum of its ids."""
    end = np.array([end_id], "<u4").tobytes()

    def build(batch: pa.RecordBatch, ids: list[bytes], state: dict) -> pa.RecordBatch:
        row, piece, start, length, crc = [], [], [], [], []
        for i, raw in enumerate(ids):
            raw, a, k = raw + end, 0, 0
            n = len(raw) // 4
            while a < n:
                b = a + ((n - a) % capacity or capacity)
                row.append(i), piece.append(k), start.append(a), length.append(b - a)
                crc.append(zlib.crc32(raw[4 * a:4 * b]))
                a, k = b, k + 1
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
             *(pa.array(x, pa.int64()) for x in (start, length, crc))],
            ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_token_ids(rows, "text", vocabulary, build,
                         "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(length: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's bin and offset, and the fill of each bin.

    Bins are kept by free room; a bit set of the rooms in use finds the
    tightest bin in constant time.
    """
    place, offset, fill = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for i in np.argsort(-length, kind="stable").tolist():
        n = int(length[i])
        fits = rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, k = capacity, len(fill)
            fill.append(0)
        place[i], offset[i] = k, fill[k]
        fill[k] += n
        if room > n:
            by_room[room - n].append(k)
            rooms |= 1 << (room - n)
    return place, offset, np.array(fill, np.int64)


def emptiest(fill: np.ndarray, capacity: int, carry: int) -> np.ndarray:
    """Whether each bin is among the ``carry`` emptiest that still have room."""
    chosen = np.zeros(len(fill), bool)
    chosen[np.argsort(fill, kind="stable")[:carry]] = True
    return chosen & (fill < capacity)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, node_pieces: int = NODE_PIECES, fan_in: int = FAN_IN,
         carry: int = CARRY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    ``pieces`` has doc_id, piece and length; it is counted and read again, so
    pass a stored table.
    """
    nodes = max(1, math.ceil(pieces.count() / node_pieces))
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields]

    def pack_node(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "start"], ignore_index=True)
        place, offset, fill = best_fit(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=rows["node"].astype("int64") * 2**32 + place, offset=offset,
                           fill=fill[place], open=emptiest(fill, capacity, carry)[place])

    dealt = pieces.withColumn("node", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(nodes)).cast("int"))
    packed = stored(dealt.groupBy("node").applyInPandas(
        pack_node, ", ".join([*columns, "node int", "sequence_id long", "offset long", "fill long", "open boolean"])),
        "packed")
    if nodes == 1:
        return packed.drop("node", "fill", "open")

    def merge_node(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("bin", ignore_index=True)
        place, offset, fill = best_fit(rows["fill"].to_numpy(), capacity)
        target = rows.groupby(place)["bin"].transform("min").to_numpy()
        return pd.DataFrame({
            "node": rows["node"], "bin": target, "fill": fill[place], "open": emptiest(fill, capacity, carry)[place],
            "parts": [[*map(int, p)] for p in rows["parts"]],
            "shifts": [[int(s) + int(o) for s in x] for x, o in zip(rows["shifts"], offset)]})

    schema = "node int, bin long, fill long, open boolean, parts array<long>, shifts array<long>"
    level = packed.filter("open").select("node", F.col("sequence_id").alias("bin"), "fill").distinct()
    level = level.select("node", "bin", "fill", F.lit(True).alias("open"), F.array("bin").alias("parts"),
                         F.array(F.lit(0).cast("long")).alias("shifts"))
    final = []
    while nodes > 1:
        nodes = math.ceil(nodes / fan_in)
        merged = (level.withColumn("node", F.floor(F.col("node") / fan_in).cast("int"))
                  .groupBy("node").applyInPandas(merge_node, schema))
        # Sequences that were joined become one item, with the places of all its first-level parts.
        level = stored(merged.groupBy("node", "bin", "fill", "open").agg(
            F.flatten(F.collect_list("parts")).alias("parts"), F.flatten(F.collect_list("shifts")).alias("shifts")),
            "merged")
        final.append(level.filter("not open") if nodes > 1 else level)
        level = level.filter("open")
    moved = final[0]
    for more in final[1:]:
        moved = moved.unionByName(more)
    moved = moved.select("bin", F.explode(F.arrays_zip("parts", "shifts")).alias("m")).select(
        F.col("m.parts").alias("sequence_id"), F.col("bin").alias("target"), F.col("m.shifts").alias("shift"))
    return packed.join(moved, "sequence_id", "left").select(
        *pieces.columns, F.coalesce("target", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def pack_documents(df: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None,
                   capacity: int = SEQUENCE_TOKENS, **options) -> DataFrame:
    """Tokenise, cut and pack documents; one row per piece."""
    return pack(stored(cut_pieces(df, doc_id, text, vocabulary, capacity), "pieces"), capacity, **options)
