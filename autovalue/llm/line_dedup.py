"""Remove lines that repeat, exactly or nearly, across all documents.

Lines are lower-cased and reduced to letters and digits.  Equal lines are
found by a hash.  To find edited copies, every line gets a SimHash of its words,
cut into ``BLOCKS`` blocks: by the pigeonhole principle, two SimHashes that
differ in fewer bits share a block.  So short a block alone would join most
lines by chance, so each one's join key also holds two of the line's words,
the first in an order of the block's own that tends to put long words in front.
In lines of many words, two are often shared by chance, the more so the more
lines there are; a third word then takes the place of all but one of the block's bits.
A second SimHash, in which long words weigh more, rules out most pairs of
lines that share a key by chance.  Every pair that shares a key, has such SimHashes at most ``MOST_BITS`` apart and
lengths that allow a normalised edit similarity of ``SIMILARITY`` is compared
letter by letter, and linked if it has it.  Of each connected group the first line, by document id and place, stays and
all others go.

Lines are written once.  Their join keys are shuffled in packed form and never
written as rows; only lines that may be similar to another go on.  Most of
those meet the others of their origin in one task, so each text is sent once, not with every pair.

Characters from U+0800 on count as words of their own, since many of their
scripts don't put spaces between words.  Edited lines that share fewer than two
words are not found.  Lines without letters or digits always stay.  Null texts
stay null, empty ones empty, and a text may lose all its lines.  Rows with equal
ids count as one document: a line cut from one is cut from all.  An empty
table gives no rows, and other columns are kept whatever their names.

Time to compare two similar lines grows with the square of their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from autovalue.llm.linking import connected_groups, link_buckets
from autovalue.llm.storage import stored
from autovalue.llm.text_arrays import HASH_BASE, Texts, chunks, mix
from autovalue.operators.ranking import small_or_plain

SIMILARITY = 0.9
BLOCKS = 16
BLOCK_BITS = 3
MOST_BITS = 30
LIMIT = 1 - SIMILARITY + 1e-9
# Edits for each character of both lines at the limit.
MOST_EDITS = LIMIT / (2 - LIMIT)
OWN_WORD = r"([\x{800}-\x{10FFFF}])"
NO_WORD = np.uint64(2**64 - 1)
# A third word of lower rank joins the key.  Long lines have one under most keys, lines of few words hardly ever.
THIRD_WORD = np.uint64(2**64 // 64)
# Join keys are sorted and compared in so many parts.
PARTS = 512
# A line under one of its join keys; ``key`` is half of its own hash.
SIMHASH = np.dtype([("simhash", np.uint64), ("more", np.uint32)])
ENTRY = np.dtype([("bucket", np.uint32), ("number", np.uint64), *SIMHASH.descr, ("key", np.uint32), ("length", np.uint32)])
# Larger buckets are left to the joins that link lines.
MOST_PAIRED = 20_000
# So many lines are compared in one task at most; larger groups are left to the same joins.
MOST_AT_HOME = 500
# So many bits of weight 8 can be counted in one byte.
RUN = 31
RUNS_AT_ONCE = 16384
RUN_BITS = 10
# SimHashes rule out nearly all pairs, so many lines of a bucket can meet the others at a time.
PIVOTS = 10_000


def normalised(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def lines_of(df: DataFrame) -> DataFrame:
    """``doc``, ``place`` and normalised ``line`` of every line of ``doc`` and ``text``."""
    return df.select("doc", F.posexplode(F.split("text", "\n")).alias("place", "raw")).select(
        "doc", "place", normalised(F.col("raw")).alias("line"))


def simhashes(codes: np.ndarray, weight: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two rows of 96 bits for each line: those set in over half of its words' codes, by number and by weight.

    ``first`` holds the index of each line's first word.
    """
    runs = np.union1d(first, np.arange(0, len(codes), RUN))
    counts, weights = [], []
    for a in range(0, len(codes), RUN * RUNS_AT_ONCE):
        part = codes[a:a + RUN * RUNS_AT_ONCE]
        inside = runs[np.searchsorted(runs, a):np.searchsorted(runs, a + len(part))] - a
        halves = [c.view(np.uint8).reshape(-1, 8) for c in (part, mix(part))]
        bits = np.unpackbits(np.concatenate(halves, axis=1)[:, :12], axis=1)
        counts.append(np.add.reduceat(bits, inside, axis=0, dtype=np.uint8))
        bits *= weight[a:a + len(part), None]
        weights.append(np.add.reduceat(bits, inside, axis=0, dtype=np.uint8))
    runs = np.searchsorted(runs, first)
    count, total = (np.add.reduceat(np.concatenate(c).astype(np.int32), runs, axis=0) for c in (counts, weights))
    return (2 * count > np.diff(first, append=len(codes))[:, None],
            2 * total > np.add.reduceat(weight.astype(np.int32), first)[:, None])


def block_keys(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The SimHash by weight of every line, in two fields, and a join key for each block of the plain one.

    No line may be empty.
    """
    texts = Texts(lines)
    if (texts.data >= 0xE0).any():
        texts = Texts(pc.replace_substring_regex(lines, OWN_WORD, r" \1 "))
    words = texts.words()
    first = np.searchsorted(words.row, np.arange(texts.rows))
    count = np.diff(first, append=len(words))
    # Every doubling of a word's length doubles its weight and halves its rank: any two lines share short words.
    longer = np.searchsorted([2, 4, 8], words.end - words.start, side="right").astype(np.uint8)
    plain, weighted = simhashes(words.hash, np.uint8(1) << longer, first)
    block = np.packbits(plain[:, :BLOCKS * BLOCK_BITS].reshape(texts.rows, BLOCKS, BLOCK_BITS), axis=2)[:, :, 0]
    keys = np.empty((texts.rows, BLOCKS), np.uint64)
    for k in range(BLOCKS):
        rank = (words.hash * mix(np.array([2 * k + 1]))[0] | np.uint64(1)) >> longer.astype(np.uint64)
        lowest = np.minimum.reduceat(rank, first)
        rank[rank == np.repeat(lowest, count)] = NO_WORD
        second = np.minimum.reduceat(rank, first)
        rank[rank == np.repeat(second, count)] = NO_WORD
        third = np.minimum.reduceat(rank, first)
        two = mix(lowest * HASH_BASE + second)
        # The first bit of a block is its highest.
        key = np.where(third < THIRD_WORD, mix(two * HASH_BASE + third) + (block[:, k] & 128), two + block[:, k])
        keys[:, k] = mix(key + np.uint64(k << 8))
    return np.packbits(weighted, axis=1).view(SIMHASH)[:, 0], keys


def numbered_lines(documents: DataFrame) -> DataFrame:
    """Every line with a letter or digit, written once with a ``number``, two hashes and its length."""
    lines = lines_of(documents).filter("line != ''")
    return stored(lines.select(
        F.monotonically_increasing_id().alias("number"), "doc", "place", F.xxhash64("line").alias("key"),
        F.xxhash64(F.lit(1), "line").alias("key2"), F.length("line").alias("length"), "line"), "lines")


def packed_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The join keys of all lines, dealt by key over ``PARTS`` parts.

    Each row holds the entries of many lines for one part, byte by byte: all
    first bytes, then all second ones.  Most of them hardly vary and take no space when compressed.
    """
    for batch in batches:
        for lines in chunks([batch], "line"):
            # One copy of a line stands for the others.
            _, first = np.unique(lines.column("key").to_numpy(), return_index=True)
            lines = lines.take(pa.array(np.sort(first)))
            simhash, keys = block_keys(lines.column("line"))
            entries = np.empty(keys.size, ENTRY)
            entries["bucket"] = (keys >> np.uint64(32)).ravel()
            for name in SIMHASH.names:
                entries[name] = np.repeat(simhash[name], BLOCKS)
            for name in ("number", "key", "length"):
                entries[name] = np.repeat(lines.column(name).to_numpy().astype(ENTRY[name]), BLOCKS)
            part = (keys % np.uint64(PARTS)).astype(np.uint16).ravel()
            order = np.argsort(part, kind="stable")
            parts, start = np.unique(part[order], return_index=True)
            planes = np.split(entries[order].view(np.uint8).reshape(-1, ENTRY.itemsize), start[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts.astype(np.int32)), pa.array([p.T.tobytes() for p in planes], pa.binary())], ["part", "entries"])


def may_match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``may_be_similar`` for entries."""
    x, y = a["length"].astype(np.int64), b["length"].astype(np.int64)
    return (np.abs(x - y) <= (x + y) * MOST_EDITS) & (
        np.bitwise_count(a["simhash"] ^ b["simhash"]) + np.bitwise_count(a["more"] ^ b["more"]) <= MOST_BITS)


def likely_members(part: pa.Table) -> pa.Table:
    """The lines of one part's buckets that may be similar to another of their bucket.

    Buckets are named after their members, so that those with the same ones
    become equal.  All lines of very large buckets stay.
    """
    planes = [np.frombuffer(p, np.uint8).reshape(ENTRY.itemsize, -1) for p in part.column("entries").to_pylist()]
    entries = np.ascontiguousarray(np.concatenate(planes, axis=1).T).view(ENTRY)[:, 0]
    entries = entries[np.argsort(entries["bucket"], kind="stable")]
    start = np.flatnonzero(np.diff(entries["bucket"], prepend=~entries["bucket"][:1]))
    entries = entries[np.repeat(np.diff(start, append=len(entries)) > 1, np.diff(start, append=len(entries)))]
    entries = entries[np.lexsort([entries[c] for c in ("number", "key", "length", "simhash", "bucket")])]
    copy = np.zeros(len(entries), bool)
    copy[1:] = np.logical_and.reduce([entries[c][1:] == entries[c][:-1] for c in ("key", "length", "simhash", "bucket")])
    entries = entries[~copy]
    bucket = np.cumsum(np.diff(entries["bucket"], prepend=entries["bucket"][:1]) != 0)
    size = np.bincount(bucket)[bucket] if len(entries) else bucket
    kept = size > MOST_PAIRED
    left = np.flatnonzero(~kept)
    for step in range(1, MOST_PAIRED):
        left = left[left + step < len(entries)]
        left = left[bucket[left] == bucket[left + step]]
        if not len(left):
            break
        near = left[may_match(entries[left], entries[left + step])]
        kept[near] = kept[near + step] = True
    entries, bucket = entries[kept], bucket[kept]
    _, start, at = np.unique(bucket, return_index=True, return_inverse=True)
    numbers = entries["number"]
    names = np.add.reduceat(mix(numbers), start)[at] if len(start) else numbers
    lowest = np.minimum.reduceat(numbers, start)[at] if len(start) else numbers
    return pa.table({"bucket": names.view(np.int64), "lowest": lowest.view(np.int64), "number": entries["number"].view(np.int64),
                     "length": entries["length"].astype(np.int32), "simhash": entries["simhash"].astype(np.int64),
                     "more": entries["more"].astype(np.int64)})


def bucket_members(lines: DataFrame) -> DataFrame:
    """``bucket`` and ``id`` of the lines that share a join key with one that may be similar.

    The field ``home`` of an id is the lowest line of all its buckets, where most lines of
    one origin meet, or the line itself if over ``MOST_AT_HOME`` would.
    """
    packed = lines.select("number", "key", "length", "line").mapInArrow(packed_keys, "part int, entries binary")
    members = stored(packed.groupBy("part").applyInArrow(
        likely_members, "bucket long, lowest long, number long, length int, simhash long, more long").distinct(), "bucket-members")
    homes = stored(members.groupBy("number").agg(F.min("lowest").alias("home")), "homes")
    large = homes.groupBy("home").agg(F.count("*").alias("n")).filter(F.col("n") > MOST_AT_HOME).select("home", "n")
    homes = homes.join(large, "home", "left").select(
        "number", F.when(F.col("n").isNull(), F.col("home")).otherwise(F.col("number")).alias("home"))
    return members.join(homes, "number").select("bucket", F.struct("number", "length", "simhash", "more", "home").alias("id"))


def may_be_similar(a: str, b: str) -> Column:
    """Whether two line ids of different homes are close enough in length and SimHash for similar lines."""
    x, y = F.col(a), F.col(b)
    return (x["home"] != y["home"]) & (F.abs(x["length"] - y["length"]) <= (x["length"] + y["length"]) * MOST_EDITS) & (
        F.bit_count(x["simhash"].bitwiseXOR(y["simhash"])) + F.bit_count(x["more"].bitwiseXOR(y["more"])) <= MOST_BITS)


def letter_runs(letters: np.ndarray) -> np.ndarray:
    """How often each hash of three letters in a row occurs."""
    code = (letters[:-2] * np.uint32(961) + letters[1:-1] * np.uint32(31) + letters[2:]) * np.uint32(0x9E3779B1)
    return np.bincount(code >> np.uint32(32 - RUN_BITS), minlength=1 << RUN_BITS)


def edits_between(line: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Edit distances from one line to others, all at once; letters are code points.

    One bit for each letter of the others tells whether the distance rises or falls
    there, so each letter of ``line`` takes a few steps on whole integers (Myers 1999).
    """
    size = np.array([len(o) + 1 for o in others])
    start = np.cumsum(size) - size
    letters = np.zeros(size.sum(), np.uint32)
    for a, other in zip(start, others):
        letters[a:a + len(other)] = other

    def flags(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    lowest = np.zeros(len(letters), bool)
    lowest[start] = True
    every, lowest = flags(letters != 0), flags(lowest)
    where = {letter: flags(letters == letter) for letter in set(line.tolist())}
    up, down = every, 0
    for letter in line.tolist():
        same = where[letter]
        level = (((same & up) + up) ^ up | same | down) & every
        more = ((down | (every ^ (level | up))) << 1 | lowest) & every
        up, down = (up & level) << 1 & every | (every ^ (level | more)), more & level
    rise, fall = (np.unpackbits(np.frombuffer(n.to_bytes(len(letters) // 8 + 1, "little"), np.uint8), bitorder="little")
                  for n in (up, down))
    return len(line) + np.add.reduceat(rise[:len(letters)].astype(np.int64) - fall[:len(letters)], start)


def similarity_limits(line: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Most edits from a line to each of the others at which they are similar."""
    return ((len(line) + np.array([len(o) for o in others], np.int64)) * MOST_EDITS).astype(np.int64)


def code_points(lines: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(line.encode("utf-32-le"), np.uint32) for line in lines.to_pylist()]


def homes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each home, from batches in their order."""
    waiting, last = [], None
    for batch in batches:
        home = batch.column("home").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(home)) + 1), len(home)]
        for a, b in zip(cuts, cuts[1:]):
            if waiting and home[a] != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
            last = home[a]
    if waiting:
        yield pa.Table.from_batches(waiting)


def links_at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join all similar lines of each home; lines joined already are not compared.

    One edit replaces three runs of three letters at most, so it changes their counts by six or less.
    """
    for rows in homes_of(batches):
        if rows.num_rows < 2:
            continue
        ids = rows.column("id").combine_chunks()
        entries = np.empty(len(ids), ENTRY)
        for name in ("length", "simhash", "more"):
            entries[name] = ids.field(name).to_numpy().astype(ENTRY[name])
        texts = code_points(rows.column("line"))
        runs = np.array([letter_runs(t) for t in texts], np.int32)
        group, links = np.arange(len(ids)), []
        for i in range(len(ids) - 1):
            near = np.flatnonzero(may_match(entries[i], entries[i + 1:]) & (group[i + 1:] != group[i])) + i + 1
            if len(near):
                limit = similarity_limits(texts[i], [texts[j] for j in near])
                near = near[np.abs(runs[near] - runs[i]).sum(axis=1) <= 6 * (limit + 1)]
            if len(near):
                others = [texts[j] for j in near]
                for j in near[edits_between(texts[i], others) <= similarity_limits(texts[i], others)]:
                    links.append((j, i))
                    group[group == group[j]] = group[i]
        if links:
            id_, pivot = (ids.take(pa.array(end)) for end in zip(*links))
            yield pa.RecordBatch.from_arrays([id_, pivot], ["id", "pivot"])


def similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Normalised edit distance 2e / (a + b + e) of lines ``x`` and ``y``; pairs over the limit go."""
    for batch in batches:
        near, distances = [], []
        for i, (x, y) in enumerate(zip(code_points(batch.column("x")), code_points(batch.column("y")))):
            most = similarity_limits(x, [y])[0]
            if np.abs(letter_runs(x) - letter_runs(y)).sum() > 6 * (most + 1):
                continue
            edits = edits_between(x, [y])[0]
            if edits <= most:
                near.append(i)
                distances.append(2 * edits / (len(x) + len(y) + edits))
        kept = batch.select(["id", "pivot"]).take(pa.array(near, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(distances, pa.float64())], ["id", "pivot", "distance"])


def home_links(members: DataFrame, lines: DataFrame) -> DataFrame:
    """``id`` and ``pivot`` of similar lines that have one home."""
    ids = members.select("id").distinct()
    shared = stored(ids.join(ids.groupBy("id.home").agg(F.count("*").alias("n")).filter("n > 1").select("home"),
                             F.col("id.home") == F.col("home")).select("home", "id", "id.number"), "line-homes")
    texts = lines.select("number", "line").join(small_or_plain(shared), "number").select("home", "id", "line")
    return texts.repartition("home").sortWithinPartitions("home").mapInArrow(
        links_at_home, StructType([StructField(end, texts.schema["id"].dataType) for end in ("id", "pivot")]))


def edit_distances(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """``distance`` of every pair of line ids whose lines are similar."""
    pairs = stored(pairs, "line-pairs")
    ends = stored(pairs.select(F.explode(F.array("id.number", "pivot.number")).alias("number")).distinct(), "line-ends")
    texts = stored(lines.select("number", "line").join(small_or_plain(ends), "number"), "line-texts")
    both = pairs.join(texts.select(F.col("number").alias("a"), F.col("line").alias("x")), F.col("id.number") == F.col("a")).join(
        texts.select(F.col("number").alias("b"), F.col("line").alias("y")), F.col("pivot.number") == F.col("b"))
    both = both.select("id", "pivot", "x", "y")
    return both.mapInArrow(similar_pairs, StructType(both.schema.fields[:2]).add("distance", DoubleType()))


def repeated_lines(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc`` and ``places``, the lines to remove, of every document that has any."""
    lines = numbered_lines(df.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")))
    firsts = stored(lines.groupBy("key", "key2").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n"))
                    .filter("n > 1").drop("n"), "copied-lines")
    copies = lines.join(small_or_plain(firsts), ["key", "key2"]).filter(F.struct("doc", "place") != F.col("first")).select(
        "doc", "place")
    members = stored(bucket_members(lines), "line-buckets")
    links = link_buckets(members, lambda pairs: edit_distances(pairs, lines), LIMIT, may_be_similar, PIVOTS,
                         stored(home_links(members, lines), "home-links"))
    groups = stored(connected_groups(links).select("id.number", "group"), "line-groups")
    # The line that was compared stands for its copies, of which the first counts.
    found = lines.select("number", "doc", "place", "key", "key2").join(small_or_plain(groups), "number").join(
        small_or_plain(firsts), ["key", "key2"], "left")
    found = stored(found.select("group", F.coalesce("first", F.struct("doc", "place")).alias("line")), "edited-lines")
    stays = found.groupBy("group").agg(F.min("line").alias("stays"))
    edited = found.join(stays, "group").filter("line != stays").select("line.doc", "line.place")
    return copies.unionByName(edited).groupBy("doc").agg(F.collect_set("place").alias("places"))


def without_repeated_lines(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           removed: str | None = None) -> DataFrame:
    """All rows, with repeated lines cut out of the text; ``removed`` names a column for their number."""
    gone = stored(repeated_lines(df, doc_id, text), "repeated-lines").select(F.col("doc").alias("_doc"), "places")
    rows = df.select(F.struct("*").alias("_row"), F.col(doc_id).alias("_id")).join(
        small_or_plain(gone), F.col("_id") == F.col("_doc"), "left")
    left = F.filter(F.split(f"_row.{text}", "\n"), lambda line, i: ~F.array_contains("places", i))
    cut = F.when(F.col("places").isNull(), F.col(f"_row.{text}")).otherwise(F.array_join(left, "\n"))
    columns = [cut.alias(c) if c == text else F.col("_row")[c].alias(c) for c in df.columns]
    if removed:
        columns.append(F.coalesce(F.array_size("places"), F.lit(0)).alias(removed))
    return rows.select(*columns)
