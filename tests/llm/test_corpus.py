"""Corpus operators against brute force, round trips and held-out rows, on small made-up texts."""

from __future__ import annotations

import glob
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from autovalue.llm import (language_kernel, line_dedup, line_quality, near_duplicates, packing, quality_model,
                           source_mixing, token_files, toxicity, vector_search)
from autovalue.llm.text_arrays import Texts, windows
from autovalue.llm.tokens import TextEncoder, vocabulary_path
from autovalue.workspace import shared_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
rng = random.Random(5)
WORDS = ["".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(3000)]


def prose(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return "\n".join(" ".join(draw.choice(WORDS) for _ in range(min(12, n - i))) for i in range(0, n, 12))


ODD = [None, "", "   \n ", "one", "two words", "ünïcode – tëxt　wide", "tab\tand  double  spaces \n next", prose(9000, 1)]


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def table(spark, texts, **columns):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumns({k: F.lit(v) for k, v in columns.items()})


def test_words_and_windows():
    texts = [*ODD, "a b a b a b"]
    found = Texts(pa.array(texts))
    words = found.words()
    for i, t in enumerate(texts):
        want = (t or "").encode().split()
        mine = np.flatnonzero(words.row == i)
        assert [bytes(found.data[words.start[k]:words.end[k]]) for k in mine] == want
    code, first = windows(words, 2)
    assert len(set(code[words.row[first] == len(texts) - 1])) == 2


def test_encoding_equals_the_tokenizer():
    with open(vocabulary_path(), encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    texts = [*ODD, " lead", "trail ", "a <|endoftext|> b", "it's  'tis\n\n x", "\xa0 y \x85 z", "a \n b", "1 2 3",
             "a   b\n\n\n c", "\x1c x\x85 \u2028y", "今天 天气,很好", "🎉🎉 ok", "x" * 5000]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.whole(text or ""), text


def test_token_files_round_trip(spark, scratch_dir):
    texts = [*ODD, *(prose(50, i) for i in range(40))]
    token_files.write_token_files(token_files.token_rows(table(spark, texts)), scratch_dir + "/t")
    files = token_files.read_token_files(spark, scratch_dir + "/t")
    rows, at = {r["doc_id"]: r for r in files.collect()}, 0
    with open(vocabulary_path(), encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    for i, t in enumerate(texts):
        ids = [*encoder.whole(t or ""), 2]
        assert rows[i]["ids"] == ids and rows[i]["start"] == at and rows[i]["n_tokens"] == len(ids)
        at += len(ids)
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_files.token_checksums(files).collect()}
    assert sums[3] == zlib.crc32(np.array(rows[3]["ids"], "<u4").tobytes())
    group = pq.ParquetFile(glob.glob(scratch_dir + "/t/*.parquet")[0]).metadata.row_group(0)
    ids, start = group.column(group.num_columns - 1), group.column(0)
    assert ids.has_offset_index and any("DICTIONARY" in e for e in ids.encodings)
    assert "DELTA_BINARY_PACKED" in start.encodings
    assert token_files.read_token_files(spark, scratch_dir + "/t").filter("doc_id = 9").count() == 1


def test_packing(spark):
    pieces = packing.pack_documents(table(spark, [*ODD, *(prose(20 + 7 * i, i) for i in range(120))]), node_pieces=20,
                                    fan_in=3, carry=4).collect()
    place = defaultdict(list)
    for p in pieces:
        place[p["sequence_id"]].append((p["offset"], p["length"]))
    for parts in place.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert len({p["doc_id"] for p in pieces}) == 128
    assert len(place) <= 1.1 * sum(p["length"] for p in pieces) / 1024 + 1


def test_nearest_vectors(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in draw.normal(size=6).round(1)]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None] + [0.0] * 4), (302, [float("nan")] * 6), (303, [1.0, 2.0]), (304, rows[3][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {tuple(r) for r in vector_search.nearest(df, F.col("vec_id") % 20 == 0, 5, vector_block=90, query_block=7).collect()}
    full = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows if i < 300 or i == 304}
    want = set()
    for q in range(0, 300, 20):
        best = sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert got == want


def test_vector_lists_are_not_read_to_the_end():
    vectors = np.floor(64 * np.random.default_rng(2).normal(size=(2000, 64)) / 8).astype(int)
    own = np.arange(2000)[:, None] == np.arange(100)[None, :]
    open_, read = vector_search.still_open(vectors, vectors[:100], own, 20)
    score = np.where(own, -10**9, vectors @ vectors[:100].T)
    assert read < 2000 and open_[score >= np.sort(score, axis=0)[-20]].all()


def test_near_duplicates(spark):
    base = [prose(200, i) for i in range(6)]
    texts = [*ODD, *base, base[0], base[1].replace("\n", " ")]
    for i in range(12):  # copies of one text with a few other words
        words = base[2].split()
        words[i * 9] = f"x{i}"
        texts.append(" ".join(words))
    bags = [Counter(zip(*((t or "").split()[k:] for k in range(5)))) for t in texts]
    groups = near_duplicates.near_duplicate_groups(table(spark, texts))
    assert groups.columns == ["doc_id", "group"]
    got = {r["doc_id"]: r["group"] for r in groups.collect()}
    for a, x in enumerate(bags):
        for b, y in enumerate(bags[:a]):
            both = sum((x & y).values())
            if both and both / (sum(x.values()) + sum(y.values()) - both) >= 0.8:
                assert got[a] == got[b]
    assert [got[i] for i in range(14)] == list(range(14))
    assert near_duplicates.first_of_groups(table(spark, texts)).count() == 14


def test_signatures_estimate_weighted_overlap():
    code, n = np.arange(60, dtype=np.uint64) * np.uint64(7919), 4000
    a, b = np.full(60, 3), np.where(np.arange(60) < 30, 3, 1)
    row = np.repeat([0, 1], 60)
    first = near_duplicates.signatures(row, np.tile(code, 2), np.concatenate([a, b]), 2, n)
    assert (first[0] == first[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


def test_line_dedup(spark):
    shared = "this notice appears below every page of the site and says nothing new at all to anyone"
    texts = [None, "", "short\nline", f"{shared}\nfirst text here", f"own words stay\n{shared.upper()}!",
             f"{shared}\n{shared}", "short\nline"]
    rows = {r["doc_id"]: r for r in line_dedup.without_repeated_lines(
        table(spark, texts, places="x", doc="y"), removed="gone").collect()}
    assert [rows[i]["text"] for i in range(7)] == [None, "", "short\nline", texts[3], "own words stay", "", ""]
    assert [rows[i]["gone"] for i in range(7)] == [0, 0, 0, 0, 1, 2, 2] and rows[0]["places"] == "x"


def test_short_and_unspaced_lines_repeat_exactly(spark):
    # Made-up lines; the second is a whole sentence in a script without spaces.
    texts = ["Read more\n今天天气很好我们去公园散步\n---\n\nnew", "read more!\n今天天气很好我们去公园散步。\n---\n\nnews"]
    rows = line_dedup.without_repeated_lines(table(spark, texts)).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {0: texts[0], 1: "---\n\nnews"}


def test_long_lines_with_few_changes_are_repeated(spark):
    words = prose(6000, 77).split()
    changed = [*words[:3000], "inserted", *words[3001:]]
    texts = [" ".join(words), " ".join(changed), " ".join(prose(6000, 78).split())]
    rows = line_dedup.without_repeated_lines(table(spark, texts)).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {0: texts[0], 1: "", 2: texts[2]}


def test_edit_distances_to_several_lines():
    draw = random.Random(3)
    for _ in range(50):
        line, *others = ("".join(draw.choice("abc é") for _ in range(draw.randint(1, 80))) for _ in range(draw.randint(2, 7)))
        first, *rest = line_dedup.code_points(pa.array([line, *others]))
        found = line_dedup.edits_between(first, rest)
        assert found.tolist() == [levenshtein(line, other) for other in others]


def test_line_dedup_writes_little_beside_the_lines(spark):
    draw = random.Random(4)
    texts = ["\n".join(" ".join(draw.choice(WORDS) for _ in range(7)) for _ in range(50)) for _ in range(600)]
    folder = shared_root(spark).removeprefix("file:") + "/intermediate"
    before = set(glob.glob(folder + "/*"))
    assert line_dedup.without_repeated_lines(table(spark, texts)).count() == 600
    written = sum(os.path.getsize(f) for d in set(glob.glob(folder + "/*")) - before for f in glob.glob(d + "/*.parquet"))
    assert 0 < written < 3 * sum(map(len, texts))


def test_unrelated_long_lines_seldom_share_a_key():
    # Made-up lines of few different words; any two have some in common.
    draw = random.Random(8)
    lines = [" ".join(draw.choice(WORDS[:600]) for _ in range(50)) for _ in range(3000)]
    _, keys = line_dedup.block_keys(pa.array(lines))
    _, size = np.unique(keys, return_counts=True)
    assert (size * (size - 1) // 2).sum() < 2 * len(lines)


def test_lines_of_three_words_share_a_key_when_one_changes():
    _, keys = line_dedup.block_keys(pa.array(["international understanding organisations", "international understanding organisation"]))
    assert (keys[0] == keys[1]).any()


def one_word(words, draw):
    """Replace, leave out or put in one word."""
    at = draw.randrange(len(words))
    new = [[], [draw.choice(WORDS)], [words[at], draw.choice(WORDS)]][draw.randrange(3)]
    return words[:at] + new + words[at + 1:]


def some_letters(words, draw):
    """Change the last letter of every fifth word."""
    return [w[:-1] + "z" if i % 5 == 2 else w for i, w in enumerate(words)]


@pytest.mark.parametrize("change", [one_word, some_letters])
def test_edited_lines_are_found_at_every_length(spark, change):
    # Made-up lines; the last band is written in a script without spaces.
    draw, originals, edited, bands = random.Random(9), [], [], []
    for band, (low, high) in enumerate([(4, 9), (10, 14), (15, 24), (25, 39), (40, 79), (20, 40)]):
        for _ in range(150):
            n = draw.randint(low, high)
            words = [draw.choice(WORDS) for _ in range(n)]
            other, join = change(words, draw), " ".join
            if band == 5:
                words = [chr(0x4E00 + draw.randrange(2000)) for _ in range(n)]
                other, join = [chr(0x4E00) if i % 15 == 7 else w for i, w in enumerate(words)], "".join
            x, y = join(words), join(other)
            edits = levenshtein(x, y)
            if 1 - 2 * edits / (len(x) + len(y) + edits) >= 0.9:
                originals.append(x)
                edited.append(y)
                bands.append(band)
    rows = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(table(spark, originals + edited)).collect()}
    n = len(originals)
    assert [rows[i] for i in range(n)] == originals
    found, of = Counter(b for i, b in enumerate(bands) if rows[n + i] == ""), Counter(bands)
    assert len(of) == 6 and min(of.values()) >= 20
    assert all(found[b] >= 0.9 * of[b] for b in of), (found, of)


def test_source_mixing(spark):
    df = table(spark, [prose(5 + i % 40, i) for i in range(700)])
    rows = source_mixing.mix_shares(df, shard_words=2000).collect()
    taken = Counter()
    for r in rows:
        taken[r["target"], r["source_size"]] += r["taken"]
        assert r["taken"] <= 3 * r["size"]
    for (target, _), words in taken.items():
        assert abs(words - target) <= 5
    mixed = source_mixing.mix_documents(df.withColumn("_shards", F.lit(1)), shard_words=2000)
    assert mixed.columns == [*df.columns, "_shards"]
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter(
        {r["doc_id"]: len(r["shards"]) for r in rows if r["shards"]})


def test_quality_rules_and_model(spark):
    junk = lambda i: "\n".join(" | ".join(prose(30, 100 * i + k).split()) for k in range(4))
    texts = [*(prose(120, i) for i in range(60)), *(junk(i) for i in range(60)), *ODD]
    df = table(spark, texts)
    labelled = df.filter("doc_id < 120 and doc_id % 3 > 0").withColumn("good", F.col("doc_id") < 60)
    field = line_quality.train_line_field(labelled)
    kept = {r["doc_id"] for r in line_quality.judge(df, field).filter("kept").collect()}
    assert kept == {*range(60), 127}
    assert {r["doc_id"] for r in line_quality.kept_rows(df, field).collect()} == kept
    model = quality_model.train_quality_model(labelled)
    score = {r["doc_id"]: r["predicted"] for r in quality_model.score_quality(df, model).collect()}
    assert all(score[i] == (i < 60) for i in range(120)) and len(score) == len(texts)


def test_language(spark):
    texts = [prose(40, i) if i % 2 else prose(40, i).translate(str.maketrans("abdeil", "kwxyzq")) for i in range(80)]
    df = table(spark, [*texts, *ODD, "12 34 ..."]).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("bb"))
    model = language_kernel.train_language_model(df.filter("doc_id < 40"))
    got = {r["doc_id"]: r["lang_pred"] for r in language_kernel.identify(df, model).collect()}
    assert all(got[i] == ("aa" if i % 2 else "bb") for i in range(80))
    assert [got[i] for i in (80, 81, 82, 88)] == ["und"] * 4


def test_toxicity_is_even_handed(spark):
    # Made-up labels: one group's name occurs in many texts labelled toxic, because of the insult beside it.
    texts, toxic = [], []
    for i in range(400):
        bad = i % 4 == 0
        texts.append(f"{prose(20, i)} {'awfulword muslims' if bad and i % 8 else 'awfulword' if bad else ''}")
        toxic.append(bad)
    df = table(spark, texts).withColumn("toxic", F.col("doc_id") % 4 == 0)
    model = toxicity.train_toxicity_model(df)
    plain, insult, *groups = model.score(pa.array(["a walk", "you awfulword", "muslims met", "christians met", "jews met"]))
    assert insult >= 0.7 and plain < 0.3 and max(groups) < 0.4 and max(groups) - min(groups) < 0.1
    assert toxicity.score_toxicity(table(spark, ODD), model).filter("predicted = 1").isEmpty()


def test_empty_tables(spark, scratch_dir):
    df = table(spark, [])
    field = line_quality.train_line_field(df.withColumn("good", F.lit(True)))
    for out in (near_duplicates.near_duplicate_groups(df), line_dedup.without_repeated_lines(df), source_mixing.mix_shares(df),
                source_mixing.mix_documents(df), packing.pack_documents(df), line_quality.judge(df, field)):
        assert out.count() == 0
    token_files.write_token_files(token_files.token_rows(df), scratch_dir + "/t")
    assert token_files.read_token_files(spark, scratch_dir + "/t").count() == 0


def test_pipeline(spark, tables_dir):
    import corpus_pipeline

    before = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).count()
    out = corpus_pipeline.run(spark, tables_dir)
    assert 0 < out.select("doc_id").distinct().count() < before
