"""Corpus jobs over a folder of tables.

Each function takes the session and the folder and returns one row per
document, vector or query with what its operator decided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autovalue.llm import byte_pairs, importance, language_kernel, line_dedup, line_quality, merkle, near_duplicates, packing, quality_model, source_mixing, token_files, toxicity, vector_search
from autovalue.llm.samples import fold
from autovalue.llm.storage import new_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count words, symbols and repetition in every document and decide which to keep."""
    documents = table(spark, tables_dir, "documents")
    field = line_quality.train_line_field(labelled(spark, tables_dir, "quality"), good="label")
    return line_quality.judge(documents, field)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner products for every twentieth vector."""
    return vector_search.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in training sequences of 1,024 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"))


def token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and give each document's place and checksum."""
    path = new_folder(spark, "tokens")
    token_files.write_token_files(token_files.token_rows(table(spark, tables_dir, "documents")), path)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def labelled(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    """Documents with a boolean label of the labels table."""
    labels = table(spark, tables_dir, "labels").select("doc_id", (F.col(label) == 1).alias("label"))
    return table(spark, tables_dir, "documents").select("doc_id", "text").join(labels, "doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a model that never saw the held-out fifth."""
    known = labelled(spark, tables_dir, "quality").filter(fold("doc_id", 5) != 0)
    model = quality_model.train_quality_model(known, good="label")
    return quality_model.score_quality(table(spark, tables_dir, "documents"), model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model that never saw the held-out fifth."""
    documents = table(spark, tables_dir, "documents")
    model = language_kernel.train_language_model(documents.filter(fold("doc_id", 5) != 0))
    return language_kernel.identify(documents, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity with a model that never saw the held-out third."""
    known = labelled(spark, tables_dir, "toxic").filter(fold("doc_id", 3) != 1)
    model = toxicity.train_toxicity_model(known, toxic="label")
    return toxicity.score_toxicity(table(spark, tables_dir, "documents"), model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    return source_mixing.mix_shares(table(spark, tables_dir, "documents"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, and how many it lost."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(documents, removed="removed_lines")


def dataset_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document against the dataset's root, half of them after their line breaks were lost."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    joined = F.replace("text", F.lit("\n"), F.lit(""))
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    presented = F.when(altered, merkle.row_digest([*fields[:-1], joined]))
    manifest = merkle.build_manifest(table(spark, tables_dir, "documents"), merkle.row_digest(fields), "source", "doc_id",
                                     ["doc_id", presented.alias("presented")])
    found = merkle.proofs(manifest, manifest.leaves.select("tree", "rank", "row"))
    root = F.lit(manifest.root())
    return found.select("row.doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"),
                        merkle.siblings_digest(F.col("proof")).alias("proof_sha256"),
                        merkle.folded(F.coalesce("row.presented", "digest"), F.col("proof")).alias("folded_root")
                        ).withColumn("verified", F.col("folded_root") == F.col("root"))


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by byte pairs, decode it again and give checksums of both."""
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(table(spark, tables_dir, "documents")))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by their likeness to the benchmark texts and draw a tenth of them."""
    return importance.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
