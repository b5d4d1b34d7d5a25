"""Queries that run each operator with its production settings on a full corpus table in ``data_dir``.

The directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet`` (doc_id, quality)
and ``embeddings.parquet`` (vec_id, embedding, label).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.llm.embedding_dedup import dedup_embeddings
from demand_signals.llm.jaccard import near_duplicate_groups
from demand_signals.llm.licenses import WORD_PATTERN
from demand_signals.llm.lines import dedup_lines
from demand_signals.llm.mixing import mix_sources
from demand_signals.llm.neighbours import nearest_neighbours
from demand_signals.llm.packing import pack_pieces
from demand_signals.llm.passages import remove_repeated_passages
from demand_signals.llm.quality import QualityModel, train_quality_model
from demand_signals.llm.rows import text_or_empty
from demand_signals.llm.spans import total_length
from demand_signals.llm.suffix_dedup import remove_repeated_strings
from demand_signals.llm.tokenizing import tokenize_pieces

MIN_QUALITY = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def default_tokenizer() -> str:
    """Return the production tokenizer's path, under the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set used to evaluate the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample and shuffle documents so that each source's share is proportional to the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all vectors, of each vector whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter("vec_id % 100 = 0"), embeddings
    ).withColumnRenamed("distance", "score")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_path or default_tokenizer()
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license phrases and notices, returning the labels as comma-separated strings."""
    scanned = WORD_PATTERN(read_table(spark, data_dir, "documents"))
    return scanned.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.8."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings, and hash the remaining bytes."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        total_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and holdout flag."""
    scored = quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and group, linking same-label vectors with cosine similarity of at least 0.93."""
    groups = dedup_embeddings(read_table(spark, data_dir, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that are near duplicates of an earlier passage, and report their spans."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        total_length("repeated_spans").alias("n_repeated_words"),
        total_length("removed_spans").alias("n_removed_words"),
        "repeated_spans",
        "removed_spans",
        "text",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )
