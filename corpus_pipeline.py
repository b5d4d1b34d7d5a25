"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the SparkSession, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns, including any extra ones. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_signals.llm.jaccard import drop_near_duplicates
from demand_signals.llm.lines import dedup_lines
from demand_signals.llm.mixing import mix_sources
from demand_signals.llm.packing import pack_pieces
from demand_signals.llm.queries import (
    MIN_QUALITY,
    default_tokenizer,
    quality_model,
    read_table,
)
from demand_signals.llm.rows import field, unwrap_rows, wrap
from demand_signals.llm.staging import materialize
from demand_signals.llm.tokenizing import tokenize_pieces


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Null and empty texts all receive the same score."""
    scored_df = quality_model(spark, sf_dir).score(_wrap_rows(docs, "text"))
    return unwrap_rows(scored_df.filter(F.col("score") >= MIN_QUALITY), {})


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and drop documents left blank as a result. Documents with no lines removed are unchanged."""
    deduped_df = dedup_lines(_wrap_rows(docs, "doc_id", "text"))
    is_unchanged = F.col("n_removed_lines") == 0
    n_chars = F.when(is_unchanged, field("n_chars")).otherwise(F.length("text"))
    return unwrap_rows(
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S")),
        {"text": F.col("text"), "n_chars": n_chars},
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the first of each cluster. Documents with no words are all kept."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to balance the sources, treating null as its own source. Copies keep their ``doc_id``."""
    return unwrap_rows(mix_sources(_wrap_rows(docs, "doc_id", "text", "source")), {})


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, sequence and offset. Null text is treated as empty."""
    pieces_df = tokenize_pieces(docs, default_tokenizer())
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("token_ids")))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select an operator's input columns and wrap the original row so the operator's output cannot overwrite it."""
    return wrap(docs, **{name: F.col(name) for name in required_columns})
