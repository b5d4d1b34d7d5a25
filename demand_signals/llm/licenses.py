"""License notice detection using an exact set-similarity join of text blocks and templates in the DataFrame API."""

import math
import re
from collections.abc import Mapping
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_signals.llm.license_texts import PHRASES, TEMPLATES
from demand_signals.llm.rows import text_or_empty
from demand_signals.llm.staging import materialize
from demand_signals.sources.literals import create_literal_df

# A word is a sequence of digits, a-z and non-ASCII characters, matched after lowercasing A-Z.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def WORD_PATTERN(
    docs: DataFrame,
    *,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    containment: float = 0.9,
    block_step: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Label each document with the license phrases and notices it contains.

    A *phrase* matches wherever its words appear consecutively. A *template* matches a text block that contains at
    least the fraction ``containment`` of its distinct words, in any order. Blocks are sliding windows of
    ``2 * block_step`` words with a stride of ``block_step``, so any notice of up to ``block_step`` words fits entirely
    in some block, regardless of line wrapping. The join filters never drop a matching block.

    Returns one row per input row, with only these columns: the id; ``n_words``; ``n_base``, the number of phrase
    occurrences; ``first_word`` and ``last_word``, their minimum and maximum start offsets (zero-based, null if none);
    ``base_labels``, the sorted phrase labels; ``labels``, which also includes template labels; ``matches``, each with
    its block's start offset, its label and its containment; and ``score``, which is 1 if a phrase matches, otherwise
    the highest containment, or 0 if nothing matches.

    Null and empty texts have no words and no labels. Rows with null or duplicate ids are scanned independently.
    Empty input returns an empty DataFrame.
    """
    notices = [(label, set(_extract_words(text))) for text, label in templates.items()]
    if (
        not 0 < containment <= 1
        or not notices
        or not all(0 < len(words) <= block_step for _, words in notices)
    ):
        raise ValueError(
            f"Give a containment above 0 and up to 1, and templates of 1 to {block_step} distinct words."
        )
    vocabulary = sorted(set().union(*(words for _, words in notices)))

    lowercase_text = F.translate(
        text_or_empty(text_column), ascii_uppercase, ascii_lowercase
    )
    scanned = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            F.regexp_extract_all(lowercase_text, F.lit(WORD), 0).alias("words"),
        )
        .select(
            "id",
            F.size("words").alias("n_words"),
            _find_phrase_occurrences(phrases),
            _blocks(vocabulary, block_step),
        )
        .withColumn("serial", F.monotonically_increasing_id())
    )
    blocks = scanned.select("serial", F.posexplode("blocks").alias("block", "tokens"))
    match = F.struct(
        (F.col("block") * block_step).alias("first_word"), "label", "containment"
    )
    block_matches = _match_templates(blocks, notices, containment)
    doc_matches = block_matches.groupBy("serial").agg(
        F.collect_set(match).alias("hits")
    )

    results = scanned.join(doc_matches, "serial", "left").withColumn(
        "hits", F.coalesce("hits", F.array())
    )
    return results.select(
        F.col("id").alias(id_column),
        F.col("n_words").cast("long"),
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        F.sort_array(F.array_distinct("places.label")).alias("base_labels"),
        F.sort_array(F.array_union("places.label", "hits.label")).alias("labels"),
        F.expr(
            "if(size(places) > 0, 1D, nvl(array_max(hits.containment), 0D)) AS score"
        ),
        F.sort_array("hits").alias("matches"),
    )


def _extract_words(text: str) -> list[str]:
    return re.findall(
        WORD, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _find_phrase_occurrences(phrases: Mapping[str, str]) -> Column:
    """Return the start offset and label of every phrase occurrence in ``words``."""

    def find_occurrences(phrase: list[str], label: str) -> Column:
        if not phrase:
            raise ValueError(f"The phrase for {label!r} has no words.")
        offsets = F.sequence(F.lit(0), F.size("words") - 1)
        starts = F.filter(
            offsets,
            lambda start: F.slice("words", start + 1, len(phrase)) == F.lit(phrase),
        )
        occurrences = F.transform(
            starts,
            lambda start: F.struct(start.alias("start"), F.lit(label).alias("label")),
        )
        return F.when(F.array_contains("words", phrase[0]), occurrences).otherwise(
            F.array()
        )

    empty_array = F.array().cast("array<struct<start: int, label: string>>")
    return F.concat(
        empty_array,
        *(
            find_occurrences(_extract_words(text), label)
            for text, label in phrases.items()
        ),
    ).alias("places")


def _blocks(vocabulary: list[str], step: int) -> Column:
    """Return each block's distinct words, dropping out-of-vocabulary words since they cannot overlap a template."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - step, F.lit(1)), F.lit(step)
    )

    def get_block_tokens(start: Column) -> Column:
        return F.array_distinct(
            F.filter(
                F.slice("words", start, 2 * step), lambda word: word.isin(vocabulary)
            )
        )

    return F.transform(starts, get_block_tokens).alias("blocks")


def _match_templates(
    blocks: DataFrame, notices: list[tuple[str, set[str]]], containment: float
) -> DataFrame:
    """Find block-template pairs that meet the containment threshold, using PPJoin filters (Xiao et al., 2008).

    Both sides sort their words by ascending corpus frequency. If they share ``min_overlap`` words, the suffix starting
    at the first common word contains at least that many words on each side.
    """
    # This collects at most one row per template word, regardless of corpus size.
    frequency = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    sorted_words = sorted(
        set().union(*(words for _, words in notices)),
        key=lambda word: (frequency.get(word, 0), word),
    )
    rank_by_word = {word: rank for rank, word in enumerate(sorted_words, 1)}

    prefixes = []
    for label, words in notices:
        ranks = sorted(rank_by_word[word] for word in words)
        min_overlap = math.ceil(Fraction(str(containment)) * len(ranks))
        prefixes += [
            (rank, label, ranks, min_overlap)
            for rank in ranks[: len(ranks) - min_overlap + 1]
        ]
    index = create_literal_df(
        blocks.sparkSession,
        prefixes,
        "rank long, label string, template array<long>, needed int",
    )
    min_tokens = min(min_overlap for *_, min_overlap in prefixes)
    indexed_words = sorted({sorted_words[rank - 1] for rank, *_ in prefixes})

    ranks = F.sort_array(
        F.transform(
            "tokens", lambda token: F.array_position(F.lit(sorted_words), token)
        )
    )
    return (
        blocks.filter(
            (F.size("tokens") >= min_tokens)
            & F.exists("tokens", lambda token: token.isin(indexed_words))
        )
        .withColumns({"ranks": ranks, "size": F.size("tokens")})
        .select(
            "*",
            F.posexplode(F.slice("ranks", 1, F.col("size") - min_tokens + 1)).alias(
                "position", "rank"
            ),
        )
        .join(F.broadcast(index), "rank")
        .filter("size - position >= needed")
        .withColumn("overlap", F.size(F.array_intersect("ranks", "template")))
        .filter("overlap >= needed")
        .selectExpr(
            "serial", "block", "label", "overlap / size(template) AS containment"
        )
    )
