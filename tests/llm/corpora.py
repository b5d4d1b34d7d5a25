"""Small test corpora and helpers. All texts and vectors are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id long, text string"
VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sé", "tä", "vo", "pi", "do", "ña", "gu")

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row id doc digest fingerprint size count copies spans lane a.b _salt".split()
)


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` random word substitutions, insertions or deletions."""
    rng, result = random.Random(seed), text.split(" ")
    for new_word in words(-seed - 10**6, n_edits):
        pos = rng.randrange(len(result))
        result[pos : pos + 1] = rng.choice(([new_word], [new_word, result[pos]], []))
    return " ".join(result)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def word_shingles(text: str | None, width: int = 5) -> list[tuple[str, ...]]:
    tokens = tokenize(text)
    return (
        [
            tuple(tokens[start : start + width])
            for start in range(max(1, len(tokens) - width + 1))
        ]
        if tokens
        else []
    )


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def with_clashing_columns(df: DataFrame, *output_names: str) -> DataFrame:
    """Add columns that clash with the operators' internal names and ``output_names``, plus a map column."""
    extra_columns = [
        F.lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *output_names)
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    rows = result_df.collect()
    assert rows and all(
        row[name] == "mine" and row.tags == {"k": 1}
        for row in rows
        for name in INTERNAL_COLUMN_NAMES
    )
