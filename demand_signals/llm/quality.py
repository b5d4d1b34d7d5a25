"""A text quality classifier based on supervised subword embeddings (Joulin et al., 2017), trained with NumPy.

Features are hashed words, character n-grams and word bigrams. The classifier averages the feature embeddings and
applies a softmax layer. Averaging does not capture repetition, so each repeated word trigram in a text also adds one
occurrence of a dedicated repetition feature.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demand_signals.llm.arrays import (
    GOLDEN_RATIO_64,
    as_byte_array,
    mix64,
    split_batches_by_size,
)
from demand_signals.llm.rows import text_or_empty, unwrap_rows, wrap
from demand_signals.llm.staging import workspace
from demand_signals.llm.words import EncodedWords, hash_words, split_words
from demand_signals.sources.literals import create_literal_df

CHAR_NGRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 20

_REPETITION_BUCKET = 2**BUCKET_BITS
_WORDS_PER_BATCH = 8192
_MAX_EPOCHS = 25


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. The linear output layer is applied before averaging, which is equivalent and cheaper.

    ``margins`` holds the class 1 logit minus the class 0 logit for each feature bucket (4 MB in total).
    """

    margins: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add ``score``, the probability of class 1, to every row, based only on that row's full text.

        An existing ``score`` column is replaced. Null and empty texts have no features and are scored from the bias
        alone. Empty input returns an empty DataFrame.
        """
        margins = docs.sparkSession.sparkContext.broadcast(self.margins)
        bias = self.bias

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            batches = split_batches_by_size([pa.record_batch({"text": texts})])
            means = np.concatenate(
                [
                    [],
                    *(_mean_margins(batch["text"], margins.value) for batch in batches),
                ]
            )
            return pa.array(_softmax(np.outer(means, [0, 1]) + bias)[:, 1])

        # Mark the UDF as nondeterministic so that filtering on the score does not evaluate it twice.
        scored = wrap(
            docs,
            score=predict_probability.asNondeterministic()(_valid_text(text_column)),
        )
        return unwrap_rows(scored, {"score": F.col("score")})


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 5000,
    max_bytes: int = 32 * 2**20,
    dimensions: int = 8,
    n_steps: int = 15_000,
    learning_rate: float = 2.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train the classifier with stochastic gradient descent on the documents labelled 0 or 1 in ``labels``.

    Full texts are sampled in hash order, up to ``max_rows`` rows and ``max_bytes`` bytes, so the model is deterministic
    regardless of input partitioning. Training runs in a single task on this bounded sample.

    Null ids and other label values are ignored. Multiple labels for an id are averaged, and duplicate rows count
    once. With no training examples, the model scores every text 0.5.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            buckets, weights = zip(
                *(
                    _bag_of_features(batch["text"].slice(row, 1))
                    for row in range(len(batch))
                ),
                strict=True,
            )
            columns = {
                "turn": batch["turn"],
                "label": batch["label"],
                "buckets": buckets,
                "shares": weights,
            }
            yield pa.record_batch(columns)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            (buckets.values.to_numpy(), weights.values.to_numpy(), label.as_py())
            for batch in batches
            for buckets, weights, label in zip(
                batch["buckets"], batch["shares"], batch["label"], strict=True
            )
        ]
        model = _fit_sgd(
            examples, dimensions, n_steps, learning_rate, np.random.default_rng(seed)
        )
        yield pa.record_batch(
            {"margins": [model.margins.tobytes()], "bias": [model.bias.tobytes()]}
        )

    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        _valid_text(text_column).alias("text"),
    )
    doc_labels = labels.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("double").alias("label"),
    )
    model_rows = (
        _sample(texts, doc_labels, max_rows, max_bytes, seed)
        .mapInArrow(
            extract_features,
            "turn int, label double, buckets array<int>, shares array<float>",
        )
        .repartition(1)
        .sortWithinPartitions("turn")
        .mapInArrow(fit, "margins binary, bias binary")
        .collect()
    )
    if not model_rows:
        return QualityModel(
            np.zeros(_REPETITION_BUCKET + 1, np.float32), np.zeros(2, np.float32)
        )
    return QualityModel(
        *(np.frombuffer(values, np.float32) for values in model_rows[0])
    )


def _valid_text(text_column: str) -> Column:
    return F.make_valid_utf8(text_or_empty(text_column))


def _sample(
    texts: DataFrame, doc_labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample training texts with their ``label`` and sample index (``turn``). Selection shuffles only ids and sizes."""
    mean_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    texts = texts.withColumn("draw", F.xxhash64(F.lit(seed), "id", "text"))
    sizes = texts.select(
        "id", "draw", F.octet_length("text").alias("n_bytes")
    ).distinct()
    with workspace(texts.sparkSession) as stage:
        labelled = stage(sizes.join(mean_labels, "id"))
        # Hashes are uniform, so the smallest fall well below this threshold. Filtering avoids a full top-k per task.
        threshold = 2**64 * (2 * max_rows + 100) // max(labelled.count(), 1) - 2**63
        candidates = (
            labelled.filter(F.col("draw") <= min(threshold, 2**63 - 1))
            .orderBy("draw")
            .take(max_rows)
        )

    selected_rows, remaining_bytes = [], max_bytes
    for row in candidates:
        if row.n_bytes <= remaining_bytes:
            selected_rows.append((row.id, row.draw, len(selected_rows), row.label))
            remaining_bytes -= row.n_bytes
    selected_df = create_literal_df(
        texts.sparkSession, selected_rows, "id long, draw long, turn int, label double"
    )
    return (
        texts.join(F.broadcast(selected_df), ["id", "draw"])
        .select("turn", "label", "text")
        .distinct()
    )


def _fit_sgd(
    examples: list[tuple],
    dimensions: int,
    n_steps: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> QualityModel:
    """Minimize cross-entropy with per-example SGD and linear learning rate decay. Smaller samples get more epochs."""
    embeddings = np.zeros((_REPETITION_BUCKET + 1, dimensions), np.float32)
    output_weights = rng.standard_normal((dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)
    n_epochs = min(-(-n_steps // len(examples)), _MAX_EPOCHS) if examples else 0
    example_order = [
        index for _ in range(n_epochs) for index in rng.permutation(len(examples))
    ]
    for step, index in enumerate(example_order):
        buckets, feature_weights, label = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = feature_weights @ vectors
        error = _softmax(hidden @ output_weights + bias) - np.array(
            [1 - label, label], np.float32
        )
        error *= learning_rate * (1 - step / len(example_order))
        vectors -= np.outer(feature_weights, output_weights @ error)
        embeddings[buckets] = vectors
        output_weights -= np.outer(hidden, error)
        # Scale the bias update by a typical feature weight so the bias does not oscillate between examples.
        bias -= 0.01 * error
    return QualityModel(
        embeddings @ (output_weights[:, 1] - output_weights[:, 0]), bias
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def _word_features(
    vocabulary: pa.Array, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bucket of each context-independent feature: words and their character n-grams."""
    word_indices, feature_hashes = zip(
        (np.arange(len(hashes)), hashes), *_char_ngrams(vocabulary), strict=True
    )
    return np.concatenate(word_indices), _hashes_to_buckets(
        np.concatenate(feature_hashes)
    )


def _word_order_features(
    words: EncodedWords, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and bucket of each word-order feature: bigrams and repeated trigrams."""
    text_indices = words.owners()
    unigrams = hashes[words.codes]
    bigrams = unigrams[:-1] * GOLDEN_RATIO_64 + unigrams[1:]
    same_text = text_indices[:-1] == text_indices[1:]
    # Pack the text index into the high bits so that duplicate trigrams within a text sort next to each other.
    trigrams = (text_indices[2:].view(np.uint64) << 40) | (
        (bigrams[:-1] * GOLDEN_RATIO_64 + unigrams[2:]) >> 24
    )
    trigrams = np.sort(trigrams[text_indices[:-2] == text_indices[2:]])
    repeat_text_indices = (trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 40).view(
        np.int64
    )
    buckets = np.concatenate(
        [
            _hashes_to_buckets(bigrams[same_text]),
            np.full(len(repeat_text_indices), _REPETITION_BUCKET),
        ]
    )
    return np.concatenate([text_indices[1:][same_text], repeat_text_indices]), buckets


def _char_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the word index and hash of every code point n-gram in ``<word>``."""
    delimited = pc.binary_join_element_wise("<", vocabulary.cast(pa.string()), ">", "")
    code_points = np.frombuffer(
        as_byte_array(delimited)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    word_indices = np.repeat(
        np.arange(len(delimited), dtype=np.int32), pc.utf8_length(delimited).to_numpy()
    )
    hashes = mix64(code_points)
    for size in range(2, max(CHAR_NGRAM_SIZES) + 1):
        hashes = (hashes[:-1] + code_points[size - 1 :]) * GOLDEN_RATIO_64
        if size in CHAR_NGRAM_SIZES:
            same_word = word_indices[: len(hashes)] == word_indices[size - 1 :]
            yield word_indices[size - 1 :][same_word], hashes[same_word]


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - BUCKET_BITS).view(np.int64)


def _bag_of_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature buckets of a single text and their relative frequencies."""
    words = split_words(text)
    hashes = hash_words(words.vocabulary)
    (word_indices, word_buckets), (_, order_buckets) = _word_features(
        words.vocabulary, hashes
    ), _word_order_features(words, hashes)
    counts = np.concatenate(
        [np.bincount(words.codes)[word_indices], np.ones(len(order_buckets))]
    )
    buckets, inverse = np.unique(
        np.concatenate([word_buckets, order_buckets]), return_inverse=True
    )
    return buckets.astype(np.int32), (
        np.bincount(inverse, counts) / max(counts.sum(), 1)
    ).astype(np.float32)


def _mean_margins(texts: pa.Array, margins: np.ndarray) -> np.ndarray:
    """Average ``margins`` over each text's features. Each distinct word is featurized only once."""
    words = split_words(texts)
    hashes = hash_words(words.vocabulary)

    def aggregate_margins(
        group_ids: np.ndarray, buckets: np.ndarray, n_groups: int = 0
    ) -> np.ndarray:
        return np.array(
            [
                np.bincount(group_ids, margins[buckets], n_groups),
                np.bincount(group_ids, minlength=n_groups),
            ]
        )

    word_stats = np.empty((2, len(hashes)))
    for start in range(0, len(hashes), _WORDS_PER_BATCH):
        batch_slice = slice(start, start + _WORDS_PER_BATCH)
        word_stats[:, batch_slice] = aggregate_margins(
            *_word_features(words.vocabulary[batch_slice], hashes[batch_slice])
        )
    text_stats = [
        np.bincount(words.owners(), stat[words.codes], len(texts))
        for stat in word_stats
    ]
    sums, counts = text_stats + aggregate_margins(
        *_word_order_features(words, hashes), len(texts)
    )
    return sums / np.maximum(counts, 1)
