"""A quality classifier: ordinal regression from hashed text features to graded ratings."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from unstick.llm.chi_squared import chi_squared_quantile
from unstick.llm.columns import bounded_sample, expand_struct
from unstick.llm.ordinal import fit_cumulative_link, tail_probabilities
from unstick.llm.texts import map_texts, normalized_words
from unstick.sources.workspace import materialize

# Translation table for shape features: maps letters to `a` or `A` and digits to `0`, keeping punctuation and spacing.
_SHAPE = "".join(
    (
        "a"
        if char.islower() or not char.isascii()
        else "A" if char.isupper() else "0" if char.isdigit() else char
    )
    for char in map(chr, range(256))
).encode()
_STEM_BYTES = 6
_REPETITION_FEATURES = (b"<repeated words>", b"<stuttered words>")

# Cap on relative term frequency: a text full of insults has the same grade as one with a few.
_FULL_SHARE = 0.02

# Significance level for feature selection: a feature's association with the grade must have a lower p-value.
_SCREENING_LEVEL = 1e-3

# Pseudocount for additive smoothing, and the fixed contrast assigned to features present in every text.
_SMOOTHING = 3
_CONTRAST_OF_MEASURES = 4


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Ordinal model with sorted `grades`, thresholds between adjacent grades, and weights for the sorted `hashes`."""

    grades: np.ndarray
    thresholds: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    def score(self, text: bytes) -> float:
        """Return the text's latent score, on the same scale as the thresholds, or -inf if it has no words."""
        hashes, values = text_features(text)
        if not hashes.size:
            return -np.inf
        if not self.hashes.size:
            return 0.0
        indices = np.searchsorted(self.hashes, hashes) % len(self.hashes)
        return float(
            (self.weights[indices] * values)[self.hashes[indices] == hashes].sum()
        )


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit feature hashes and values for a text's words, stems, shape trigrams and repetition metrics.

    All features are normalized so that length alone does not affect the score. Words and stems use linear relative
    frequency, which sums the same whether occurrences come from one informative word or ten. The other features use
    the square root.
    """
    words = normalized_words(text)
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    counts = Counter(words)
    repetition = [
        (1 - len(counts) / len(words)) ** 2,
        sum(map(eq, words, words[1:])) / len(words),
    ]
    counts.update(
        [word[:_STEM_BYTES] + b"-" for word in words if len(word) > _STEM_BYTES]
    )
    hashes = np.fromiter(
        map(xxh32_intdigest, [*counts, *_REPETITION_FEATURES]), np.uint32
    )

    shape = np.frombuffer(b"\n" + text.translate(_SHAPE) + b"\n", np.uint8)
    shape = shape[
        np.append((shape[:-1] != shape[1:]) | (shape[1:] != ord("a")), True)
    ].astype(np.uint32)
    trigrams, trigram_counts = np.unique(
        shape[:-2] << 16 | shape[1:-1] << 8 | shape[2:], return_counts=True
    )

    term_freqs = np.minimum(
        np.fromiter(counts.values(), float) / len(words), _FULL_SHARE
    )
    values = np.concatenate(
        [
            term_freqs,
            np.sqrt(repetition),
            np.sqrt(trigram_counts / trigram_counts.sum()),
        ]
    )
    return np.concatenate([hashes, trigrams]).view(np.int32), values.astype(np.float32)


def train_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_ratings: int = 20_000,
    max_features: int = 1_000,
    penalty: float = 10.0,
    steps: int = 200,
    text: str = "text",
) -> QualityModel:
    """Fit a model to `ratings` of (doc_id, grade), where grades are integers and higher is better.

    Training uses at most `max_ratings` ratings, sampled by hash. Spark extracts their features and selects the
    `max_features` most predictive of the grade, so the in-memory training matrix has at most
    `max_ratings * max_features` entries.

    Ratings with a null field or no matching document are ignored, as are texts without words. Identical ratings are
    deduplicated, while conflicting ratings of a document are all kept. If several texts share an id, the first in
    code point order is used. If there are no valid ratings, the model has no grades.
    """
    valid_df = ratings.select("doc_id", F.col("grade").cast("int")).dropna().distinct()
    matched_df = materialize(
        valid_df.join(documents.select("doc_id").distinct(), "doc_id", "semi")
    )
    sample_df = F.broadcast(
        bounded_sample(matched_df, F.xxhash64("doc_id", "grade"), max_ratings)
    )
    rated_df = documents.select("doc_id", F.col(text).alias("text")).join(
        sample_df, "doc_id"
    )
    features = map_texts(
        lambda texts: list(map(text_features, texts)),
        "hash array<int>, value array<float>",
        "text",
    )
    train_df = materialize(
        expand_struct(
            rated_df.groupBy("doc_id", "grade").agg(F.min("text").alias("text")),
            features,
        )
        .filter("size(hash) > 0")
        .drop("text")
    )
    grade_counts = dict(train_df.groupBy("grade").count().collect())
    grades = np.array(sorted(grade_counts), np.int64)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(0, np.int32), np.zeros(0))

    hashes = _select_features(train_df, grade_counts, max_features)
    filter_expr = f"filter(arrays_zip(hash, value), entry -> entry.hash IN ({', '.join(map(str, hashes)) or 'NULL'}))"
    table = train_df.selectExpr(
        "doc_id", "grade", f"{filter_expr} AS entries"
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    entries = table["entries"].combine_chunks()
    entry_hashes, values = (field.to_numpy() for field in entries.flatten().flatten())
    row_idx = pc.list_parent_indices(entries).to_numpy()
    feature_idx = np.searchsorted(hashes, entry_hashes)
    levels = np.searchsorted(grades, table["grade"].to_numpy())
    scales = _feature_scales(feature_idx, values, levels[row_idx], np.bincount(levels))
    matrix = (row_idx, feature_idx, values * scales[feature_idx])
    weights, thresholds = fit_cumulative_link(
        matrix, len(hashes), levels, penalty, steps
    )
    return QualityModel(grades, thresholds, hashes, weights * scales)


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add the `expected_grade`, `tail_probability` and `keep` columns, without a shuffle.

    `tail_probability` is P(grade >= `min_grade`), where `min_grade` defaults to the highest grade. `keep` is true if
    that probability is at least `min_probability`. Texts that are null, empty or without words get the lowest grade.
    Long texts are not truncated, duplicate rows get the same grade, and empty input gives empty output. A model
    without grades gives null predictions and keeps every document.
    """

    def predict_batch(texts: list[bytes]) -> list[tuple[float | None, float | None]]:
        if not model.grades.size:
            return [(None, None)] * len(texts)
        tail_probs = tail_probabilities(
            np.array([model.score(doc) for doc in texts]), model.thresholds
        )
        p_at_least = np.c_[np.ones(len(texts)), tail_probs, np.zeros(len(texts))]
        level = (
            len(model.grades) - 1
            if min_grade is None
            else np.searchsorted(model.grades, min_grade)
        )
        return list(
            zip(
                model.grades[0] + tail_probs @ np.diff(model.grades),
                p_at_least[:, level],
            )
        )

    graded_df = expand_struct(
        documents,
        map_texts(
            predict_batch, "expected_grade double, tail_probability double", text
        ),
    )
    return graded_df.withColumn(
        "keep", F.coalesce(F.col("tail_probability") >= min_probability, F.lit(True))
    )


def _select_features(
    train_df: DataFrame, totals: dict[int, int], limit: int
) -> np.ndarray:
    """Return the sorted feature hashes whose presence depends most on the grade, by likelihood-ratio test."""

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / trials)).otherwise(0)
            for n in (successes, trials - successes)
        )

    by_hash = train_df.select(
        "grade", F.explode(F.array_distinct("hash")).alias("hash")
    ).groupBy("hash")
    doc_freqs = {grade: F.count_if(F.col("grade") == grade) for grade in sorted(totals)}
    alt_log_likelihood = sum(
        log_likelihood(doc_freqs[grade], F.lit(totals[grade])) for grade in doc_freqs
    )
    ratio = 2 * (
        alt_log_likelihood - log_likelihood(F.count("*"), F.lit(sum(totals.values())))
    )
    critical_value = chi_squared_quantile(1 - _SCREENING_LEVEL, len(totals) - 1)
    top_df = (
        by_hash.agg(ratio.alias("ratio"))
        .filter(F.col("ratio") > critical_value)
        .orderBy(F.desc("ratio"), "hash")
    )
    # Always include the repetition features: every text has them, so a presence test cannot assess them.
    required = np.array(
        [xxh32_intdigest(name) for name in _REPETITION_FEATURES], np.uint32
    ).view(np.int32)
    return np.union1d(
        required,
        np.array(
            [row.hash for row in top_df.take(max(limit - len(required), 0))], np.int32
        ),
    )


def _feature_scales(
    indices: np.ndarray, values: np.ndarray, levels: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return scale factors that normalize features by their mean value and regularize discriminative ones less.

    Without scaling, many common, weakly predictive features would outweigh one rare, strongly predictive word.
    A feature's contrast is the largest log ratio of its smoothed frequencies between any two grades.
    """
    doc_freq = np.bincount(indices)
    counts = np.bincount(
        indices * len(totals) + levels, minlength=len(doc_freq) * len(totals)
    ).reshape(len(doc_freq), -1)
    contrast = np.ptp(np.log(counts / totals + _SMOOTHING / totals.sum()), axis=1)
    contrast[doc_freq >= totals.sum()] = _CONTRAST_OF_MEASURES
    return contrast**2 / np.maximum(
        np.bincount(indices, values) / doc_freq, _FULL_SHARE / 2
    )
