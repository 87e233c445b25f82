"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile threshold.

A document's *strength* is a weighted sum of its text features only. The probability that one
document is preferred over another is the logistic function of their strength difference, so the
weights are fitted with logistic loss on the feature differences of preference pairs. Strengths
are only relative, so the threshold is a quantile over the whole corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from reviewmill.llm import frames
from reviewmill.llm.arrays import to_bytes_and_offsets
from reviewmill.llm.quality_features import FEATURES, extract_features
from reviewmill.operators.skew import broadcast_if_small
from reviewmill.session import checkpoint_to_table

# Strengths are quantized so that a single histogram of bounded size gives exact quantiles.
_STEPS_PER_UNIT = 256
_MAX_STRENGTH = 200.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class TrainingOptions:
    """Hyperparameters for fitting the weights.

    Up to ``sample_rows`` distinct texts per label are sampled by hash. Texts are deduplicated so
    that a large group of duplicates cannot dominate the sample. ``pairs`` is the number of
    (good, bad) preference pairs drawn from the sample. ``ridge`` is the L2 regularization
    coefficient, relative to the mean loss.
    """

    sample_rows: int = 50_000
    pairs: int = 200_000
    ridge: float = 1e-7
    seed: int = 0


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    pass_score: float = 0.7,
    training: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``score`` and ``predicted`` for each row of ``documents``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). The threshold is the
    ``reject_share`` quantile of all document strengths; ties at the threshold all pass. If
    omitted, the share is estimated as the fraction of the corpus that ranks with the documents
    labelled bad. ``score`` increases with strength from 0 to 1 and equals ``pass_score`` at the
    threshold. ``predicted`` is 1 at or above it.

    Texts that are null or have no words score 0 and are excluded from training and the quantile.
    Labels that are null, not 0 or 1, conflicting or without a matching document are ignored.
    Unless both classes are present there are no preference pairs, and all texts with words pass.
    Duplicate rows get the same score. Rows with a null ``doc_id`` are scored but never labelled.
    Empty input returns no rows. Other columns are ignored.
    """
    doc_labels = (
        labels.select(frames.doc_id(), col("quality").cast("int"))
        .filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            when(F.min("quality") == F.max("quality"), F.min("quality")).alias(
                "quality"
            )
        )
    )
    with frames.workspace(documents.sparkSession) as scratch:
        features = scratch.table(
            text_features(documents).join(doc_labels, "doc_id", "left")
        )
        non_empty = features.filter(col("n_words") > 0)
        positives, negatives = (
            _sample_by_hash(non_empty, label, training.sample_rows) for label in (1, 0)
        )
        quantized_strength = _quantize_strength(
            fit_weights(
                _sample_pairwise_differences(positives, negatives, training),
                training.ridge,
            )
        )
        margin = (
            quantized_strength
            - _compute_threshold(non_empty, quantized_strength, reject_share)
        ) / _STEPS_PER_UNIT
        odds_against = (1 - pass_score) / pass_score * exp(-margin)
        score = when(col("n_words") > 0, 1 / (1 + odds_against)).otherwise(0.0)
        return checkpoint_to_table(
            features.select("doc_id", "text_key", score.alias("score")).withColumn(
                "predicted", (col("score") >= pass_score).cast("int")
            )
        )


def drop_rejected(documents: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop the rows of ``documents`` that are rejected in ``scores``, preserving all columns."""
    rejected = scores.filter(col("predicted") == 0).select("doc_id", "text_key")
    join_keys = {"doc_id": frames.doc_id(), "text_key": frames.text_key()}
    return frames.join_as_struct(
        documents, broadcast_if_small(rejected.distinct()), join_keys, "left_anti"
    )[0]


def text_features(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_words`` and one column per feature for each row."""

    def featurize_batch(batch: pa.RecordBatch) -> list:
        features, n_words = extract_features(*to_bytes_and_offsets(batch["text"]))
        return [
            batch["doc_id"],
            batch["text_key"],
            n_words,
            *features.T.astype(np.float32),
        ]

    texts = documents.select(frames.doc_id(), frames.text_key(), frames.text_bytes())
    feature_schema = ", ".join(f"{name} float" for name in FEATURES)
    return frames.map_texts(
        texts,
        featurize_batch,
        f"doc_id long, text_key long, n_words long, {feature_schema}",
    )


def fit_weights(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimize logistic loss on winner-minus-loser feature differences with damped Newton steps."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)

    def compute_loss(trial_weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ trial_weights).mean()
            + ridge / 2 * trial_weights @ trial_weights
        )

    for _ in range(_NEWTON_STEPS if n_pairs else 0):
        misrank_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - misrank_prob @ differences / n_pairs
        hessian = (
            (differences.T * (misrank_prob * (1 - misrank_prob)))
            @ differences
            / n_pairs
        )
        step = np.linalg.solve(hessian + ridge * np.eye(n_features), gradient)
        current_loss = compute_loss(weights)
        if gradient @ step < 1e-12:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _sample_by_hash(features: DataFrame, label: int, max_rows: int) -> np.ndarray:
    """Sample the features of up to ``max_rows`` distinct texts with the given label.

    Rows are prefiltered by hash so that the task applying the final limit receives few extra rows.
    """
    labelled = (
        features.filter(col("quality") == label)
        .select("text_key", *FEATURES)
        .distinct()
    )
    hash_bucket = pmod("text_key", lit(labelled.count() + 1))
    sample = (
        labelled.filter(hash_bucket <= 2 * max_rows).orderBy("text_key").limit(max_rows)
    )
    table = sample.select(*FEATURES).toArrow()
    return np.column_stack([column.to_numpy() for column in table.columns]).astype(
        float
    )


def _sample_pairwise_differences(
    positives: np.ndarray, negatives: np.ndarray, training: TrainingOptions
) -> np.ndarray:
    if not len(positives) or not len(negatives):
        return positives[:0]
    rng = np.random.default_rng(training.seed)
    return rng.choice(positives, training.pairs) - rng.choice(negatives, training.pairs)


def _quantize_strength(weights: np.ndarray) -> Column:
    terms = [
        col(name).cast("double") * float(weight)
        for name, weight in zip(FEATURES, weights)
    ]
    strength = greatest(least(sum(terms), lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH))
    return floor(strength * _STEPS_PER_UNIT)


def _compute_threshold(
    features: DataFrame, quantized_strength: Column, reject_share: float | None
) -> float:
    """Return the quantile threshold, half a quantization step below the lowest passing strength."""
    label_counts = [count_if(col("quality") == label) for label in (1, 0)]
    histogram = (
        features.groupBy(quantized_strength.alias("step"))
        .agg(count("*"), *label_counts)
        .toArrow()
    )
    steps, counts, positive_counts, negative_counts = (
        column.to_numpy() for column in histogram.sort_by("step").columns
    )
    cumulative_counts = np.append(0, np.cumsum(counts))
    if reject_share is not None:
        n_rejected = math.floor(reject_share * cumulative_counts[-1] + 1e-9)
    elif positive_counts.any() and negative_counts.any():
        # With a perfect ranking, the negatives would rank lowest and end at this class boundary.
        boundary_steps = steps[
            np.searchsorted(
                np.cumsum(positive_counts + negative_counts),
                [negative_counts.sum(), negative_counts.sum() + 1],
            )
        ]
        n_rejected = counts[steps < boundary_steps.mean()].sum()
    else:
        n_rejected = 0
    first_passing = np.searchsorted(cumulative_counts, n_rejected, side="right") - 1
    return float(np.append(steps, steps.max(initial=0) + 1)[first_passing]) - 0.5
