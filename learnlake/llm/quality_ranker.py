"""A document quality classifier trained on pairwise preferences.

Under the Bradley-Terry model, the probability that one document is preferred to another is the sigmoid of the
difference in their strengths. Strength is linear in text-only features, so the weights minimise a logistic loss on
feature differences. The model is fitted on a bounded sample. All documents are then scored without a shuffle, and
those below a corpus-wide quantile are rejected.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
)

from learnlake.llm.documents import (
    document_key,
    make_document_udf,
    text_bytes,
    get_unused_column_name,
)
from learnlake.llm.words import hash_words
from learnlake.operators.dedupe import get_first_per_key
from learnlake.operators.frames import create_literal_df, alias_columns
from learnlake.runtime.scratch import materialize

# Scores are calibrated so that the rejection quantile maps to this value.
ACCEPTANCE_THRESHOLD = 0.3

_NUM_WORD_BUCKETS = 256
_NUM_SHAPE_FEATURES = 10
_NUM_FEATURES = _NUM_SHAPE_FEATURES + 256 + _NUM_WORD_BUCKETS
_CHARACTER_CLASSES = np.array(
    [
        [byte in members for byte in range(256)]
        for members in (
            b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
            b"0123456789",
            b".,;:",
            b"!?",
            b"#*$%&|<>",
        )
    ],
    float,
)

_L2_PENALTY = 1e-3
_FIT_STEPS = 400

# Log-odds are clipped and binned, so the histogram used for the quantile has at most 6,001 bins.
_BIN_WIDTH = 0.01
_MAX_LOG_ODDS = 30.0


class Ranker(NamedTuple):
    """Linear ranking model. ``weights`` predict strength; ``slope`` and ``intercept`` map it to preference log-odds."""

    weights: np.ndarray
    slope: float
    intercept: float

    def strength(self, text: bytes) -> float:
        return float((extract_features(text) * self.weights).sum())


def extract_features(text: bytes) -> np.ndarray:
    """Return the square roots of a text's shape statistics, byte frequencies and hashed word frequencies."""
    hashes = hash_words(text.split())
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_words = max(len(hashes), 1)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    word_freqs = (
        np.bincount(
            (hashes % _NUM_WORD_BUCKETS).astype(np.intp), minlength=_NUM_WORD_BUCKETS
        )
        / n_words
    )
    word_repetition_ratios = [
        np.count_nonzero(sequence[1:] == sequence[:-1]) / n_words
        for sequence in (hashes, np.sort(hashes))
    ]
    duplicate_line_ratio = (len(lines) - len(set(lines))) / max(len(lines), 1)
    shape_features = [
        1 / n_words,
        len(hashes) / max(len(text), 1),
        *word_repetition_ratios,
        duplicate_line_ratio,
        *_CHARACTER_CLASSES @ byte_freqs,
    ]
    return np.sqrt(
        np.concatenate([shape_features, byte_freqs, word_freqs]), dtype=np.float32
    )


def build_preference_pairs(
    labels: DataFrame, max_documents: int = 8_000, pairing_rounds: int = 3
) -> DataFrame:
    """Build ``(better_id, worse_id)`` pairs from ``doc_id`` and a binary ``quality`` label (1 is high, 0 is low).

    At most ``max_documents`` are sampled by id hash. In each of ``pairing_rounds`` rounds, every document is randomly
    paired with the opposite class. Null ids, invalid labels and documents with conflicting labels are dropped.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(*alias_columns(quality="avg(quality)"))
        .filter("quality IN (0, 1)")
    )
    sample = (
        consistent_labels.orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
        .collect()
    )
    positives, negatives = (
        [doc_id for doc_id, quality in sample if quality == label] for label in (1, 0)
    )
    permute = np.random.default_rng(0).permutation
    pairs = set()
    for _ in range(pairing_rounds if positives and negatives else 0):
        pairs.update(
            zip(
                *(
                    np.resize(
                        permute(ids), max(len(positives), len(negatives))
                    ).tolist()
                    for ids in (positives, negatives)
                )
            )
        )
    return create_literal_df(
        labels.sparkSession, sorted(pairs), "better_id long, worse_id long"
    )


def fit_ranker(
    documents: DataFrame, preferences: DataFrame, max_pairs: int = 24_000
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` of the ``(better_id, worse_id)`` pairs, sampled by hash.

    Only features of the sampled documents are collected to the driver. Pairs with an unknown or null id are dropped.
    Duplicate ids resolve to the text with the lowest hash. With no valid pairs, all texts get the same strength.
    """
    non_null_pairs = preferences.select("better_id", "worse_id").dropna()
    pairs = (
        non_null_pairs.orderBy(
            xxhash64(*non_null_pairs.columns), *non_null_pairs.columns
        )
        .limit(max_pairs)
        .collect()
    )
    pairs = np.array(pairs, np.int64).reshape(-1, 2)
    ids, features = _collect_features(documents, np.unique(pairs))
    better_idx, worse_idx = ids.searchsorted(pairs[np.isin(pairs, ids).all(axis=1)]).T
    if not len(better_idx):
        return Ranker(np.zeros(_NUM_FEATURES), 0.0, 0.0)
    weights = _fit_bradley_terry(features, better_idx, worse_idx)
    wins, losses = (
        np.bincount(indices, minlength=len(ids)) for indices in (better_idx, worse_idx)
    )
    is_paired = wins + losses > 0
    return Ranker(
        weights,
        *_fit_calibration(
            (features @ weights)[is_paired],
            wins[is_paired] / (wins + losses)[is_paired],
        ),
    )


def classify(
    documents: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return ``document``, ``doc_id``, ``strength``, ``score`` (0 to 1) and ``accepted`` for each input row.

    The ``reject_share`` quantile of strength maps to ``ACCEPTANCE_THRESHOLD``, and lower scores are rejected. It
    defaults to the ranker's estimate of the low-quality fraction, so almost nothing is rejected from a clean corpus.
    Tied documents get the same decision: they are rejected only if most of them fall below the quantile. Null text is
    treated as empty. Ids are passed through and other columns are ignored.
    """
    predictions = materialize(
        documents.select(
            *alias_columns(document=document_key(), strength=_predict_strength(ranker))
        ),
        "strengths",
    )
    score = _compute_calibrated_score(predictions, "strength", ranker, reject_share)
    scored_df = predictions.select(
        "document", "document.doc_id", "strength", score.alias("score")
    )
    return scored_df.withColumn("accepted", col("score") >= ACCEPTANCE_THRESHOLD)


def keep_accepted(
    documents: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return the rows that ``classify`` accepts, preserving all columns.

    Texts are scored twice, once for the quantile and once for the filter, to avoid joining or shuffling them.
    """
    strength_column = get_unused_column_name(documents, "strength")
    predictions = documents.withColumn(strength_column, _predict_strength(ranker))
    return predictions.filter(
        _compute_calibrated_score(predictions, strength_column, ranker, reject_share)
        >= ACCEPTANCE_THRESHOLD
    ).drop(strength_column)


def _predict_strength(ranker: Ranker) -> Column:
    return make_document_udf(ranker.strength, "double")(text_bytes())


def _compute_calibrated_score(
    predictions: DataFrame,
    strength_column: str,
    ranker: Ranker,
    reject_share: float | None,
) -> Column:
    """Convert ``strength_column`` to a score calibrated to the rejection quantile over all of ``predictions``."""
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be between 0 and 1")
    log_odds = col(strength_column) * ranker.slope + ranker.intercept
    log_odds = greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
    histogram = (
        predictions.groupBy(floor(log_odds / _BIN_WIDTH + 0.5)).count().collect()
    )
    odds = (
        exp(log_odds - _find_rejection_threshold(sorted(histogram), reject_share))
        * ACCEPTANCE_THRESHOLD
        / (1 - ACCEPTANCE_THRESHOLD)
    )
    return odds / (1 + odds)


def _collect_features(
    documents: DataFrame, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features for a bounded set of ``ids``. Return the ids found, sorted ascending, and their feature rows."""
    ids_df = create_literal_df(
        documents.sparkSession, ids.reshape(-1, 1).tolist(), "doc_id long"
    )
    sample = documents.select("doc_id", "text").join(
        broadcast(ids_df), "doc_id", "left_semi"
    )
    feature_bytes = make_document_udf(
        lambda text: extract_features(text).tobytes(), "binary"
    )(text_bytes())
    features_df = sample.select(
        "doc_id", *alias_columns(document=document_key(), features=feature_bytes)
    )
    table = (
        get_first_per_key(features_df, ["doc_id"], ["document"])
        .select("doc_id", "features")
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.frombuffer(
        b"".join(table["features"].to_pylist()), np.float32
    ).reshape(-1, _NUM_FEATURES)
    return table["doc_id"].to_numpy(), features


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_bradley_terry(
    features: np.ndarray, better_idx: np.ndarray, worse_idx: np.ndarray
) -> np.ndarray:
    """Minimise the mean of ``log(1 + exp(-w . (x_better - x_worse)))`` plus an L2 penalty using Nesterov momentum."""
    # Standardise the few shape features so the L2 penalty favours them over the many frequency features.
    scale = np.ones(_NUM_FEATURES, np.float32)
    scale[:_NUM_SHAPE_FEATURES] = 1 / np.maximum(
        features[:, :_NUM_SHAPE_FEATURES].std(axis=0), 0.02
    )
    scaled_features = (features - features.mean(axis=0)) * scale
    norms = np.linalg.norm(scaled_features, axis=1)
    lipschitz_bound = (
        np.mean((norms[better_idx] + norms[worse_idx]) ** 2) / 4 + _L2_PENALTY
    )
    weights = lookahead = np.zeros(_NUM_FEATURES, np.float32)
    for step in range(_FIT_STEPS):
        strengths = scaled_features @ lookahead
        pair_errors = _sigmoid(strengths[worse_idx] - strengths[better_idx]) / len(
            better_idx
        )
        strength_gradient = np.bincount(
            worse_idx, pair_errors, len(scaled_features)
        ) - np.bincount(better_idx, pair_errors, len(scaled_features))
        gradient = (
            strength_gradient.astype(np.float32) @ scaled_features
            + _L2_PENALTY * lookahead
        )
        weights, prev_weights = lookahead - gradient / lipschitz_bound, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return (weights * scale).astype(float)


def _fit_calibration(
    strengths: np.ndarray, win_rates: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression of win rate on strength with damped Newton steps. Return the slope and intercept."""
    design_matrix = np.column_stack(
        [strengths - strengths.mean(), np.ones(len(strengths))]
    )
    ridge = 0.01 * np.eye(2)
    coefs = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(design_matrix @ coefs)
        hessian = (
            design_matrix.T @ (design_matrix * (probs * (1 - probs))[:, None]) + ridge
        )
        coefs -= 0.5 * np.linalg.solve(
            hessian, design_matrix.T @ (probs - win_rates) + ridge @ coefs
        )
    slope = max(coefs[0], 0.0)
    return float(slope), float(coefs[1] - slope * strengths.mean())


def _find_rejection_threshold(
    histogram: list[tuple[int, int]], reject_share: float | None
) -> float:
    """Return the log-odds threshold closest to zero that separates the rejected bins from the accepted bins."""
    bins, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    n_to_reject = (
        counts @ _sigmoid(-bins * _BIN_WIDTH)
        if reject_share is None
        else reject_share * counts.sum()
    )
    is_rejected = np.cumsum(counts) - counts / 2 < n_to_reject
    lower_bound = (bins[is_rejected] + 0.5).max(initial=-np.inf)
    upper_bound = (bins[~is_rejected] - 0.5).min(initial=np.inf)
    return float(np.clip(0, lower_bound, upper_bound) * _BIN_WIDTH)
