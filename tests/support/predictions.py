"""Invariant checks for the predictions of a shallow decision tree."""

from collections import defaultdict

import numpy as np
import pytest

from learnlake.ml.features import FEATURES
from learnlake.tables import gold


def get_topic_session_key(row: dict) -> tuple:
    return tuple(row[column] for column in gold.TOPIC_SESSION_KEY)


def assert_valid_predictions(predictions: list[dict], train_rows: list[dict]) -> None:
    """Assert that the predictions are consistent with a correctly fitted tree.

    Each training row must have one prediction, each probability must equal its leaf's positive-label rate,
    and accuracy must be at most 0.03 below the single-threshold baseline.
    """
    assert len(predictions) == len(train_rows)
    assert {
        get_topic_session_key(row): row["struggle_label"] for row in predictions
    } == {get_topic_session_key(row): row["struggle_label"] for row in train_rows}
    labels_by_probability = defaultdict(list)
    for row in predictions:
        assert row["prediction"] == (row["struggle_probability"] > 0.5)
        labels_by_probability[row["struggle_probability"]].append(row["struggle_label"])
    assert len(labels_by_probability) <= 8
    assert all(
        probability == pytest.approx(np.mean(labels))
        for probability, labels in labels_by_probability.items()
    )
    accuracy = np.mean(
        [row["prediction"] == row["struggle_label"] for row in predictions]
    )
    assert accuracy >= threshold_rule_accuracy(train_rows, train_rows) - 0.03


def threshold_rule_accuracy(train_rows: list[dict], test_rows: list[dict]) -> float:
    """Find the most accurate single-feature threshold on ``train_rows`` and return its accuracy on ``test_rows``."""

    def extract_column(rows: list[dict], name: str) -> np.ndarray:
        return np.array([row.get(name) or 0 for row in rows])

    labels = extract_column(train_rows, "struggle_label")
    feature_values = {
        feature: extract_column(train_rows, feature) for feature in FEATURES
    }
    _, feature, threshold, positive_above = max(
        (
            np.mean(((values > threshold) == positive_above) == labels),
            feature,
            threshold,
            positive_above,
        )
        for feature, values in feature_values.items()
        for threshold in np.unique(values)
        for positive_above in (True, False)
    )
    return np.mean(
        ((extract_column(test_rows, feature) > threshold) == positive_above)
        == extract_column(test_rows, "struggle_label")
    )
