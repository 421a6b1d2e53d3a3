"""NumPy reference implementations used to verify the distributed metrics."""

import numpy as np

THRESHOLD_GRID = [index * (1 / 999) for index in range(1_000)]


def reference_average_precision(scores, labels) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    sorted_scores = np.sort(scores)
    positive_scores = np.sort(scores[labels == 1])
    if not len(positive_scores):
        return 0.0
    true_positives = len(positive_scores) - np.searchsorted(
        positive_scores, positive_scores
    )
    predicted_positives = len(sorted_scores) - np.searchsorted(
        sorted_scores, positive_scores
    )
    return float(np.mean(true_positives / predicted_positives))


def reference_best_threshold(scores, labels) -> float:
    scores, labels = np.asarray(scores), np.asarray(labels)
    f1_scores = [
        2
        * labels[scores > threshold].sum()
        / max((scores > threshold).sum() + labels.sum(), 1)
        for threshold in THRESHOLD_GRID
    ]
    return float(THRESHOLD_GRID[np.argmax(f1_scores)])
