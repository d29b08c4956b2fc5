"""A small classification tree for a few numeric features."""

from __future__ import annotations

import numpy as np

Node = tuple  # (feature, threshold, low branch, high branch), or (share of ones,) for a leaf


def grow(features: np.ndarray, ones: np.ndarray, depth: int = 8) -> Node:
    """Split where the weighted Gini impurity falls most, down to pure leaves or ``depth``."""
    share = float(ones.mean())
    best = (share * (1 - share) * len(ones) - 1e-9, None, None)
    for feature in range(features.shape[1]) if depth and 0 < share < 1 else ():
        values = np.unique(features[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = features[:, feature] < threshold
            impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in (ones[low], ones[~low]))
            if impurity < best[0]:
                best = (impurity, feature, threshold)
    _, feature, threshold = best
    if feature is None:
        return (share,)
    low = features[:, feature] < threshold
    return (
        feature,
        float(threshold),
        grow(features[low], ones[low], depth - 1),
        grow(features[~low], ones[~low], depth - 1),
    )


def score(node: Node, features: tuple[float, ...]) -> float:
    while len(node) > 1:
        node = node[2] if features[node[0]] < node[1] else node[3]
    return node[0]
