"""Groups of linked items inside one task."""

from __future__ import annotations

import numpy as np


def roots(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """The smallest index that each of ``count`` items reaches over the links ``left[i] - right[i]``."""
    root = np.arange(count)
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root = up
