"""Connected places within one task, from portions of pairs."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def united(count: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``count`` places, the least place it is connected to by pairs."""
    root = np.arange(count)
    for a, b in pairs:
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root != root[root]).any():
                root = root[root]
    return root
