"""Vectorized union-find (disjoint sets) for use within a single task."""

import numpy as np


def union_classes(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets containing ``left[i]`` and ``right[i]`` and return each element's root. Mutates ``roots``.

    The root of a set is its smallest element.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
