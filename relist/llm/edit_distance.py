"""Levenshtein distance using Myers' bit-vector algorithm (1999) on arbitrary-precision integers."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

import numpy as np

# Rows of the dynamic programming matrix per bit vector. Limits memory for very long sequences.
STRIP_ROWS = 8192


def max_edit_distance(length: int | np.ndarray, threshold: float) -> float | np.ndarray:
    """Return the maximum distance that meets `threshold`, given the longer sequence's length."""
    # The epsilon prevents rounding error from rejecting a similarity of exactly `threshold`.
    return (1 - threshold) * length + 1e-9


def are_similar(
    left: Sequence[Hashable], right: Sequence[Hashable], threshold: float
) -> bool:
    """Return whether 1 - distance / max(len(left), len(right)) is at least `threshold`."""
    max_distance = max_edit_distance(max(len(left), len(right)), threshold)
    if abs(len(left) - len(right)) > max_distance:
        return False
    for _ in ("front", "back"):
        prefix_length = _common_prefix_length(left, right)
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return (
        max(len(left), len(right)) <= max_distance
        or edit_distance(left, right) <= max_distance
    )


def _common_prefix_length(left: Sequence[Hashable], right: Sequence[Hashable]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def edit_distance(left: Sequence[Hashable], right: Sequence[Hashable]) -> int:
    """Return the minimum insertions, deletions and substitutions to turn `left` into `right`."""
    deltas = [1] * len(right)
    for start in range(0, len(left), STRIP_ROWS):
        deltas = _advance_strip(left[start : start + STRIP_ROWS], right, deltas)
    return len(left) + sum(deltas)


def _advance_strip(
    rows: Sequence[Hashable], columns: Sequence[Hashable], deltas_in: list
) -> list:
    """Compute the horizontal deltas of a block's last row from those of the row above the block."""
    match_masks: dict[Hashable, int] = {}
    for i, symbol in enumerate(rows):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << i
    mask = (1 << len(rows)) - 1
    last_bit = len(rows) - 1
    v_plus, v_minus, deltas_out = mask, 0, []
    for symbol, delta in zip(columns, deltas_in):
        matches = match_masks.get(symbol, 0)
        vertical = matches | v_minus
        matches |= delta < 0
        horizontal = (((matches & v_plus) + v_plus) ^ v_plus) | matches
        h_plus = v_minus | mask & ~(horizontal | v_plus)
        h_minus = v_plus & horizontal
        deltas_out.append((h_plus >> last_bit) - (h_minus >> last_bit))
        h_plus = h_plus << 1 | (delta > 0)
        h_minus = h_minus << 1 | (delta < 0)
        v_plus = mask & (h_minus | ~(vertical | h_plus))
        v_minus = h_plus & vertical
    return deltas_out
