"""Words of a text, and exact numbering of its word windows.

A word is a longest run of characters other than the six ASCII white-space
characters; ``bytes.split`` cuts UTF-8 text at exactly these.
"""

from __future__ import annotations

import numpy as np


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; none for null."""
    return text.encode().split() if text else []


def number_words(words: list[bytes]) -> tuple[np.ndarray, int]:
    """Each word's number within this text (equal words share one), and how many differ."""
    seen: dict[bytes, int] = {}
    numbers = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    return numbers, len(seen)


def number_windows(numbers: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Number every window of ``width`` items so that equal windows share a number.

    Returns the number of each window start and how often each number occurs, or
    None if no window occurs twice. Windows are built by doubling: a window is the
    pair of two shorter ones that cover it, so the result is exact, not hashed.
    """
    if len(numbers) <= width:
        return None
    size, counts = 1, None
    while size < width:
        step = min(size, width - size)
        base = int(numbers.max()) + 1
        pairs = numbers[:-step] * base + numbers[step:]
        _, numbers, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(numbers):
            return None
        size += step
    if counts is None:
        counts = np.bincount(numbers)
    return numbers, counts


def covered_by(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Mark the items of a sequence that lie in a window beginning at one of ``starts``."""
    edges = np.zeros(length + 1, np.int32)
    edges[starts] += 1
    edges[starts + width] -= 1
    return np.cumsum(edges[:-1]) > 0
