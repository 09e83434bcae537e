"""Character codes of texts as NumPy arrays, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

SLICE = 1 << 20
CODE_POINTS = 0x110000


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(CODE_POINTS)), bool, CODE_POINTS)


def code_slices(text: str, overlap: int) -> Iterator[np.ndarray]:
    """Code points of the lower-cased text, in slices that share ``overlap`` characters, so
    that every run of ``overlap`` + 1 characters lies whole in exactly one slice."""
    lowered = text.lower()
    for start in range(0, max(1, len(lowered) - overlap), SLICE):
        part = lowered[start:start + SLICE + overlap]
        yield np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
