"""Hashes of any span of a long sequence, in constant time for each span.

Values are summed with growing powers of an odd base, so the hash of a span is
a difference of two sums, scaled back to the span's start.  Arithmetic is
modulo 2**64; two bases together give 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

#: Rows handed to Spark at once.
BATCH_ROWS = 200_000
#: Longer sequences compute their powers anew, so that one long text does not fill a worker's memory for good.
KEPT_POWERS = 1 << 19

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SPACE_BYTES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: All ASCII characters but letters and digits.
SIGN_BYTES = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: A random value for each byte, so that spans of few different bytes do not cancel out.
BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 64, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Spans:
    """Span hashes over one sequence of 64-bit values."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, values: np.ndarray, base: int = 0) -> None:
        up, self._down = self._powers_to(len(values), BASES[base])
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    @classmethod
    def _powers_to(cls, n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of the base and of its inverse; kept for the next sequence."""
        kept = cls._powers.get(base)
        if kept is None or len(kept[0]) < n:
            size = max(1 << 17, n)
            kept = tuple(
                np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, x, np.uint64)]))
                for x in (np.uint64(base), np.uint64(pow(base, -1, 1 << 64)))
            )
            if size <= KEPT_POWERS:
                cls._powers[base] = kept
        return kept

    def at(self, starts: np.ndarray | slice, length: int | np.ndarray) -> np.ndarray:
        """Hashes of the spans of ``length`` values from each start."""
        if isinstance(starts, slice):
            starts = np.arange(starts.start, starts.stop)
        return mixed((self._sums[starts + length] - self._sums[starts]) * self._down[starts])


def in_blocks(bodies: Iterable[str], max_bytes: int = 1 << 18) -> Iterator[tuple[np.ndarray, bytes]]:
    """Join texts to blocks of about ``max_bytes``: each text's start and end in the block, and the block."""
    held, size = [], 0
    for body in bodies:
        held.append(body.encode())
        size += len(held[-1]) + 1
        if size >= max_bytes:
            yield _offsets(held), b"\n".join(held)
            held, size = [], 0
    if held:
        yield _offsets(held), b"\n".join(held)


def _offsets(held: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(raw) + 1 for raw in held]) - 1
    return np.stack([ends - [len(raw) for raw in held], ends], axis=1)


@dataclass(frozen=True)
class Words:
    """The words of a block of texts: a value for each, its text, its place there and the text's length."""

    values: np.ndarray
    text: np.ndarray
    place: np.ndarray
    length: np.ndarray


def block_words(offsets: np.ndarray, raw: bytes, separators: np.ndarray = SPACE_BYTES) -> Words:
    """Find the words between separators, by default whitespace, and give equal words equal values."""
    data = np.frombuffer(raw, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], separators[data], [True]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    values = Spans(BYTE_VALUES[data]).at(starts, ends - starts) + (ends - starts).astype(np.uint64)
    bounds = np.searchsorted(starts, np.append(offsets[:, 0], len(data)))
    lengths = np.diff(bounds)
    text = np.repeat(np.arange(len(offsets)), lengths)
    return Words(values, text, np.arange(len(starts)) - bounds[text], lengths[text])


def in_batches(parts: Iterator[dict[str, np.ndarray | int]]) -> Iterator[pd.DataFrame]:
    """Join many small sets of columns to few large frames; the first column gives the length."""
    held, rows = [], 0
    for part in parts:
        n = len(next(iter(part.values())))
        held.append({name: x if isinstance(x, np.ndarray) else np.full(n, x) for name, x in part.items()})
        rows += n
        if rows >= BATCH_ROWS:
            yield pd.DataFrame({name: np.concatenate([h[name] for h in held]) for name in held[0]})
            held, rows = [], 0
    if rows:
        yield pd.DataFrame({name: np.concatenate([h[name] for h in held]) for name in held[0]})
