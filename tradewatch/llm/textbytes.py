"""Vectorised work on the UTF-8 bytes of many texts at once.

Tasks receive texts as Arrow batches. These helpers look at the batch's byte buffer directly, so
splitting into words and hashing them needs no Python loop over words. Texts are taken whole, in
chunks of about ``CHUNK_BYTES`` that end at text boundaries; a longer text is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}

WHITESPACE = [0x20, *range(0x09, 0x0E)]
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(members: Iterable[int]) -> np.ndarray:
    """A 256-entry truth table over byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: Words are runs of anything but ASCII white space.
SPACED_WORDS = ~byte_set(WHITESPACE)
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALNUM_WORDS = byte_set([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


def _power(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, at least ``n`` of them."""
    found = _powers.get(int(base))
    if found is None or len(found) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        found = np.cumprod(steps, dtype=np.uint64)
        if n <= 8 * CHUNK_BYTES:  # tables for a rare giant text are not kept
            _powers[int(base)] = found
    return found[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, bytes, offsets)``: texts ``first`` to ``last`` (exclusive) of the array,
    their bytes end to end, and where each begins. A null is an empty text."""
    texts = texts.fill_null("") if texts.null_count else texts
    n = len(texts)
    if not n:
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=width)[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words begin and end in ``data``, and ``per_text``: the words of text ``i`` are those
    from ``per_text[i]`` to ``per_text[i + 1]``. No word crosses from one text into the next."""
    inside = members[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    edge = offsets[:-1][filled]
    begins[edge] = inside[edge]
    edge = offsets[1:][filled] - 1
    ends[edge] = inside[edge]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, equal wherever the word stands.

    The bytes are summed with position weights; the difference of two running sums, moved back to
    position 0, is the polynomial hash of the bytes between.
    """
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_INVERSE, len(data) + 1)[starts])


def grams(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit hash of the ``n`` bytes (2 to 4) from each position on, and which positions count.

    Those don't count whose bytes would run into the next text or have a space other than at an end.
    """
    code = data.astype(np.uint32)
    whole = code.copy()
    counts = np.ones(len(data), dtype=bool)
    space = data == 0x20
    for i in range(1, n):
        whole[:-i] |= code[i:] << np.uint32(8 * i)
        if i < n - 1:
            counts[:-i] &= ~space[i:]
        ends = offsets[1:] - i
        counts[ends[ends >= 0]] = False
    whole = (whole ^ (whole >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
    return whole ^ (whole >> np.uint32(15)), counts


def per_text_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between every two neighbouring ``bounds``; 0 where they are equal."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]
