"""Array views of Arrow text columns, shared by the operators that read words
or byte strings inside tasks.

An Arrow text column is one run of UTF-8 bytes with row offsets, so a few numpy
passes find and hash every word, or every fixed-length byte string, of many
documents at once. Work goes in slices of a few megabytes; a slice never splits
a document.

Hashes are polynomial over the ring of 64-bit integers. The base is odd, hence
invertible, so one running sum gives the hash of any piece of the text. A final
mix spreads the bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _letters() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = _letters()
#: Bytes of words made of ASCII letters and digits and of any non-ASCII character.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True
#: Bytes of words that end only at ASCII white space.
NON_SPACE = np.ones(256, bool)
NON_SPACE[9:14] = NON_SPACE[32] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes; a bijection."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(1)
def _byte_codes() -> tuple[np.ndarray, np.ndarray]:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    return codes, codes[LOWER]


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i for i < n, kept between calls."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of whole rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each row
    (with the total at the end). A word never crosses rows."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = letters[data]
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    closes = inside[:-1] & ~inside[1:]
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[starts] = inside[starts]
    closes[starts[1:] - 1] = inside[starts[1:] - 1]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return begin, end, np.searchsorted(begin, offsets)


def prefix_hash(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running sums from which ``piece_hash`` takes the hash of any piece."""
    power, _ = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[int(lower)][data] * power[:len(data)], out=sums[1:])
    return sums


def piece_hash(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the pieces ``begin:end``; equal text has equal hashes anywhere."""
    _, inverse = _powers_to(len(sums))
    return mix((sums[end] - sums[begin]) * inverse[begin])
