"""Vectorised word hashing for Arrow batches of texts.

Python-side operators of this package see texts as Arrow string columns. The
functions here work on the column's UTF-8 buffer directly: words are found and
hashed for a whole batch with a few NumPy passes, without making one Python
object per word. A word is a maximal run of bytes other than space and the
control characters 9 to 13; A-Z is lower-cased unless ``fold`` is false.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 17  # bytes hashed at a time, so that scratch arrays stay small
_P = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2**64
_RNG = np.random.Generator(np.random.PCG64(20240611))
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, _BLOCK), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finaliser: each input bit reaches all output bits)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    whole = np.frombuffer(data, dtype=np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def small_batches(batches, most: int = 1 << 20):
    """Cut Arrow batches so that their texts have about ``most`` bytes, or one row.

    Scratch arrays take several times the size of the text they are made from.
    """
    for batch in batches:
        _, offsets = utf8(batch["text"])
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray):
    """First and end byte of every maximal run of bytes that ``inside`` marks, within one text.

    ``inside`` has one entry for each byte value.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    held = inside[data]
    first, last = held.copy(), held.copy()
    first[1:] &= ~held[:-1]
    last[:-1] &= ~held[1:]
    filled = offsets[:-1] < offsets[1:]
    opening, closing = offsets[:-1][filled], offsets[1:][filled] - 1
    first[opening] = held[opening]
    last[closing] = held[closing]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """64-bit hashes of the byte spans ``starts[i]:ends[i]``, both in ascending order.

    With ``fold``, A-Z count as a-z.
    """
    table = _FOLDED if fold else _BYTE
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        base = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, base + _BLOCK, side="right")))
        piece = data[base:ends[upto - 1]]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(table[piece] * _power(_P, len(piece)), out=total[1:])
        at, to = starts[done:upto] - base, ends[done:upto] - base
        hashes[done:upto] = (total[to] - total[at]) * _power(pow(_P, -1, 2**64), len(piece))[at]
        done = upto
    return mix(hashes)


def hashed_words(column, fold: bool = True):
    """Hash every word of every text.

    Returns ``(hashes, starts, ends, bounds)``: the 64-bit hash, first byte and
    end byte of each word, and for text ``i`` its words ``bounds[i]:bounds[i+1]``.
    """
    data, offsets = utf8(column)
    starts, ends = runs(data, offsets, ~_SPACE)
    return span_hashes(data, starts, ends, fold), starts, ends, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the runs of ``width`` words of one text; a shorter text is one run."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    n = len(hashes) - width + 1
    out = hashes[:n].copy()
    for k in range(1, width):
        out = out * np.uint64(_P) + hashes[k:k + n]
    return mix(out + np.uint64(width))
