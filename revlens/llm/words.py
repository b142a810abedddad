"""Vectorised word and shingle hashes over whole Arrow text columns.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. All of these are single bytes
in UTF-8, so texts are hashed as bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes, to bound memory; a longer text is one slice.
SLICE_BYTES = 1 << 20

_U = np.uint64
_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: For matching across edits, ASCII punctuation and control characters separate words too.
_PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_EXACT_CODES = mix((np.arange(1, 257, dtype=_U)) * _U(_ODD))
_CODES = _EXACT_CODES.copy()
_CODES[65:91] = _CODES[97:123]
_powers = {"up": np.ones(1, _U), "down": np.ones(1, _U)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _ODD), ("down", pow(_ODD, -1, 1 << 64))):
            table = np.full(size, base, _U)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, its bytes, offsets of each text) for runs of texts."""
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hashed_words(
    data: np.ndarray, offsets: np.ndarray, punctuation: bool = True, fold: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, index of each text's first word, word starts, word ends).

    Without ``punctuation``, words are runs of letters, digits and non-ASCII characters.
    Without ``fold``, A-Z and a-z differ.
    """
    n = len(data)
    if not n:
        return np.zeros(0, _U), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    up, down = _power_tables(n + 1)
    gap = np.ones(n + 1, bool)
    gap[:n] = (_SPACE if punctuation else _PUNCTUATION)[data]
    inner = ~gap[:n]
    before = np.ones(n, bool)
    before[1:] = gap[: n - 1]
    edges = offsets[1:-1][offsets[1:-1] < n]
    before[edges] = True
    after = gap[1:].copy()
    after[edges[edges > 0] - 1] = True
    starts, ends = np.flatnonzero(inner & before), np.flatnonzero(inner & after) + 1
    sums = np.zeros(n + 1, _U)
    np.cumsum((_CODES if fold else _EXACT_CODES)[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets), starts, ends


def hashed_prefixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Hash of the first ``length`` bytes of each word, or of the whole word if it is shorter."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    stops = np.minimum(starts + length, ends)
    return mix((sums[stops] - sums[starts]) * down[starts] + _U(length))


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words."""
    n = max(0, len(hashes) - width + 1)
    out = np.full(n, width, _U)
    for k in range(width):
        out = mix(out * _U(_ODD) + hashes[k : k + n])
    return out


def hashed_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of words, from ``starts`` up to but without ``ends``."""
    up, down = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, _U)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U))


def spread_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + size - 1`` of each pair, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Shingle hashes of each text in order, repeats included.

    A text of fewer than ``width`` words gives its whole word sequence as one
    shingle; one without words gives none.
    """
    for _, data, offsets in slices(texts):
        hashes, first, _, _ = hashed_words(data, offsets)
        runs = combine(hashes, width)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                yield runs[a : b - width + 1]
            elif b > a:
                yield combine(hashes[a:b], int(b - a))
            else:
                yield runs[:0]
