"""Word and shingle hashes of whole texts, computed on arrays instead of word by word.

Words are runs of characters other than space and the controls 0x09 to 0x0D;
A-Z count as a-z. A word's hash is a polynomial in its UTF-8 bytes modulo
2**64, so the hashes of all words of many texts come from one running sum.
A shingle is ``width`` words in a row; a text with fewer words has its whole
word sequence as its only shingle, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed together up to this many bytes, which bounds the arrays.
GROUP_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LENGTH_SALT = np.uint64(0xD6E8FEB86659FD93)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit value per byte, equal for both cases of a letter, and which bytes are space."""
    values = mix64(np.arange(256, dtype=np.uint64))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    space = np.zeros(256, dtype=bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    return values, space


_VALUES, _SPACE = _byte_values()


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, GROUP_BYTES + 1)
_INVERSES = _powers(_BASE_INVERSE, GROUP_BYTES + 1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of each span of ``data``; bytes that ``values`` maps alike count as equal."""
    n = len(data)
    powers, inverses = (_POWERS, _INVERSES) if n < len(_POWERS) else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values[data] * powers[:n], out=total[1:])
    return mix64((total[ends] - total[starts]) * inverses[starts] + (ends - starts).astype(np.uint64) * _LENGTH_SALT)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in the UTF-8 bytes ``data``."""
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], span_hashes(data, edges[::2], edges[1::2], _VALUES)


def groups(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about GROUP_BYTES: first row, bytes, and the byte offset of each text and the end."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8) if texts.buffers()[2] is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order; null counts as empty."""
    for _, data, offsets in groups(texts):
        # A word cannot run from one text into the next: each text is cut out by its own offsets.
        joined, shift = separated(data, offsets)
        starts, hashes = word_hashes(joined)
        bounds = np.searchsorted(starts, shift)
        rolled = hashes[: max(0, len(hashes) - width + 1)].copy()
        for i in range(1, width):
            rolled = mix64(rolled) + hashes[i : i + len(rolled)]
        rolled = mix64(rolled)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= width:
                yield distinct(rolled[a : b - width + 1])
            elif b > a:
                whole = hashes[a : a + 1].copy()
                for i in range(a + 1, b):
                    whole = mix64(whole) + hashes[i : i + 1]
                yield mix64(whole + np.uint64(b - a))
            else:
                yield rolled[:0]


def separated(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with one space after each, and where each now starts (and the end)."""
    shift = offsets + np.arange(len(offsets))
    out = np.full(int(shift[-1]), 0x20, dtype=np.uint8)
    keep = np.ones(len(out), dtype=bool)
    keep[shift[1:] - 1] = False
    out[keep] = data
    return out, shift
