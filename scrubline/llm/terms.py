"""Terms of whole texts: runs of ASCII letters, digits and non-ASCII characters, with A-Z as a-z.

Terms are found on the UTF-8 bytes of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from scrubline.llm.shingles import groups, mix64, separated, span_hashes

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_INSIDE = np.zeros(256, dtype=bool)
_VALUES = mix64(np.arange(256, dtype=np.uint64))
_INSIDE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class Terms:
    """The terms of ``texts`` texts from row ``first`` on, in text order."""

    first: int
    texts: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every term."""
        return span_hashes(self.data, self.starts, self.ends, _VALUES)


def terms_of(column: pa.Array) -> Iterator[Terms]:
    """Terms of the texts in ``column``, some texts at a time; a null text has none."""
    for first, data, offsets in groups(column):
        joined, shift = separated(_FOLD[data], offsets)
        edges = np.flatnonzero(np.diff(np.concatenate(([False], _INSIDE[joined], [False]))))
        starts, ends = edges[::2], edges[1::2]
        owner = np.searchsorted(shift, starts, side="right") - 1
        yield Terms(first, len(offsets) - 1, joined, starts, ends, owner)
