"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

#: How the vocabulary's texts are split before byte pairs merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A run of white space this long is encoded by itself, since looking ahead over it exhausts the splitter's stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

#: Pieces leave a task in batches of about this many ids.
BATCH_IDS = 1 << 20


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the rest, in order, from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """Encoder for the content of a ``tokenizers`` JSON file, built once per Python worker."""
    spec = json.loads(vocabulary)
    if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError("the tokenizer file must hold a byte-level BPE vocabulary")
    symbol = _byte_of_symbol()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(symbol[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=2)
def _unsplit(vocabulary: str) -> tiktoken.Encoding:
    """The same vocabulary for texts that are one piece and need no split."""
    known = encoder(vocabulary)
    return tiktoken.Encoding("corpus-piece", pat_str="(?s:.+)", mergeable_ranks=known._mergeable_ranks, special_tokens={})


def token_ids(vocabulary: str, text: str) -> np.ndarray:
    """Ids of a text of any length and layout; the names of special tokens stand for their ids.

    Of a run of white space before a word, the last character goes with the word.
    """
    encoding, found, start = encoder(vocabulary), [], 0
    if not LONG_SPACE.search(text):
        return encoding.encode_to_numpy(text, allowed_special="all")
    ends = tuple(encoding.special_tokens_set)
    for run in LONG_SPACE.finditer(text):
        end = run.end()
        if end < len(text) and not text.startswith(ends, end):
            end -= 1
        found.append(encoding.encode_to_numpy(text[start : run.start()], allowed_special="all"))
        found.append(_unsplit(vocabulary).encode_to_numpy(text[run.start() : end]))
        start = end
    found.append(encoding.encode_to_numpy(text[start:], allowed_special="all"))
    return np.concatenate(found)


def token_pieces(vocabulary: str, capacity: int, end_id: int):
    """Arrow function: id and text to the text's ids plus ``end_id``, cut into pieces of ``capacity``.

    Only texts with more ids are cut; what does not fill a piece comes first.
    Ids are little-endian unsigned 32-bit numbers. A null text counts as empty.
    """

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        ids, piece, start, length, data = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(data, pa.binary())],
            names=["id", "piece", "start", "length", "ids"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.append(token_ids(vocabulary, text.as_py() or ""), end_id).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((name.as_py(), i, a, b - a, ids[a:b].tobytes()))
                    held += b - a
                    if held >= BATCH_IDS:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return run
