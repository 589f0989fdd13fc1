"""SentencePiece BPE ids of whole texts, and texts from ids.

A text is cut wherever no piece of the vocabulary holds the two neighbouring
characters side by side: no merge ever crosses such a place, so the words
between them are independent. The distinct words of many texts are then merged
together. All symbols lie in one array; in each round every word merges its
best pair, leftmost first, and words without a pair left drop out.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.shingles import mix64, span_hashes
from scrubline.llm.storage import ship_code

#: Characters that are merged together.
GROUP_CHARS = 1 << 20

#: Words with more symbols merge pair by pair, as rounds over a word cost the square of its length.
LONG_WORD = 200

_CODES = 0x110000
_NO_PAIR = np.iinfo(np.int32).max


class PieceEncoder:
    """Merges of a BPE model with byte fallback.

    Symbols are piece ids; a character that is no piece counts as the
    vocabulary's size plus its code point and ends as its UTF-8 bytes.
    """

    def __init__(self, model: bytes):
        self.processor = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = size = sp.piece_size()
        self.byte_ids = np.array([i for i in range(size) if sp.is_byte(i)], dtype=np.int64)
        if len(self.byte_ids) != 256:
            raise ValueError("the model must have a piece for every byte")
        ids = {sp.id_to_piece(i): i for i in range(size) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))}
        _, order = np.unique([-sp.get_score(i) for i in range(size)], return_inverse=True)

        self.symbol_of = np.arange(size, size + _CODES, dtype=np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        inner = sorted({c for piece in ids if len(piece) > 1 for c in piece})
        self.kind_of = np.zeros(_CODES, dtype=np.int32)
        self.kind_of[[ord(c) for c in inner]] = np.arange(1, len(inner) + 1)
        self.adjacent = np.zeros((len(inner) + 1, len(inner) + 1), dtype=bool)

        pairs, calm = {}, np.ones(size, dtype=bool)
        for piece, i in ids.items():
            kinds = self.kind_of[[ord(c) for c in piece]] if len(piece) > 1 else np.zeros(0, dtype=np.int32)
            self.adjacent[kinds[:-1], kinds[1:]] = True
            for cut in range(1, len(piece)):
                halves = [ids.get(half, size + ord(half) if len(half) == 1 else None) for half in (piece[:cut], piece[cut:])]
                if None not in halves:
                    pairs[halves[0] * (size + _CODES) + halves[1]] = i
                    for half in halves:
                        if half < size and order[half] >= order[i]:
                            calm[half] = False
        #: Whether merging into a piece never opens a pair that is as good as the one merged.
        self.calm = calm
        self.pairs = pairs
        self.rank = np.append(order, _NO_PAIR).astype(np.int32)
        # An open-addressed table of the pairs, at most a quarter full; its last column is the piece, or none.
        self.bits = max(8, (4 * len(pairs)).bit_length())
        self.slots = np.full((1 << self.bits, 2), (-1, size), dtype=np.int64)
        for key, piece in pairs.items():
            slot = int(self._slot(np.array([key]))[0])
            while self.slots[slot, 0] >= 0:
                slot = (slot + 1) % len(self.slots)
            self.slots[slot] = key, piece

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols merges into; the vocabulary's size where there is none."""
        keys = left * (self.size + _CODES) + right
        slot = self._slot(keys)
        held, out = self.slots[slot].T
        open_ = np.flatnonzero((held != keys) & (held >= 0))
        out = np.where(held == keys, out, self.size)
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.slots)
            held, piece = self.slots[slot[open_]].T
            out[open_] = np.where(held == keys[open_], piece, self.size)
            open_ = open_[(held != keys[open_]) & (held >= 0)]
        return out

    def _segments(self, text: str) -> Iterator[str]:
        """The text in parts of about GROUP_CHARS, cut where no piece can lie across."""
        start = 0
        while start < len(text):
            end = start + GROUP_CHARS
            while end < len(text) and self.adjacent[self.kind_of[ord(text[end - 1])], self.kind_of[ord(text[end])]]:
                end += 1
            yield text[start:end]
            start = end

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start (and the end)."""
        counts = np.zeros(len(texts) + 1, dtype=np.int64)
        found, group, owner, held = [np.zeros(0, dtype=np.int64)], [], [], 0
        for i, text in enumerate(texts):
            for part in self._segments(self.processor.normalize(text)):
                if group and held + len(part) > GROUP_CHARS:
                    found.append(self._encode_group(group, owner, counts))
                    group, owner, held = [], [], 0
                group.append(part)
                owner.append(i)
                held += len(part)
        if group:
            found.append(self._encode_group(group, owner, counts))
        return np.concatenate(found), np.cumsum(counts)

    def _encode_group(self, parts: list[str], owner: list[int], counts: np.ndarray) -> np.ndarray:
        """Ids of the parts in a row; adds their number to ``counts``, one place after the owner's."""
        codes = np.frombuffer("".join(parts).encode("utf-32-le"), dtype="<u4")
        begins = np.append(0, np.cumsum([len(p) for p in parts]))
        kinds = self.kind_of[codes]
        cut = np.append(True, ~self.adjacent[kinds[:-1], kinds[1:]])
        cut[begins[:-1]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(codes))
        _, first, word = np.unique(span_hashes(codes, starts, ends, _code_values()), return_index=True, return_inverse=True)
        ids, sizes = self._merge_words(self.symbol_of[codes], starts[first], ends[first] - starts[first])
        offsets = np.cumsum(sizes) - sizes
        own = sizes[word]
        before = np.cumsum(own) - own
        part = np.searchsorted(begins, starts, side="right") - 1
        np.add.at(counts, np.asarray(owner) + 1, np.bincount(part, own, minlength=len(parts)).astype(np.int64))
        return ids[np.repeat(offsets[word] - before, own) + np.arange(own.sum())]

    def _merge_words(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at ``starts`` in a row, and how many each has."""
        done_symbols, done_words = [], []
        for i in np.flatnonzero(sizes > LONG_WORD):
            ids = self._merge_long(symbols[starts[i] : starts[i] + sizes[i]].tolist())
            done_symbols.append(np.array(ids, dtype=np.int64))
            done_words.append(np.full(len(ids), i))
        short = np.flatnonzero(sizes <= LONG_WORD)
        length = sizes[short]
        word = np.repeat(short, length)
        symbols = symbols[np.repeat(starts[short] - (np.cumsum(length) - length), length) + np.arange(length.sum())]
        into = np.full(len(symbols), self.size)
        pairs = np.flatnonzero(word[1:] == word[:-1])
        into[pairs] = self._joined(symbols[pairs], symbols[pairs + 1])
        while len(symbols):
            rank = self.rank[into]
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(word))))
            going = best != _NO_PAIR
            done_symbols.append(symbols[~going])
            done_words.append(word[~going])

            at = np.flatnonzero(going & (rank == best))
            leads = np.append(True, word[at[1:]] != word[at[:-1]])[: len(at)]
            # Of pairs that overlap, every second one merges, counted from the left.
            run = np.append(True, np.diff(at) != 1)[: len(at)]
            every_second = (at - at[np.flatnonzero(run)][np.cumsum(run) - 1]) % 2 == 0
            group = np.cumsum(leads) - 1
            restless = np.bincount(group, ~self.calm[into[at]]) > 0
            at = at[leads | (every_second & ~restless[group])]
            symbols[at] = into[at]
            going[at + 1] = False
            place = (np.cumsum(going) - 1)[at]
            symbols, word, into = symbols[going], word[going], into[going]
            # Only the pairs on either side of a merged symbol are new.
            for left in (place[place > 0] - 1, place):
                right = np.minimum(left + 1, len(word) - 1)
                same = (word[left] == word[right]) & (left < right)
                into[left] = self.size
                into[left[same]] = self._joined(symbols[left[same]], symbols[right[same]])
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return self._with_bytes(symbols[order], word[order], len(starts))

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges in one word of any length, one pair at a time."""
        size, after, before = len(symbols), list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        queue: list[tuple[int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < size:
                key = symbols[left] * (self.size + _CODES) + symbols[after[left]]
                if key in self.pairs:
                    heapq.heappush(queue, (int(self.rank[self.pairs[key]]), left, key))

        for i in range(size):
            offer(i)
        while queue:
            _, left, key = heapq.heappop(queue)
            right = after[left]
            if symbols[left] < 0 or right >= size or symbols[left] * (self.size + _CODES) + symbols[right] != key:
                continue
            symbols[left], symbols[right] = self.pairs[key], -1
            after[left] = after[right]
            if after[left] < size:
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [s for s in symbols if s >= 0]

    def _with_bytes(self, symbols: np.ndarray, word: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Characters that are no piece replaced by their bytes; also how many ids each word has."""
        other = symbols >= self.size
        codes = (symbols[other] - self.size).astype("<u4")
        length = np.ones(len(symbols), dtype=np.int64)
        length[other] += (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
        ids = np.repeat(symbols, length)
        data = codes.tobytes().decode("utf-32-le").encode()
        ids[np.repeat(other, length)] = self.byte_ids[np.frombuffer(data, dtype=np.uint8)]
        return ids, np.bincount(word, length, minlength=words).astype(np.int64)


@functools.cache
def _code_values() -> np.ndarray:
    return mix64(np.arange(_CODES, dtype=np.uint64))


@functools.lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model file's content, built once per Python worker."""
    return PieceEncoder(model)


def _encoded(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            sizes = np.cumsum(np.append(0, [len(t.as_py() or "") for t in batch.column(1)]))
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + GROUP_CHARS, side="right")) - 1)
                rows = batch.slice(first, last - first)
                ids, offsets = own.encode([t or "" for t in rows.column(1).to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([rows.column(0), lists], names=["id", "ids"])
                first = last

    return run


def _decoded(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = encoder(model).processor
        for batch in batches:
            texts = [processor.decode(ids.values.to_numpy().tolist()) if len(ids.values or ()) else "" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["id", "ids", "text"])

    return run


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``ids`` of every text under a SentencePiece BPE model, given as its file's content.

    No begin or end ids are added. One row per row of ``docs``, with its id; a
    null or empty text has no ids. Other columns are not read.
    """
    ship_code(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(_encoded(model), "id long, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """``text`` of every row's ``ids``, beside both; no ids, or null, give an empty text."""
    ship_code(encoded.sparkSession)
    source = encoded.select(F.col(id_col).cast("long").alias("id"), "ids")
    return source.mapInArrow(_decoded(model), "id long, ids array<int>, text string").withColumnRenamed("id", id_col)
