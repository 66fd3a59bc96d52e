"""Token ids of whole texts, with each distinct piece of text tokenized once per task.

A byte-level tokenizer splits a text before white space that follows a visible
character, whatever comes later, so the pieces between such places have ids of
their own. Tokens added to the vocabulary, such as <|endoftext|>, are taken out of the
text before that and are pieces too. Texts repeat most of their pieces: a slice's distinct pieces are
encoded with the tokenizers library, kept in a bounded cache, and the ids of
every document are gathered from there.
"""

from __future__ import annotations

import itertools
import os
import re
from functools import cache

import numpy as np

from segmenta.llm.text import IS_SPACE, span_hashes

CACHE_SLOTS = 1 << 20
CACHED_IDS = 1 << 22
ENCODED_AT_ONCE = 1 << 12   # the library's results take far more memory than their ids
END_ID = 0


def added_spans(data: np.ndarray, offsets: np.ndarray, added: re.Pattern[bytes]) -> list[tuple[int, int]]:
    """(start, end) of the added tokens in the rows, from left to right; none reaches over a row's end."""
    raw, spans, at = data.tobytes(), [], 0
    while found := added.search(raw, at):
        start, end = found.span()
        row_end = int(offsets[np.searchsorted(offsets, start, side="right")])
        if end > row_end:
            found = added.search(raw, start, row_end)
            if not found:
                at = row_end
                continue
            start, end = found.span()
        spans.append((start, end))
        at = end
    return spans


def piece_starts(data: np.ndarray, offsets: np.ndarray, added: re.Pattern[bytes] | None = None) -> np.ndarray:
    """Byte positions where the tokenizer's pieces surely start.

    These are the start and end of each token that `added` finds, each row's start, white space after a visible character, and
    ASCII punctuation other than an apostrophe after a letter. Some white space
    outside ASCII ends in the same byte as common letters, so of the characters
    outside ASCII only two-byte ones past U+00BF count as visible.
    """
    starts = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        kind = _KIND[data]
        latin = np.zeros(len(data) - 1, bool)
        latin[1:] = (data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)
        wide = np.zeros(len(data) - 1, bool)
        wide[1:] = (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
        letter = (kind[:-1] == _LETTER) | latin
        visible = (kind[:-1] >= _VISIBLE) | wide
        starts[1:-1] = visible & (kind[1:] == _SPACE) | letter & (kind[1:] == _MARK)
    for start, end in added_spans(data, offsets, added) if added else ():
        starts[start:end] = False
        starts[[start, end]] = True
    starts[offsets] = True
    starts[-1] = False
    return np.flatnonzero(starts)


_SPACE, _VISIBLE, _MARK, _LETTER = 1, 2, 3, 4
_KIND = np.zeros(256, np.uint8)
_KIND[0x21:0x7F] = _MARK
_KIND[[0x27, *range(0x30, 0x3A)]] = _VISIBLE
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KIND[IS_SPACE] = _SPACE


class PieceEncoder:
    """Encodes slices of texts with one tokenizer file, remembering the ids of pieces.

    The memory is a table with one slot per hash value, so a piece may push out
    another; that one is encoded again when it comes back.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len)
        self.added = re.compile(b"|".join(map(re.escape, reversed(added)))) if added else None
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(CACHE_SLOTS, np.uint64)
        self.places = np.zeros(CACHE_SLOTS, np.int64)
        self.sizes = np.zeros(CACHE_SLOTS, np.int32)
        self.ids = np.zeros(CACHED_IDS // 4, np.uint32)
        self.used = 0

    def learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces and keep their ids; (place of the first id, number of ids) of each."""
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
        sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        for k in range(0, len(texts), ENCODED_AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[k:k + ENCODED_AT_ONCE], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        sizes, ids = np.concatenate(sizes), np.concatenate(ids)
        total = len(ids)
        places = self.used + np.cumsum(sizes) - sizes
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(self.used + 2 * total, np.uint32)])
        self.ids[self.used:self.used + total] = ids
        self.used += total
        return places, sizes

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first id of each row and the total): each row's ids followed by the end id."""
        if self.used > CACHED_IDS:
            self.forget()
        starts = piece_starts(data, offsets, self.added)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        keys = span_hashes(data, starts, ends)
        slots = (keys % np.uint64(CACHE_SLOTS)).astype(np.int64)
        places, sizes = self.places[slots], self.sizes[slots].astype(np.int64)
        missing = np.flatnonzero(self.keys[slots] != keys)
        if len(missing):
            distinct, where, inverse = np.unique(keys[missing], return_index=True, return_inverse=True)
            first = missing[where]
            new_places, new_sizes = self.learn(data, starts[first], ends[first])
            places[missing], sizes[missing] = new_places[inverse], new_sizes[inverse]
            at = slots[first]
            self.places[at], self.sizes[at], self.keys[at] = new_places, new_sizes, distinct
        # One id more for each row, after its last piece.
        before = np.zeros(len(starts) + 1, np.int64)
        np.cumsum(sizes, out=before[1:])
        row_pieces = np.searchsorted(starts, offsets)
        firsts = before[row_pieces] + np.arange(len(offsets))
        row_of = np.repeat(np.arange(len(offsets) - 1), np.diff(row_pieces))
        out = np.full(int(firsts[-1]), END_ID, np.uint32)
        steps = np.arange(int(before[-1]))
        out[steps + np.repeat(row_of, sizes)] = self.ids[steps + np.repeat(places - before[:-1], sizes)]
        return out, firsts


@cache
def encoder(path: str) -> PieceEncoder:
    """This process's encoder for a tokenizer file; a new one for each task would leave its memory in pieces."""
    return PieceEncoder(path)


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
