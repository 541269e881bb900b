"""Token ids of many texts at once, for byte-level BPE vocabularies.

Most words of a corpus have been seen before.  A text is cut before every
space that begins a word, where no token can span, and the ids of each cut
part are looked up in a table; only new parts go through the tokenizer.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

from tidemark.llm.words import Block, SpanHashes

#: How the vocabulary's texts are split before merges apply.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Is always a token of its own; its id follows the greatest rank.
END_OF_TEXT = "<|endoftext|>"
_END_OF_TEXT = re.compile(re.escape(END_OF_TEXT.encode()))

#: First bytes of characters that are surely not white space.
_BYTES = np.arange(256)
_SOLID = ((_BYTES > 0x20) & (_BYTES < 0x7F)) | ((_BYTES >= 0xC3) & (_BYTES < 0xE0))
_SLOT_BITS = 21


class BlockTokenizer:
    """Encodes blocks of texts with the ranks of a ``.tiktoken`` file.

    Parts are known by a 64-bit hash.  The table keeps at most a million
    parts and then starts anew, so memory is bounded on any corpus.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        special = {END_OF_TEXT: max(ranks.values()) + 1}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._widths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._widths[rank] = len(token)
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._places = np.zeros((1 << _SLOT_BITS, 2), np.int32)
        self._ids = np.zeros(1 << 22, np.uint32)
        self._used = 0

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block, and where each text's begin (with the end)."""
        data = block.data
        cut = np.zeros(len(data) + 1, bool)
        cut[1 : len(data) - 1] = (data[1:-1] == 0x20) & _SOLID[data[2:]]
        special = _special_spans(block)
        # White space before such a token stays together, as at a text's end.
        cut[np.maximum(special[:, 0] - 1, 0)] = False
        cut[special] = True
        cut[block.offsets] = True
        start = np.flatnonzero(cut)
        start, end = start[:-1], start[1:]
        hashes = SpanHashes(data, exact=True).of(start, end) | np.uint64(1)
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        places = self._places[slots]
        missing = np.flatnonzero(self._keys[slots] != hashes)
        pool = self._ids
        if len(missing):
            distinct, first, again = np.unique(hashes[missing], return_index=True, return_inverse=True)
            ids, bounds = self._encode_parts(data, start[missing[first]], end[missing[first]])
            if self._used + len(ids) > len(self._ids):
                pool = self._ids.copy()
                self._clear()
            base = self._used if pool is self._ids else len(pool)
            new = np.column_stack([bounds[:-1], np.diff(bounds)]).astype(np.int32)
            places[missing] = new[again] + np.array([base, 0], np.int32)
            pool = self._remember(pool, distinct, new, ids)
        counts = places[:, 1].astype(np.int64)
        ends = np.cumsum(counts)
        each = np.arange(counts.sum()) + np.repeat(places[:, 0] - (ends - counts), counts)
        return pool[each], np.r_[0, ends][np.searchsorted(start, block.offsets)]

    def _remember(self, pool: np.ndarray, hashes: np.ndarray, new: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Store new parts; returns an array that holds the ids of old and new ones."""
        if len(ids) > len(self._ids):
            return np.concatenate([pool, ids])
        self._ids[self._used : self._used + len(ids)] = ids
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        slots, last = np.unique(slots, return_index=True)
        self._keys[slots] = hashes[last]
        self._places[slots] = new[last] + np.array([self._used, 0], np.int32)
        self._used += len(ids)
        return self._ids if pool is self._ids else np.concatenate([pool, ids])

    def _encode_parts(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode parts as one text.  Those that don't begin with a cut space
        would join what precedes them, and are encoded alone."""
        inner = np.minimum(start + 1, end - 1)
        joint = (data[start] == 0x20) & (end - start > 1) & _SOLID[data[inner]]
        raw = data.tobytes()
        together = b"".join(raw[a:b] for a, b in zip(start[joint], end[joint], strict=True)).decode()
        ids = np.array(self._encoding.encode_ordinary(together), np.uint32)
        bounds = np.searchsorted(np.cumsum(self._widths[ids]), np.cumsum((end - start)[joint])) + 1
        parts = np.zeros(len(start), np.int64)
        parts[joint] = np.diff(np.r_[0, bounds])
        alone = [np.array(self._encoding.encode(raw[a:b].decode(), allowed_special="all"), np.uint32) for a, b in zip(start[~joint], end[~joint], strict=True)]
        parts[~joint] = [len(x) for x in alone]
        bounds = np.r_[0, np.cumsum(parts)]
        out = np.empty(bounds[-1], np.uint32)
        owner = np.repeat(joint, parts)
        out[owner] = ids
        out[~owner] = np.concatenate(alone) if alone else ids[:0]
        return out, bounds


def _special_spans(block: Block) -> np.ndarray:
    """Start and end of every ``END_OF_TEXT`` that lies within one text."""
    spans = np.array([found.span() for found in _END_OF_TEXT.finditer(block.data)], np.int64).reshape(-1, 2)
    first, last = np.searchsorted(block.offsets, spans - [0, 1], "right").T
    return spans[first == last]


@lru_cache(maxsize=2)
def block_tokenizer(path: str) -> BlockTokenizer:
    """One tokenizer per file and worker process."""
    return BlockTokenizer(path)


def default_ranks() -> str:
    """The rank file of the 50,257-token vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
