"""Byte-pair token ids of whole text columns.

Texts are cut before single blanks between words, where the tokenizer always
starts a new token. Each distinct word of a batch is then encoded once and
its ids are copied to all its places with numpy.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from claimflow.llm import words

#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"

_RAW = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_BLANK = np.zeros(256, bool)
_BLANK[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True
_MAY_START_BLANK = _BLANK.copy()
_MAY_START_BLANK[[0xC2, 0xE1, 0xE2, 0xE3]] = True  # first bytes of the non-ASCII blanks
_MAY_END_BLANK = _BLANK.copy()
_MAY_END_BLANK[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True  # last bytes of those


@functools.cache
def _ranked(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@functools.cache
def _tokenizer(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def _starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Byte places at which a part starts: row starts and single blanks between words."""
    cut = data == 0x20
    cut[:-1] &= ~_MAY_START_BLANK[data[1:]]
    cut[-1:] = False
    letter = np.zeros(len(data), bool)
    letter[1:] = data[:-1] == 0xC3  # a letter, whatever its last byte
    cut[1:] &= ~_MAY_END_BLANK[data[:-1]] | letter[:-1]
    first = rows[:-1][rows[:-1] < rows[1:]]
    cut[first] = True
    return np.flatnonzero(cut)


def batch_tokens(column: pa.Array | pa.ChunkedArray, folder: str, limit: int = 12_000_000) -> Iterator[np.ndarray]:
    """The token ids of each text; ``folder`` holds the vocabulary files.

    About ``limit`` bytes of text are held encoded at a time.

    The ids are those of the ``byte_bpe_50k`` tokenizer file without added
    special tokens. The equal rank file is faster on words and is used for
    them; a text that spells out the special token goes through the tokenizer.
    """
    for first, end, _, _ in words.pieces(column, limit):
        yield from _encoded(column.slice(first, end - first), folder)


def _encoded(column: pa.Array | pa.ChunkedArray, folder: str) -> Iterator[np.ndarray]:
    parts = []
    for _, _, data, rows in words.pieces(column):
        begin = _starts(data, rows)
        end = np.append(begin[1:], len(data)).astype(np.int64)
        parts.append((data, rows, begin, end, words.span_hashes(_RAW[data], begin, end)))
    if not parts:
        return
    _, first, place = np.unique(np.concatenate([p[4] for p in parts]), return_index=True, return_inverse=True)
    encode = _ranked(folder).encode_ordinary
    bounds = np.cumsum([0, *(len(p[2]) for p in parts)])
    encoded = []
    order = np.argsort(first)
    which = np.searchsorted(bounds, first[order], "right") - 1
    for piece, at in zip(which.tolist(), (first[order] - bounds[which]).tolist(), strict=True):
        data, _, begin, end, _ = parts[piece]
        encoded.append(encode(data[begin[at] : end[at]].tobytes().decode()))
    sizes = np.empty(len(first), np.int64)
    sizes[order] = [len(ids) for ids in encoded]
    starts = np.empty(len(first), np.int64)
    starts[order] = np.cumsum(sizes[order]) - sizes[order]
    pool = np.fromiter(itertools.chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
    for piece, (data, rows, begin, _, _) in enumerate(parts):
        here = place[bounds[piece] : bounds[piece + 1]]
        count = sizes[here]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = pool[np.repeat(starts[here] - total[:-1], count) + np.arange(total[-1])]
        edge = total[np.searchsorted(begin, rows)]
        for i in range(len(rows) - 1):
            text = data[rows[i] : rows[i + 1]].tobytes()
            if SPECIAL.encode() in text:
                yield np.array(_tokenizer(folder).encode(text.decode(), add_special_tokens=False).ids, np.uint32)
            else:
                yield ids[edge[i] : edge[i + 1]]
