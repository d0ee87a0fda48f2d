"""Vectorised word hashing: 64-bit hashes of all words of a batch of texts in a few numpy passes.

A word is a maximal run of bytes other than separators, by default space and the
control characters 9 to 13; A-Z are lower-cased, nothing else is changed.  Texts are handled as
one UTF-8 buffer, so a batch costs the same whether it holds one very long text
or many short ones, and no per-word Python objects are made.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True
# Everything in ASCII but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# The longest stretch of bytes hashed in one go; bounds the memory of a batch.
_BLOCK = 1 << 19


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    out[1:] = base
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(out)


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS = _powers(_BASE, _BLOCK + 1)
_INVERSE_POWERS = _powers(_INVERSE, _BLOCK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all input bits."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the byte offsets of each; a null text counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separator: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (with the total at the end)."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~separator[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, equal for equal lower-cased words."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, side="right")))
        lo, hi = starts[i], ends[j - 1]
        if hi - lo > _BLOCK:  # one word longer than a block
            out[i] = _long_word(data[lo:hi])
        else:
            with np.errstate(over="ignore"):
                sums = np.zeros(hi - lo + 1, dtype=np.uint64)
                np.cumsum((_LOWER[data[lo:hi]].astype(np.uint64) + np.uint64(1)) * _POWERS[:hi - lo], out=sums[1:])
                s, e = starts[i:j] - lo, ends[i:j] - lo
                out[i:j] = (sums[e] - sums[s]) * _INVERSE_POWERS[s]
        i = j
    return mix(out)


def _long_word(word: np.ndarray) -> np.uint64:
    total = 0
    for k in range(0, len(word), _BLOCK):
        part = _LOWER[word[k:k + _BLOCK]].astype(np.uint64) + np.uint64(1)
        with np.errstate(over="ignore"):
            value = int((part * _POWERS[:len(part)]).sum(dtype=np.uint64))
        total = (total + value * pow(int(_BASE), k, 1 << 64)) % (1 << 64)
    return np.uint64(total)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` consecutive words, by its first word."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        out = words[:len(words) - n + 1].copy()
        for k in range(1, n):
            out *= _BASE
            out += words[k:len(words) - n + 1 + k]
    return mix(out)
