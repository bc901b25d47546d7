"""Word and shingle hashing over the raw bytes of whole Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. A text's shingles are its runs
of ``width`` words; a text with fewer words has its whole word sequence as
its only shingle, and a text without words has none. Nulls read as empty.

Hashes are 64 bits wide and depend on the words alone, so every task gives
equal shingles equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20

_SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    values[65:91] = values[97:123]
    values[_SPACES] = 0
    return values


#: A hash value for each byte, 0 for those between words.
BLANK_SEPARATED = _byte_values()
#: The same with all ASCII but letters and digits between words, so punctuation doesn't count.
LETTERS_AND_DIGITS = np.where([b > 127 or chr(b).isalnum() for b in range(256)], BLANK_SEPARATED, np.uint64(0))


def _position_factors(n: int) -> list[np.ndarray]:
    """Powers of the step and of its inverse for ``n`` byte positions."""
    factors = []
    for step in (_STEP, _STEP_INVERSE):
        steps = np.full(n, step, np.uint64)
        steps[0] = 1
        factors.append(np.cumprod(steps, dtype=np.uint64))
    return factors


# Kept for one chunk; only a single longer word needs more, for as long as it is hashed.
_powers = _position_factors(CHUNK_BYTES)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offsets of its ``n + 1`` bounds."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(raw: np.ndarray, offsets: np.ndarray, values: np.ndarray = BLANK_SEPARATED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word: (hashes, first byte of each word, word bounds per text)."""
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = (values != 0)[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, bounds
    sums, limits = [], np.append(starts, len(raw))
    for a, b in chunks(limits):
        own = raw[limits[a]:limits[b]]
        power, inverse = _powers if len(own) <= CHUNK_BYTES else _position_factors(len(own))
        at = starts[a:b] - starts[a]
        sums.append(np.add.reduceat(values[own] * power[:len(own)], at) * inverse[at])
    return mix(np.concatenate(sums)), starts, bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle in text order: (hashes, shingle bounds per text)."""
    counts = np.diff(bounds)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(made)])
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    first = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], made)
    total = np.zeros(len(first), np.uint64)
    for i in range(width):
        total = total * np.uint64(_STEP) + padded[first + i]
    for t in np.flatnonzero((counts > 0) & (counts < width)):
        value = np.zeros(1, np.uint64)
        for i in range(width):
            value = value * np.uint64(_STEP) + (words[bounds[t] + i:bounds[t] + i + 1] if i < counts[t] else np.uint64(i))
        total[out[t]] = value[0]
    return mix(total), out


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about ``size`` bytes, so working arrays stay small."""
    at, n = 0, len(offsets) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, end
        at = end


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted."""
    raw, offsets = text_bytes(texts)
    for a, b in chunks(offsets):
        words, _, bounds = word_hashes(raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        hashes, ends = shingle_hashes(words, bounds, width)
        for i in range(b - a):
            yield np.unique(hashes[ends[i]:ends[i + 1]])
