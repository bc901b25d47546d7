"""Canonical length-limited Huffman codes for integer ids, in numpy.

``pack_ids`` writes ids as one bit string with a checkpoint, the bit offset of
a block's first code, every ``BLOCK`` ids. ``unpack_ids`` decodes all blocks side
by side: each step looks up one code of every block in a table over as many bits
as the longest code has. Codes have up to ``LIMIT`` bits, or more if more ids are
in use than such codes can tell apart.
"""

from __future__ import annotations

import numpy as np

LIMIT = 16
BLOCK = 1024


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Optimal code lengths within the limit by package merging; 0 for ids that never occur."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    # Two bits more than equal codes need leave room for short codes.
    limit = LIMIT if len(used) <= 1 << LIMIT else (len(used) - 1).bit_length() + 2
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    levels, items = [], np.zeros(0)
    for _ in range(limit):
        both = np.concatenate([leaves, items])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(leaves))
        merged = both[order]
        items = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in the order of length, then id."""
    order = np.flatnonzero(lengths)
    order = order[np.argsort(lengths[order], kind="stable")]
    limit = int(lengths.max(initial=1))
    spans = 1 << (limit - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = ((np.cumsum(spans) - spans) >> (limit - lengths[order].astype(np.int64))).astype(np.uint64)
    return codes


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value of as many bits as the longest code has, the id it starts with and that id's code length."""
    order = np.flatnonzero(lengths)
    order = order[np.argsort(lengths[order], kind="stable")]
    limit = int(lengths.max(initial=1))
    spans = 1 << (limit - lengths[order].astype(np.int64))
    ids, sizes = np.zeros(1 << limit, np.uint32), np.ones(1 << limit, np.int64)
    ids[:spans.sum()], sizes[:spans.sum()] = np.repeat(order, spans), np.repeat(lengths[order], spans)
    return ids, sizes


def pack_ids(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bit string of ``ids`` and its checkpoints."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    code, word, over = codes[ids], starts >> 6, (starts & 63) + size - 64
    placed = np.where(over <= 0, code << np.maximum(-over, 0).astype(np.uint64), code >> np.maximum(over, 0).astype(np.uint64))
    first = np.flatnonzero(np.diff(word, prepend=-1))  # codes are shorter than a word, so each word begins one
    out = np.zeros((int(ends[-1]) + 63) // 64 + 1, np.uint64)
    out[:len(first)] = np.bitwise_or.reduceat(placed, first)
    split = np.flatnonzero(over > 0)
    out[word[split] + 1] |= code[split] << (64 - over[split]).astype(np.uint64)
    return out.astype(">u8").tobytes()[:(int(ends[-1]) + 7) // 8], starts[::BLOCK]


def unpack_ids(data: bytes, checkpoints: np.ndarray, count: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Decode ``count`` ids."""
    if not count:
        return np.zeros(0, np.uint32)
    ids, sizes = table
    limit = len(ids).bit_length() - 1
    kind, width = (np.uint32, 4) if limit <= 25 else (np.uint64, 8)  # a code starts at any of the first byte's bits
    raw = np.frombuffer(data + bytes(width + 1 + BLOCK * limit // 8), np.uint8).astype(kind)
    ahead = np.zeros(len(raw) - width + 1, kind)
    for i in range(width):
        ahead |= raw[i:len(raw) - width + 1 + i] << kind(8 * (width - 1 - i))
    at = checkpoints.astype(np.int64)
    out = np.empty((min(BLOCK, count), len(at)), np.uint32)
    for row in out:
        bits = ahead[at >> 3] >> (8 * width - limit - (at & 7)).astype(kind) & kind((1 << limit) - 1)
        row[:] = ids[bits]
        at += sizes[bits]
    return out.T.reshape(-1)[:count]
