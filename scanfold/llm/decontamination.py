"""Benchmark items that occur in documents, also when slightly edited.

Texts are compared by their five-word shingles with repeats. A window of a document
that is similar to an item holds one of the item's rarest shingles at least, so
only windows around those are looked at, each with the items that own the
shingle. Such a window gets a SimHash fingerprint of two blocks. If both
fingerprints differ in no more than ``RADIUS`` bits, one block at least differs in half of that
or less, which few unrelated pairs do. What passes is verified by exact similarity.

Scripts that put no blanks between words count each character as a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from scanfold.llm.shingles import LETTERS_AND_DIGITS, SHINGLE_WORDS, chunks, mix, shingle_hashes, text_bytes, word_hashes

SIMILARITY = 0.75
# Similar windows differ in 22 of 128 bits on average, with a deviation of about 4; unrelated ones in 64.
RADIUS = 43
PACK_BYTES = 48 << 20
_FILTER_BITS = 22
_LEAKS = "key long, item_id long, similarity double, first_word long, words int"
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
# First bytes of the characters above.
_MAYBE_UNSPACED = np.isin(np.arange(256), [0xE0, 0xE1, *range(0xE3, 0xF5)])


def shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: the first one's place, all shingle hashes, their bounds and the words of each text."""
    raw, offsets = text_bytes(texts)
    if _MAYBE_UNSPACED[raw].any():
        raw, offsets = text_bytes(pc.replace_substring_regex(texts, _UNSPACED, r" \1 "))
    for a, b in chunks(offsets):
        words, _, bounds = word_hashes(raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], LETTERS_AND_DIGITS)
        yield a, *shingle_hashes(words, bounds), np.diff(bounds)


def window_prints(hashes: np.ndarray, size: int) -> np.ndarray:
    """The fingerprint of each window of ``size`` shingles, as two blocks of 64 bits."""
    both = np.column_stack([hashes, mix(hashes)])
    signs = np.unpackbits(both.view(np.uint8).reshape(len(hashes), -1), axis=1).astype(np.int32) * 2 - 1
    sums = np.concatenate([np.zeros((1, signs.shape[1]), np.int32), np.cumsum(signs, axis=0, dtype=np.int32)])
    return np.packbits(sums[size:] - sums[:-size] > 0, axis=1).view(np.uint64)


def may_be_close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether fingerprints are within the radius: first by one close block, then by both."""
    apart = np.bitwise_count(a ^ b)
    return (apart.min(axis=1) <= RADIUS // 2) & (apart.sum(axis=1) <= RADIUS)


def common_shingles(hashes: np.ndarray, item: np.ndarray, size: int) -> np.ndarray:
    """How many shingles each window of ``size`` has in common with an item, repeats included."""
    values, counts = np.unique(item, return_counts=True)
    at = np.minimum(np.searchsorted(values, hashes), len(values) - 1)
    places = np.flatnonzero(values[at] == hashes)
    places = places[np.argsort(at[places], kind="stable")]
    value = at[places]
    # If the item has a shingle c times, one in a window counts unless c others in the window come before it.
    earlier = np.arange(len(places)) - counts[value]
    known = (earlier >= 0) & (value[np.maximum(earlier, 0)] == value)
    first = np.maximum(np.where(known, places[np.maximum(earlier, 0)] + 1, 0), places - size + 1)
    change = np.bincount(first, minlength=len(hashes) + 1) - np.bincount(places + 1, minlength=len(hashes) + 1)
    return np.cumsum(change)[:len(hashes) - size + 1]


class BenchmarkIndex:
    """The items' shingles and fingerprints, and for each rare shingle the items that own it."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        self.ids, self.lengths, self.bags = [], [], []
        for first, hashes, bounds, words in shingles(pa.array(texts, pa.string())):
            for i in np.flatnonzero(words >= SHINGLE_WORDS):
                self.ids.append(ids[first + int(i)])
                self.lengths.append(int(words[i]))
                self.bags.append(hashes[bounds[i]:bounds[i + 1]])
        if not self.ids:
            return
        self.prints = np.concatenate([window_prints(bag, len(bag)) for bag in self.bags])
        sizes = np.array([len(bag) for bag in self.bags])
        _, place, counts = np.unique(joined := np.concatenate(self.bags), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((counts[place], owner))
        # A similar text lacks a quarter of an item's shingles at most, so it has one of any quarter and one more.
        needed = sizes - np.ceil(SIMILARITY * sizes).astype(np.int64) + 1
        rare = order[np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < np.repeat(needed, sizes)]
        entries = np.unique(np.array([joined[rare], owner[rare].astype(np.uint64)]), axis=1)
        self.rare, self.owners = entries[0], entries[1].astype(np.int64)
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.rare >> np.uint64(64 - _FILTER_BITS)] = True

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Places of rare benchmark shingles."""
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.rare, hashes[maybe]), len(self.rare) - 1)
        return maybe[self.rare[at] == hashes[maybe]]

    def candidates(self, hashes: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items with the first and last place of their rare shingles, once for each stretch of text."""
        first, last = (np.searchsorted(self.rare, hashes[known], side) for side in ("left", "right"))
        open_stretches: dict[int, tuple[int, int]] = {}
        for place, a, b in zip(known.tolist(), first.tolist(), last.tolist()):
            for item in self.owners[a:b].tolist():
                start, end = open_stretches.get(item, (place, place))
                if place - end > len(self.bags[item]):
                    yield item, start, end
                    start = place
                open_stretches[item] = start, place
        for item, (start, end) in open_stretches.items():
            yield item, start, end

    def leaks(self, hashes: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """Of a text's shingles, each leaked item with its most similar window: (item, similarity, first word, words)."""
        for item, start, end in self.candidates(hashes, known):
            bag = self.bags[item]
            size = min(len(bag), len(hashes))
            low = max(0, start - size + 1)
            near = hashes[low:end + size]
            close = may_be_close(window_prints(near, size), self.prints[item])
            if close.any():
                common = np.where(close, common_shingles(near, bag, size), 0)
                best = int(common.argmax())
                similarity = common[best] / (len(bag) + size - common[best])
                if similarity >= SIMILARITY:
                    yield self.ids[item], float(similarity), low + best, self.lengths[item]


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key, item_id, similarity, first_word, words`` for each item that a document holds.

    Case and punctuation don't count. Items under five words, too short to tell
    a leak, take no part; nor do null and empty texts. An item found in several
    places of a document gives a row for each stretch of text. Items go to the
    tasks in packs of about ``PACK_BYTES`` of text, each of which reads the documents once.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("text")).filter("text is not null").distinct()
    packs = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PACK_BYTES)
    found = spark.createDataFrame([], _LEAKS)
    for pack in range(packs):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(packs)) == pack).toPandas()
        index = BenchmarkIndex(part["item_id"].tolist(), part["text"].tolist())
        if index.ids:
            found = found.union(_search(docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), spark.sparkContext.broadcast(index)))
    return found.withColumnRenamed("key", key)


def _search(docs: DataFrame, shared) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            rows = []
            for first, hashes, bounds, _ in shingles(batch["text"]):
                known = index.known(hashes)
                owner = np.searchsorted(bounds, known, "right") - 1
                for i in np.unique(owner):
                    own = hashes[bounds[i]:bounds[i + 1]]
                    rows += [(batch["key"][first + int(i)].as_py(), *leak) for leak in index.leaks(own, known[owner == i] - bounds[i])]
            columns = list(zip(*rows)) or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["key", "item_id", "similarity", "first_word", "words"])

    return docs.mapInArrow(run, _LEAKS)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
