"""Fill-in-the-middle samples: texts cut in two places and put in an order that asks a model for the middle.

Cuts fall between units: words of letters and single other characters, or plain
characters. A wavelet matrix over the classes of a text's bytes counts each
class before any place in a few operations. Units before a place are the sum
of such counts, so bisection on them finds the bytes where both cuts lie, for
all texts of a chunk at once and without listing their units.

A hash of seed and key decides cuts and form, so reruns give equal samples.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from scanfold.llm.shingles import chunks, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
RESULTS = {"units": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "sample": "string"}

# Classes of bytes: the rest of a character, a later letter of a word, a word's first letter, any other character.
_REST, _LATER, _FIRST, _OTHER = range(4)
#: The classes that begin a unit.
UNITS = {"words": (_FIRST, _OTHER), "characters": (_LATER, _FIRST, _OTHER)}
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


class BitRanks:
    """Counts the ones before any place of a row of bits."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, places: np.ndarray) -> np.ndarray:
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletMatrix:
    """Counts each value before any place of a sequence of numbers under ``2 ** bits``.

    One row of bits for each binary digit; each row is in the order that sorting
    by the digits before it gives.
    """

    def __init__(self, values: np.ndarray, bits: int = 2):
        self.rows = []
        for digit in reversed(range(bits)):
            ones = values >> digit & 1 == 1
            self.rows.append((digit, BitRanks(ones), len(values) - int(ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, places: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each place."""
        first, last = np.zeros(1, np.int64), places
        for digit, ranks, zeros in self.rows:
            first_ones, last_ones = ranks.ones(first), ranks.ones(last)
            first, last = (zeros + first_ones, zeros + last_ones) if value >> digit & 1 else (first - first_ones, last - last_ones)
        return last - first

    def count(self, values: tuple[int, ...], places: np.ndarray) -> np.ndarray:
        return sum(self.rank(value, places) for value in values)

    def locate(self, values: tuple[int, ...], number: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first place from ``low`` on with ``number`` of the ``values`` before it and one at it; ``high`` if there is none."""
        low, high = low.copy(), high.copy()
        while (open := low < high).any():
            middle = (low + high) // 2
            reached = self.count(values, middle + open) > number
            high = np.where(open & reached, middle, high)
            low = np.where(open & ~reached, middle + 1, low)
        return low


def byte_classes(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    letter = _LETTER[raw]
    later = letter.copy()
    later[1:] &= letter[:-1]
    later[offsets[:-1][offsets[:-1] < len(raw)]] = False
    classes = np.where(later, _LATER, np.where(letter, _FIRST, _OTHER)).astype(np.uint8)
    classes[raw & 0xC0 == 0x80] = _REST
    return classes


def draws(seed: int, keys: list) -> np.ndarray:
    """Four numbers of 32 bits for each key; a null key reads as empty."""
    digests = [hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()[:16] for key in keys]
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def samples(keys: list, raw: np.ndarray, offsets: np.ndarray, seed: int, unit: str) -> dict[str, list]:
    """The result columns for a chunk of texts."""
    starts, ends, kinds = offsets[:-1], offsets[1:], UNITS[unit]
    matrix = WaveletMatrix(byte_classes(raw, offsets))
    before = matrix.count(kinds, starts)
    units = matrix.count(kinds, ends) - before
    chosen = draws(seed, keys)
    cuts = np.sort(chosen[:, :2] % (units + 1)[:, None], axis=1)
    first, second = (matrix.locate(kinds, before + cuts[:, i], starts, ends) for i in (0, 1))
    chars = [matrix.count(UNITS["characters"], x) for x in (starts, first, second)]
    data, marks = raw.tobytes(), [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    forms, made = [], []
    for start, one, two, end, (*_, plain, order) in zip(starts, first, second, ends, chosen.tolist()):
        text = data[start:end]
        if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(m in text for m in marks):
            forms.append(PLAIN)
            made.append(text)
            continue
        prefix, middle, suffix = data[start:one], data[one:two], data[two:end]
        if order % 100 < SUFFIX_FIRST_PERCENT:
            forms.append(SUFFIX_FIRST)
            made.append(b"".join([marks[1], suffix, marks[0], prefix, marks[2], middle]))
        else:
            forms.append(PREFIX_FIRST)
            made.append(b"".join([marks[0], prefix, marks[1], suffix, marks[2], middle]))
    plain = np.array([form == PLAIN for form in forms])
    return {"units": pa.array(units), "form": pa.array(forms, pa.string()), "prefix_chars": pa.array(chars[1] - chars[0], mask=plain),
            "middle_chars": pa.array(chars[2] - chars[1], mask=plain), "sample": pa.array(made, pa.binary()).cast(pa.string())}


def fill_in_middle(docs: DataFrame, *, key: str = "doc_id", text: str = "text", seed: int = 1, unit: str = "words") -> DataFrame:
    """Add each text's sample.

    New columns: ``units`` counts the text's units; ``form`` is ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``; ``sample`` is
    the text in that form; ``prefix_chars`` and ``middle_chars`` are characters,
    null for ``plain``. Columns of these names are replaced, all others pass
    through. Null texts read as empty. Empty texts and texts that hold a marker stay
    plain, so every sample can be taken apart again. Rows that repeat a key are cut alike.
    """
    kept = docs.drop(*RESULTS)
    schema = kept.withColumns({name: F.lit(None).cast(kind) for name, kind in RESULTS.items()}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_bytes(batch[text])
            for a, b in chunks(offsets):
                part = batch.slice(a, b - a)
                made = samples(part[key].to_pylist(), raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], seed, unit)
                yield pa.RecordBatch.from_arrays([*part.columns, *made.values()], names=schema.names)

    return kept.mapInArrow(run, schema)


def restored(sample: str | Column = "sample", form: str | Column = "form") -> Column:
    """The text that a sample was made from."""
    sample, form = (F.col(c) if isinstance(c, str) else c for c in (sample, form))
    parts = F.split(sample, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    joined = lambda *order: F.concat(*[F.get(parts, F.lit(i)) for i in order])
    return F.when(form == PREFIX_FIRST, joined(1, 3, 2)).when(form == SUFFIX_FIRST, joined(2, 3, 1)).otherwise(sample)


def sample_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Make a sample of every document and take it apart again; return digests of both texts."""
    docs = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return docs.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("sample").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored().cast("binary"), 256).alias("restored_sha256"))
