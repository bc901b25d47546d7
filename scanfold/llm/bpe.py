"""Exact byte-pair encoding and decoding of whole texts.

Encoding doesn't replay merges. An Aho-Corasick automaton finds, in one pass
over a word, the longest vocabulary token that starts at each position. A
backtracking walk then takes the longest token that is compatible with the
token before it and falls back to shorter ones. Two tokens are compatible if
no merge of higher priority would have joined parts of them across their
boundary, so a chain of compatible tokens is exactly what merging would give.

Decoding gathers token bytes from one string through an offset table.

The tokenizer file supplies vocabulary, merges, special tokens, normalizer and
word pattern. It is read on the driver and sent to the tasks; its size depends
on the vocabulary alone.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

WORD_END = "</w>"
SLICE_BYTES = 4 << 20

# Characters that normalization only lower-cases, one to one and within this set.
_USUAL = "\t\n\r -~\u00a0-\u012f\u0131-\u017f\u2010-\u2027\u2030-\u205e"
_unusual = re.compile(f"[^{_USUAL}]").search

# The rules that the fast path for usual characters follows.
_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
_PRE_TOKENIZER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}


def _has_known_rules(spec: dict) -> bool:
    """Whether a tokenizer file splits texts by the rules above, with special tokens that start with ``<|`` and match literally."""
    return (spec.get("normalizer") == _NORMALIZER and spec.get("pre_tokenizer") == _PRE_TOKENIZER
            and all(t["content"].startswith("<|") and not any(t[k] for k in ("single_word", "lstrip", "rstrip", "normalized")) for t in spec["added_tokens"]))


def _byte_alphabet() -> dict[int, str]:
    """The printable stand-in that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class Known(dict):
    """A bounded cache: values are computed on first use, and frequent ones return soon after it is emptied."""

    def __init__(self, make, size: int):
        self.make, self.size = make, size

    def __missing__(self, key):
        if len(self) >= self.size:
            self.clear()
        value = self[key] = self.make(key)
        return value


class TextEncoder:
    """Splits whole texts into words as a tokenizer file says and looks up each word's ids.

    A subclass supplies ``encode_piece``, which turns one word, written in the
    byte alphabet, into little-endian unsigned 32-bit ids. Texts of tokenizer
    files with other rules than the usual ones are left to the library.
    """

    cached_words = 250_000

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(definition)
        self.known_rules = _has_known_rules(spec)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {t: pack("<I", i) for t, i in special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        usual = [chr(c) for c in range(0x180) if not _unusual(chr(c))]
        letters = "".join(c for c in usual if unicodedata.category(c)[0] == "L")
        digits = "".join(c for c in usual if unicodedata.category(c)[0] == "N")
        self.find_words = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{digits}]|[^\\s{letters}{digits}]+").findall
        self.spell = _byte_alphabet().__getitem__
        self.pieces = Known(self.encode_piece, self.cached_words)
        self.runs = Known(self._encode_run, self.cached_words)

    def encode_piece(self, piece: str) -> bytes:
        raise NotImplementedError

    def forget(self) -> None:
        """Free the known words. Spark keeps Python workers for later stages, which need the memory."""
        self.pieces.clear()
        self.runs.clear()
        pa.default_memory_pool().release_unused()

    def _encode_run(self, run: str) -> bytes:
        """Ids of lower-cased usual characters without blanks; no word crosses a blank."""
        words = self.find_words(run)
        if not run.isascii():  # visible ASCII characters stand for themselves
            words = ["".join(map(self.spell, word.encode())) for word in words]
        if len(words) == 1:  # the run itself is kept, so its word isn't kept once more
            return self.pieces.get(words[0]) or self.encode_piece(words[0])
        return b"".join(map(self.pieces.__getitem__, words))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; null reads as empty."""
        if not text:
            return b""
        if not self.known_rules:
            ids = self.library.encode(text, add_special_tokens=False).ids
            return pack(f"<{len(ids)}I", *ids)
        if self.special_pattern and "<|" in text:
            parts = self.special_pattern.split(text)
            if len(parts) > 1:
                return b"".join([self.special.get(part) or self.encode(part) for part in parts])
        if _unusual(text):
            words = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return b"".join([self.pieces[piece] for piece, _ in words])
        return b"".join(map(self.runs.__getitem__, text.lower().split()))


class PairTable:
    """Tells whether two neighbouring tokens can both survive merging."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self.rank = {(a, b): i for i, (a, b, _) in enumerate(merges)}
        self.parts = {made: (a, b, i) for i, (a, b, made) in enumerate(merges)}
        self.compatible = Known(lambda pair: not self.joined(*pair), TextEncoder.cached_words)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts at one edge of a token, each with the rank of the merge that consumes it."""
        edge, consumed = [(token, float("inf"))], self.parts.get(token)
        while consumed:
            edge.append((consumed[side], consumed[2]))
            consumed = self.parts.get(consumed[side])
        return edge

    def joined(self, left: int, right: int, below: float = float("inf")) -> bool:
        """Whether a merge of rank under ``below`` crosses the boundary first."""
        rights = self._edge(right, 0)
        for a, until_a in self._edge(left, 1):
            for b, until_b in rights:
                rank = self.rank.get((a, b))
                # Of equal merges the leftmost happens first, hence < on the left and <= on the right.
                if rank is not None and rank < until_a and rank <= until_b and rank < below:
                    return True
        return False


class BpeCodec(TextEncoder):
    """Backtracking encoder and table decoder for one tokenizer file with word-end symbols."""

    def __init__(self, definition: str):
        super().__init__(definition)
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        inner = {self._marked(token): i for token, i in vocab.items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.pairs = PairTable([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        # A token is sound if merging its own text gives it back; only such tokens can occur.
        sound = {i: True for i in inner.values() if i not in self.pairs.parts}
        for made, (a, b, rank) in self.pairs.parts.items():
            sound[made] = sound[a] and sound[b] and not self.pairs.joined(a, b, rank)
        usable = {token: i for token, i in inner.items() if sound[i]}
        self.automaton, self.length, self.shorter = ahocorasick.Automaton(), {}, {}
        for token, i in usable.items():
            self.automaton.add_word(token, i)
            self.length[i] = len(token)
            self.shorter[i] = next((usable[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in usable), None)
        self.automaton.make_automaton()

        names = {i: t.encode() + b" " for t, i in vocab.items()} | {t["id"]: t["content"].encode() + b" " for t in spec["added_tokens"]}
        listed = [names.get(i, b"") for i in range(max(names) + 1)]
        self.token_bytes = np.frombuffer(b"".join(listed), np.uint8)
        self.token_offsets = np.concatenate([[0], np.cumsum([len(x) for x in listed])]).astype(np.int64)

    @staticmethod
    def _marked(token: str) -> str:
        return token[:-len(WORD_END)] + "\n" if token.endswith(WORD_END) else token

    def encode_piece(self, piece: str) -> bytes:
        word = piece + "\n"
        length, shorter, compatible = self.length, self.shorter, self.pairs.compatible
        longest = {end + 1 - length[token]: token for end, token in self.automaton.iter(word)}  # ends rise, so the longest stays
        taken: list[int] = []
        dead: set[int] = set()
        at, last, token, whole = 0, None, longest.get(0), len(word)
        while at < whole:
            if token is None:
                dead.add(at)
                if last is None:
                    raise ValueError(f"the vocabulary cannot spell {piece!r}")
                taken.pop()
                at -= length[last]
                token, last = shorter[last], taken[-1] if taken else None
                continue
            end = at + length[token]
            if end not in dead and (last is None or compatible[last, token]):
                taken.append(token)
                at, last, token = end, token, longest.get(end)
            else:
                token = shorter[token]
        return pack(f"<{len(taken)}I", *taken)

    def forget(self) -> None:
        super().forget()
        self.pairs.compatible.clear()

    def decode(self, ids: bytes) -> bytes:
        """The text of ``ids``, special tokens included, in UTF-8: tokens joined by blanks, unless the file names a decoder."""
        numbers = np.frombuffer(ids, "<u4")
        if not len(numbers):
            return b""
        if self.library.decoder:
            return self.library.decode(numbers.tolist(), skip_special_tokens=False).encode()
        first = self.token_offsets[numbers]
        sizes = self.token_offsets[numbers + 1] - first
        ends = np.cumsum(sizes)
        return self.token_bytes[np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)][:-1].tobytes()


@lru_cache(maxsize=2)
def codec(definition: str) -> BpeCodec:
    """One codec for each tokenizer and Python process."""
    return BpeCodec(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file; by default the word-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with a few MB of text, so results stay small."""
    rows = max(1, batch.num_rows * SLICE_BYTES // max(1, batch[column].nbytes))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def encode_documents(docs: DataFrame, definition: str, *, text: str = "text", decode: bool = False,
                     ids_column: str = "token_ids", decoded_column: str = "decoded") -> DataFrame:
    """Add every text's token ids, and with ``decode`` also the text they decode to.

    ``token_ids`` is binary: little-endian unsigned 32-bit integers. Null and
    empty texts have no ids and decode to an empty text. All other columns
    pass through; columns that already bear a result's name are replaced.
    """
    kept = docs.drop(ids_column, *([decoded_column] if decode else []))
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = kept.withColumn(ids_column, F.lit(b"")).withColumn(decoded_column, F.lit("")).schema
    schema = schema if decode else kept.withColumn(ids_column, F.lit(b"")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for batch in batches:
            for part in text_slices(batch, text):
                ids = [bpe.encode(t) for t in part[text].to_pylist()]
                columns = [*part.columns, pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array([bpe.decode(x) for x in ids], pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        bpe.forget()

    return kept.mapInArrow(run, schema)


def encoded_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return each one's token count and digests of ids and decoded text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = encode_documents(docs, tokenizer_definition(), decode=True)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
