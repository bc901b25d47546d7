"""Token ids of a document collection as compact binary files in document order.

Ids are written in canonical Huffman codes made from their counts over all
documents. A file holds its code lengths and frames of whole documents; a
frame holds document ids, token counts, checkpoints and the codes, so frames,
and blocks within them, decode independently.

Layout, little-endian: ``IDS1``, u32 size of the deflated code lengths, the
lengths; then frames: u32 documents, u32 ids, u32 bytes of codes, i64 document
ids, u32 token counts, i64 checkpoints, codes. A document without an id is
written as the smallest i64.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from struct import calcsize, pack, unpack

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from scanfold.llm.bpe import TextEncoder, text_slices, tokenizer_definition
from scanfold.llm.files import located
from scanfold.llm.huffman import BLOCK, canonical_codes, code_lengths, decoding_table, pack_ids, unpack_ids
from scanfold.llm.storage import new_folder, stored

MAGIC = b"IDS1"
FRAME_IDS = 1 << 21
END_ID = 1
NO_ID = -(1 << 63)
_FRAME = "<III"


class LibraryEncoder(TextEncoder):
    """Spells words with the tokenizer library's own model."""

    cached_words = 600_000

    def encode_piece(self, piece: str) -> bytes:
        ids = [token.id for token in self.library.model.tokenize(piece)]
        return pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def encoder_for(definition: str) -> LibraryEncoder:
    """One encoder, with its known words, for each tokenizer and Python process."""
    return LibraryEncoder(definition)


def tokenized(docs: DataFrame, definition: str, *, key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """Each document's ids, with ``end_id`` after them, as compressed bytes; null text is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, squeeze, end = encoder_for(shared.value), zstandard.ZstdCompressor(level=1), pack("<I", end_id)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = [np.frombuffer(encoder.encode(t) + end, "<u4") for t in part["text"].to_pylist()]
                # Low and high bytes apart compress better.
                ids = [squeeze.compress(x.view(np.uint8).reshape(-1, 4).T.tobytes()) for x in ids]
                yield pa.RecordBatch.from_arrays([part["key"], pa.array(ids, pa.binary())], names=["key", "ids"])

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(run, "key long, ids binary")


def expanded(column: pa.Array) -> Iterator[np.ndarray]:
    expand = zstandard.ZstdDecompressor()
    for data in column:
        yield np.frombuffer(expand.decompress(data.as_buffer()), np.uint8).reshape(4, -1).T.copy().view("<u4").reshape(-1)


def id_counts(coded: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; one number for each id of the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                more = np.bincount(np.concatenate(list(expanded(batch["ids"][at:at + 256]))))
                if len(more) > len(total):
                    total, more = more, total
                total[:len(more)] += more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    rows = coded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"]
    return counts


def frame(keys: list[int | None], ids: list[np.ndarray], lengths: np.ndarray, codes: np.ndarray) -> bytes:
    joined = np.concatenate(ids)
    data, checkpoints = pack_ids(joined, lengths, codes)
    return b"".join([pack(_FRAME, len(keys), len(joined), len(data)), np.array([NO_ID if k is None else k for k in keys], "<i8").tobytes(),
                     np.array([len(x) for x in ids], "<u4").tobytes(), checkpoints.astype("<i8").tobytes(), data])


def write_token_files(docs: DataFrame, folder: str, definition: str, **columns) -> DataFrame:
    """Write all documents in ascending id order and return the list of files.

    The result has a row for each file: ``file``, ``first_key``, ``documents``,
    ``ids`` and ``start``, the number of ids in the files before it. Repeated
    document ids are kept side by side; an empty table writes no file.
    """
    spark = docs.sparkSession
    coded = stored(tokenized(docs, definition, **columns), "token_ids")
    lengths = code_lengths(id_counts(coded))
    shared = spark.sparkContext.broadcast(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = shared.value
        codes, name, file = canonical_codes(lengths), f"{uuid.uuid4().hex}.ids", None
        keys, ids, held, first, documents, total = [], [], 0, None, 0, 0
        for batch in batches:
            for key, x in zip(batch["key"].to_pylist(), expanded(batch["ids"])):
                if file is None:
                    system, path = located(folder)
                    system.create_dir(path, recursive=True)
                    file, first, table = system.open_output_stream(f"{path}/{name}", compression=None), key, zlib.compress(lengths.tobytes())
                    file.write(MAGIC + pack("<I", len(table)) + table)
                keys.append(key)
                ids.append(x)
                held, documents, total = held + len(x), documents + 1, total + len(x)
                if held >= FRAME_IDS:
                    file.write(frame(keys, ids, lengths, codes))
                    keys, ids, held = [], [], 0
        if file:
            if keys:
                file.write(frame(keys, ids, lengths, codes))
            file.close()
            yield pa.RecordBatch.from_pylist([{"file": name, "first_key": first, "documents": documents, "ids": total}],
                                             pa.schema([("file", pa.string()), ("first_key", pa.int64()), ("documents", pa.int64()), ("ids", pa.int64())]))

    written = (coded.repartitionByRange("key").sortWithinPartitions("key")
                    .mapInArrow(run, "file string, first_key long, documents long, ids long"))
    # One row for each file; what a lost attempt wrote isn't listed.
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    return stored(written, "token_file_list").withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def documents_in(file) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A file's frames: document ids, token counts and ids."""
    if file.read(4) != MAGIC:
        raise ValueError("not a file of token ids")
    table = decoding_table(np.frombuffer(zlib.decompress(file.read(unpack("<I", file.read(4))[0])), np.uint8))
    while head := file.read(calcsize(_FRAME)):
        documents, count, size = unpack(_FRAME, head)
        keys = np.frombuffer(file.read(8 * documents), "<i8")
        lengths = np.frombuffer(file.read(4 * documents), "<u4")
        checkpoints = np.frombuffer(file.read(8 * -(-count // BLOCK)), "<i8")
        yield keys, lengths, unpack_ids(file.read(size), checkpoints, count, table)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read listed files back: ``doc_id``, ``start`` (the ids of all documents before it) and ``token_ids``.

    ``token_ids`` is binary: little-endian unsigned 32-bit integers. Each file is a task of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                system, path = located(folder)
                with system.open_input_stream(f"{path}/{name}", compression=None) as file:
                    for keys, lengths, ids in documents_in(file):
                        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
                        column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(keys), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)])
                        yield pa.RecordBatch.from_arrays([pa.array(keys, mask=keys == NO_ID), pa.array(start + ends[:-1]), column.cast(pa.binary())],
                                                         names=["doc_id", "start", "token_ids"])
                        start += int(ends[-1])

    return files.select("file", "start").repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, token_ids binary")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to files and describe each document as read back."""
    target = new_folder(spark, "token_files")
    files = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), target, tokenizer_definition())
    return read_token_files(files, target).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))
