"""Reading host reports (XML): results at any depth, with text as written.

Wrapper elements differ between exports, and a declared XML schema reads fixed
paths only. So each document is parsed as a whole in the scan's task, which gets
it piece by piece in Arrow batches, and leaves it as typed results.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from scanfold.schemas import HOST_DOCUMENT

DOCUMENTS_PER_BATCH = 16
BYTES_PER_BATCH = 1_000_000
PIECE_CHARS = 1024
_TIME = re.compile(r"[\dW-]+([T ][\d:.,]+(Z|[+-][\d:]+)?)?")


def listed_results(root: ElementTree.Element) -> Iterator[ElementTree.Element]:
    """``result`` children of ``results`` elements in document order, but for those inside other results."""
    path = [(root.tag, iter(root))]
    while path:
        parent, children = path[-1]
        child = next(children, None)
        if child is None:
            path.pop()
        elif child.tag == "result" and parent == "results":
            yield child
        else:
            path.append((child.tag, iter(child)))


def _text(parent: ElementTree.Element, name: str) -> str | None:
    """Text of a direct child before its own children: null if it is absent, empty if it has none."""
    child = parent.find(name)
    return None if child is None else child.text or ""


def _result(result: ElementTree.Element) -> dict:
    host, nvt = result.find("host"), result.find("nvt")
    return {name: _text(result, name) for name in ("port", "severity", "description", "solution")} | {
        "host": None if host is None else {"text": host.text},
        "nvt": None if nvt is None else {
            "name": _text(nvt, "name"), "solution": _text(nvt, "solution"),
            "refs": [{"type": ref.get("type"), "id": ref.get("id")} for ref in nvt.iterfind("refs/ref")]}}


def iso_time(text: str | None) -> datetime | None:
    """An ISO-8601 date or date and time as UTC, which is also the zone of a text without one; null if it is neither."""
    text = (text or "").strip()
    try:
        time = datetime.fromisoformat(text) if _TIME.fullmatch(text) else None
        return time and (time.astimezone(timezone.utc) if time.tzinfo else time.replace(tzinfo=timezone.utc))
    except (ValueError, OverflowError):
        return None


def read_document(pieces: Iterable[str | None]) -> dict:
    """``is_valid``, ``scan_start`` and ``results`` of one document; only well-formed XML is valid."""
    parser = ElementTree.XMLParser()
    try:
        for piece in pieces:
            parser.feed(piece or "")
        root = parser.close()
    except ElementTree.ParseError:
        return {"is_valid": False, "scan_start": None, "results": None}
    start = next(root.iter("scan_start"), None)
    return {"is_valid": True, "scan_start": None if start is None else iso_time(start.text),
            "results": [_result(r) for r in listed_results(root)]}


def _pieces(batches: Iterator[pa.RecordBatch], kept: list[str]) -> Iterator[tuple[int, pa.RecordBatch | None, str | None]]:
    """Each piece with the number of its document, and the first one with the document's ``kept`` columns.

    Pieces share no memory with their batch, which is let go before the next one arrives.
    """
    document = 0
    for batch in batches:
        others, texts = batch.select(kept), batch["body"]
        places = batch["piece"].to_pylist() if "piece" in batch.schema.names else [None] * batch.num_rows
        for row, place in enumerate(places):
            document += not place
            yield document, None if place else others.take(pa.array([row])), texts[row].as_py()
        del batch, others, texts
        pa.default_memory_pool().release_unused()


def parsed_batches(batches: Iterator[pa.RecordBatch], kept: list[str]) -> Iterator[pa.RecordBatch]:
    """``kept`` columns and what ``read_document`` finds in ``body``, a few documents at a time, long ones alone.

    Pieces of a document follow each other, if need be into the next batch, and ``piece`` counts
    them from 0. Where it is null or no column, ``body`` is a whole document.
    """
    fields = to_arrow_schema(HOST_DOCUMENT)

    def documents() -> Iterator[pa.RecordBatch]:
        for _, pieces in groupby(_pieces(batches, kept), itemgetter(0)):
            _, others, first = next(pieces)
            found = read_document(chain([first], map(itemgetter(2), pieces)))
            yield pa.RecordBatch.from_arrays([*others.columns, *(pa.array([found.pop(f.name)], f.type) for f in fields)],
                                             names=[*kept, *fields.names])

    part, size = [], 0
    for document in documents():
        if part and (len(part) == DOCUMENTS_PER_BATCH or size + document.nbytes > BYTES_PER_BATCH):
            yield from pa.Table.from_batches(part).combine_chunks().to_batches()
            part, size = [], 0
        part.append(document)
        size += document.nbytes
    if part:
        yield from pa.Table.from_batches(part).combine_chunks().to_batches()


def read_documents(files: DataFrame) -> DataFrame:
    """Replace ``body`` by what ``read_document`` finds in it; other columns stay.

    Spark fills an Arrow batch up to a number of rows. Short pieces of documents keep it small,
    however many documents a task reads and however long they are.
    """
    kept = [c for c in files.columns if c != "body"]
    schema = files.select(*kept).schema
    for field in HOST_DOCUMENT:
        schema = schema.add(field)
    pieces = F.regexp_extract_all("body", F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    return (files.select(*kept, F.posexplode_outer(pieces).alias("piece", "body"))
            .mapInArrow(lambda batches: parsed_batches(batches, kept), schema))
