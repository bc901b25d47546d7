"""Landing a folder of raw report files as one table.

Scanners leave one file per report, ``run_id=<run>/<report id>.json`` (web) or
``.xml`` (host). The run is written as in a URL, so that it may hold any
character.
"""

import re
from collections.abc import Iterator
from urllib.parse import unquote_plus

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from scanfold.llm.files import located

_NAME = re.compile(r"/run_id=([^/]*)/(\d+)\.(json|xml)$")
_SOURCES = {"json": "web", "xml": "host"}
_SCHEMA = "source string, report_id long, run_id string, file_path string, content binary"
# What one task reads at most, but for a single larger file, and what it holds at once.
TASK_FILES, TASK_BYTES, BATCH_BYTES = 2048, 64 << 20, 8 << 20


def _named(path: str) -> tuple[str, int, str, str] | None:
    """Source, report id, run and path of a report file; None for files with other names."""
    name = _NAME.search(path)
    return (_SOURCES[name[3]], int(name[2]), unquote_plus(name[1]), path) if name else None


def _qualified(spark: SparkSession, folder: str) -> str:
    """The folder's full path with its store, as Spark names it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _report_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` below ``root`` and ``size`` of every report file. Only the names of run folders pass the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = located(root)
        for batch in batches:
            for run_folder in batch["folder"].to_pylist():
                found = [(f"/{run_folder}/{x.base_name}", x.size) for x in store.get_file_info(fs.FileSelector(f"{top}/{run_folder}")) if x.is_file]
                found = [x for x in found if _named(x[0])]
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.string(), pa.int64()))], names=["path", "size"])

    store, top = located(root)
    runs = [(x.base_name,) for x in store.get_file_info(fs.FileSelector(top)) if x.base_name.startswith("run_id=") and x.type == fs.FileType.Directory]
    return spark.createDataFrame(runs, "folder string").mapInArrow(run, "path string, size long")


def _contents(spark: SparkSession, root: str) -> DataFrame:
    """Every report file with its bytes, read in tasks of similar size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = located(root)
        rows, held = [], 0
        batch_of = lambda: pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)
        for batch in batches:
            for path in batch["path"].to_pylist():
                with store.open_input_stream(f"{top}{path}", compression=None) as file:
                    rows.append((*_named(root + path), file.read()))
                held += len(rows[-1][-1])
                if held >= BATCH_BYTES:
                    yield batch_of()
                    rows, held = [], 0
        if rows:
            yield batch_of()

    names, kinds = ["source", "report_id", "run_id", "file_path", "content"], [pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    files = _report_files(spark, root)
    count, size = files.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    return files.select("path").repartition(1 + max(count // TASK_FILES, size // TASK_BYTES)).mapInArrow(run, _SCHEMA)


def _contents_by_spark(spark: SparkSession, root: str) -> DataFrame:
    """The same by ``binaryFiles``, which takes far longer for each file but reads any store that Spark knows."""
    def row(file: tuple[str, bytes]) -> list[tuple]:
        named = _named(file[0])
        return [(*named, bytearray(file[1]))] if named else []

    return spark.createDataFrame(spark.sparkContext.binaryFiles(f"{root}/run_id=*/*.{{json,xml}}").flatMap(row), _SCHEMA)


def read_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per report file, with its whole text in ``body``.

    Each file is one document whatever line breaks it holds, and its bytes stay
    as they are. Empty and malformed files are landed too, which is why this
    opens the files itself: DataFrame readers skip empty files. Files with
    other names are ignored.
    """
    root = _qualified(spark, folder).rstrip("/")
    try:
        located(root)
        contents = _contents
    except (pa.ArrowInvalid, OSError):  # a store that PyArrow doesn't know or can't reach
        contents = _contents_by_spark
    return contents(spark, root).select("source", "report_id", "run_id", "file_path", F.current_timestamp().alias("received_at"),
                         F.octet_length("content").cast("long").alias("size_bytes"), F.sha2("content", 256).alias("content_sha256"),
                         F.col("content").cast("string").alias("body"))


def land_report_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Append the folder's reports to the landed table at ``table``, a folder per source, and return the table."""
    read_report_folder(spark, folder).write.mode("append").partitionBy("source").parquet(table)
    return spark.read.parquet(table)
