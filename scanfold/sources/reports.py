"""Parsing landed report files.

A landed file is one row holding the whole document in ``body``. It is parsed
inside the scan's task, in parallel over files: web reports by ``from_json`` with a
declared schema, host reports by ``host_xml``. Documents that can't be parsed are
marked, so the caller can quarantine them.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, functions as F, types as T

from scanfold.schemas import WEB_REPORT
from scanfold.sources.host_xml import read_documents

# Default "as of" time used where a report carries no usable scan time.
DEFAULT_AS_OF = datetime(2026, 10, 1, tzinfo=timezone.utc)

FILE_COLS = ("report_id", "run_id", "file_path")

_ONE_REPORT = T.StructType([T.StructField("reports", T.ArrayType(WEB_REPORT))])
_JSON_OPTS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def as_of_col(as_of=None) -> Column:
    return F.lit(as_of or DEFAULT_AS_OF).cast("timestamp")


def parse_web_reports(files: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed report) and ``is_valid`` (a JSON object) columns.

    The parser stops at the end of the first value. So each body is parsed as the
    only element of a list, where text after the object is an error or one more
    element. A body that closes this list adds a key beside it, so the keys are counted too.
    A field of another type than declared reads as null.

    The parse runs inside a generator (``inline`` over a one-element array):
    Catalyst neither inlines a generator's output into later filters and
    projections nor pushes filters below it, so uses of ``doc`` downstream
    never repeat the parse.
    """
    listed = F.concat(F.lit('{"reports":['), F.col("body"), F.lit("]}"))
    whole = F.when(F.size(F.json_object_keys(listed)) == 1, listed)
    parsed = files.select(*files.columns, F.inline(F.array(F.from_json(whole, _ONE_REPORT, _JSON_OPTS))))
    return (parsed.withColumn("doc", F.when(F.size("reports") == 1, F.get("reports", F.lit(0)))).drop("reports")
                  .withColumn("is_valid", F.col("doc").isNotNull()))


def parse_host_reports(files: DataFrame) -> DataFrame:
    """Replace ``body`` by ``is_valid`` (well-formed XML), ``scan_start`` and ``results``."""
    return read_documents(files)


def web_documents(files: DataFrame) -> DataFrame:
    """Parsed web reports that are JSON objects: file columns plus ``doc``."""
    return (parse_web_reports(files.select(*FILE_COLS, "body"))
            .filter("is_valid").select(*FILE_COLS, "doc"))


def report_scan_time(as_of=None) -> Column:
    """When a parsed host report says that its scan began, else ``as_of``."""
    return F.coalesce("scan_start", as_of_col(as_of))


def host_documents(files: DataFrame, as_of=None) -> DataFrame:
    """Well-formed host reports: file columns, ``results`` array and ``scan_time``."""
    parsed = parse_host_reports(files.select(*FILE_COLS, "body")).filter("is_valid")
    return parsed.select(*FILE_COLS, "results", report_scan_time(as_of).alias("scan_time"))


REJECT_REASON = "_reason"


def web_documents_with_rejects(files: DataFrame) -> DataFrame:
    """Every web file after one parse: ``doc`` for a JSON object, else a null
    ``doc`` and ``_reason`` = 'invalid_document'."""
    parsed = parse_web_reports(files.select(*FILE_COLS, "body"))
    valid = F.col("is_valid")
    return parsed.select(*FILE_COLS, F.when(valid, F.col("doc")).alias("doc"),
                         F.when(~valid, F.lit("invalid_document")).alias(REJECT_REASON))


def host_documents_with_rejects(files: DataFrame, as_of=None) -> DataFrame:
    """Every host file after one parse: ``results`` and ``scan_time`` for a
    well-formed report, else null results and ``_reason`` = 'invalid_document'."""
    parsed = parse_host_reports(files.select(*FILE_COLS, "body"))
    return parsed.select(*FILE_COLS, "results", report_scan_time(as_of).alias("scan_time"),
                         F.when(~F.col("is_valid"), F.lit("invalid_document")).alias(REJECT_REASON))
