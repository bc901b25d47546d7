"""CSV exchange files between stages.

Written with a header, UTF-8, and RFC 4180 quoting (a quote inside a field is
doubled), so fields holding commas, quotes, CR or LF survive a round trip.
Leading and trailing spaces are kept. Null is an empty field. Reading binds
fields by header name, keeps every value as text (no type guessing, so
'10038' stays text and 'N/A' stays 'N/A'), then casts columns by name.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

_WRITE = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
          "nullValue": "", "emptyValue": '""', "lineSep": "\n"}
_READ = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
         "nullValue": "", "emptyValue": "", "inferSchema": "false", "mode": "PERMISSIVE"}


def _flat(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields
                         if not isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))])


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with a header line and the frame's column order.

    Timestamps are written as ISO-8601 text with microseconds and zone.
    """
    cols = []
    for f in _flat(df.schema).fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        cols.append(c.cast("string").alias(f.name) if not isinstance(f.dataType, T.StringType) else c)
    df.select(*cols).write.mode("overwrite").options(**_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = None) -> DataFrame:
    """Read a header CSV folder as text, then cast by name to ``schema``'s types.

    Columns are bound by the header, so files with the same columns in a
    different order read the same. Columns absent from ``schema`` stay text.
    """
    raw = spark.read.options(**_READ).csv(path)
    if schema is None:
        return raw
    types = {f.name: f.dataType for f in schema.fields}
    out = []
    for name in raw.columns:
        t = types.get(name)
        c = F.col(f"`{name}`")
        if t is None or isinstance(t, T.StringType):
            out.append(c.alias(name))
        elif isinstance(t, T.BooleanType):
            out.append(F.lower(c).try_cast("boolean").alias(name))
        else:
            out.append(c.try_cast(t).alias(name))
    return raw.select(*out)
