"""Loading the input tables of a dataset directory.

Each table is one Parquet dataset ``<base>/<name>.parquet``, read with its
declared schema (``scanfold.schemas.INPUT_TABLES``). Readers ask for the
columns they need, so the scan reads only those (``ReadSchema``). A dataset
may lack a report source or the verdicts; such a table reads as empty.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from scanfold.schemas import INPUT_TABLES, OPTIONAL_TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    schema = INPUT_TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(table_path(base_dir, name))
    except AnalysisException as e:
        if name not in OPTIONAL_TABLES or e.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], schema)
    return df.select(*columns) if columns else df
