"""Where jobs keep what they write.

Stored tables live under the session's checkpoint directory
(``spark.checkpoint.dir``), the shared folder a cluster names for lineage
cuts, in a folder of the running application. A session without one gets a
fresh local folder only when it runs in local mode; on a cluster the setting
is required.

Results that outlive a session go to a folder that the caller names. A rerun
writes a new version beside the old ones and then names it in the folder's
``versions`` table. So readers see the old or the new result, never a mixture.
Then the versions that this process wrote before are removed. Those of earlier
processes stay: the library removes nothing but its own files.
"""

import tempfile
import time
from collections.abc import Callable

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        conf = tempfile.mkdtemp(prefix="scanfold-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for stored tables under the checkpoint directory.

    Folders are scoped to the running application, so a job that overwrites
    its stored table replaces only what this application wrote.
    """
    app = spark.sparkContext.applicationId
    return "/".join([checkpoint_dir(spark).rstrip("/"), "tables", app, *parts])


def new_version(folder: str) -> str:
    """A path for the next version of a result kept in ``folder``."""
    return f"{folder.rstrip('/')}/{time.time_ns()}"


def results_dir(spark: SparkSession, name: str) -> str:
    """Where a job keeps its result if the caller names no folder: the same place in every session."""
    return "/".join([(spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/"), "results", name])


_written: dict[str, str] = {}


def replace_result(spark: SparkSession, folder: str, write: Callable[[str], object]) -> str:
    """Write a new version by ``write(path)``, make it the current one and remove this process's last one.

    Returns the new version's path. Rows that were read from the removed version lazily can't be read again.
    """
    version = new_version(folder)
    write(version)
    publish(spark, version)
    old, _written[folder] = _written.get(folder), version
    if old:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return version


def publish(spark: SparkSession, version: str) -> None:
    """Make a completely written version the current one of its folder."""
    folder, name = version.rsplit("/", 1)
    spark.createDataFrame([(int(name),)], "version long").coalesce(1).write.mode("append").parquet(f"{folder}/versions")


def current_version(spark: SparkSession, folder: str) -> str:
    """The path of the version published last."""
    folder = folder.rstrip("/")
    return f"{folder}/{spark.read.parquet(f'{folder}/versions').agg({'version': 'max'}).first()[0]}"
