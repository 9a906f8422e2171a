"""Table folders whose contents a rerun replaces without deleting anything.

Spark writes each run to a folder of its own beside the table, in ``_<table>-runs``; its
``_SUCCESS`` marker commits the run. Readers here take the newest committed run from that
moment on. Then the table's folder is exchanged for the run's, each renamed as a whole,
so a plain read of the table path never mixes rows of two runs. If a run dies between the
two renames the path is missing until the next run, but :func:`read_latest` and the next
merge still find the newest contents. Earlier contents stay beside the table until an
operator removes them. One run at a time may write a table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_NEW, _OLD = "new-", "old-"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of sub-folders of ``path`` starting with ``prefix`` that hold a ``_SUCCESS`` marker."""
    p, fs = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def _runs_folder(table: str) -> str:
    parent, _, name = table.rpartition("/")
    return f"{parent}/_{name}-runs" if parent or table.startswith("/") else f"_{name}-runs"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    p, fs = _hadoop_fs(spark, source)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not rename {source} to {target}")


def write_version(writer: DataFrameWriter, table_path: str, fmt: str = "parquet") -> str:
    """Write new contents of the table at ``table_path`` and put them in place; return the path."""
    spark = writer._spark
    table = table_path.rstrip("/")
    runs = _runs_folder(table)
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + f"-{uuid.uuid4().hex[:8]}"
    writer.mode("errorifexists").format(fmt).save(f"{runs}/{_NEW}{run}")
    # The newest run stays readable under its own name until it is in place.
    for name in committed_children(spark, runs, _NEW):
        if name != f"{_NEW}{run}":
            _rename(spark, f"{runs}/{name}", f"{runs}/{_OLD}{name.removeprefix(_NEW)}")
    p, fs = _hadoop_fs(spark, table)
    if fs.exists(p):
        _rename(spark, table, f"{runs}/{_OLD}before-{run}")
    _rename(spark, f"{runs}/{_NEW}{run}", table)
    return table


def latest_version(spark: SparkSession, table_path: str) -> str | None:
    """The folder of the newest committed run, or None while no run has completed."""
    table = table_path.rstrip("/")
    runs = _runs_folder(table)
    waiting = committed_children(spark, runs, _NEW)
    if waiting:
        return f"{runs}/{waiting[-1]}"
    p, fs = _hadoop_fs(spark, f"{table}/_SUCCESS")
    return table if fs.exists(p) else None


def read_latest(
    spark: SparkSession,
    table_path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read the table as its last complete run wrote it."""
    folder = latest_version(spark, table_path)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {table_path}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(folder)
