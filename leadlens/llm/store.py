"""Intermediate tables in the shared work folder.

Writing a table cuts the lineage of a long job, and its files survive the
loss of the executors that wrote them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leadlens.session import work_path

_written: list[str] = []


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back."""
    spark = df.sparkSession
    path = work_path(spark, "llm", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    _written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def release(spark: SparkSession, df: DataFrame | None = None) -> None:
    """Remove tables that :func:`stored` wrote in this process.

    With ``df``, only the table it reads.  Call it once no result that reads
    the tables is needed any more.
    """
    files = None if df is None else df.inputFiles()
    for path in list(_written):
        if files is None or any(f"/{path.rsplit('/', 1)[1]}/" in f for f in files):
            target = spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
            _written.remove(path)
