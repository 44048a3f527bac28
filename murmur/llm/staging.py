"""Intermediate tables on shared storage.

A staged table cuts the lineage: what follows rereads it from the folder named by
``spark.checkpoint.dir`` instead of computing it again, also after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared scratch folder and return it as read from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write ``content`` as one new file in the shared scratch folder and return its path."""
    path = scratch_path(spark, name)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    try:
        for at in range(0, len(content), 1 << 24):
            out.write(bytearray(content[at:at + (1 << 24)]))
    finally:
        out.close()
    return path
