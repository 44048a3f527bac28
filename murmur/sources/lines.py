"""Line files: one unparsed record per line, as a batch table or a file stream.

A captured tweet file holds one JSON value per line. The line text is kept exactly
(classification and parsing happen downstream), so a cut-off last line or a line
with two objects reaches the same quarantine rules as any other bad payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, value`` for every line of the text files under ``path`` (split across tasks)."""
    return spark.read.text(path).select(F.input_file_name().alias("file"), "value")


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files under ``path`` as a stream of ``value`` lines (each file read once)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(F.input_file_name().alias("file"), "value")
