"""Readers for a folder of Parquet tables, as batch DataFrames or as file streams.

Each table is stored as ``<root>/<name>.parquet`` (a file or a folder of part files).
The message log table has the envelope a Kafka source produces: topic, partition,
offset, timestamp, key, value; jobs written against it run unchanged on a Kafka stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.session import accept_repeated_names

FEED = "feed_messages"
ARCHIVE = "tweet_archive"
WORD_VECTORS = "word_vectors"
LEXICON = "lexicon"
SHIFTERS = "valence_shifters"


class TableSet:
    """The tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        accept_repeated_names(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def feed(self) -> DataFrame:
        return self.read(FEED)

    def archive(self) -> DataFrame:
        return self.read(ARCHIVE)

    def word_vectors(self) -> DataFrame:
        return self.read(WORD_VECTORS)

    def lexicon(self) -> DataFrame:
        return self.read(LEXICON)

    def shifters(self) -> DataFrame:
        return self.read(SHIFTERS)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a file stream: every file present or added later is read once.

        The schema is declared from the batch table, so no inference runs per file.
        """
        reader = self.spark.readStream.schema(self.read(name).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if self._is_folder(self.path(name)):
            return reader.parquet(self.path(name))
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(self.root)

    def _is_folder(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.getFileStatus(hpath).isDirectory()

    def feed_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        return self.stream(FEED, max_files_per_trigger)
