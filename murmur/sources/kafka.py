"""Options for reading and writing topics on a Kafka cluster.

The Kafka connector is not bundled with Spark; where it is on the class path, these
options turn the file-backed jobs into topic-backed ones. The source yields the same
envelope columns (topic, partition, offset, timestamp, key, value) the jobs expect.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def source_options(bootstrap_servers: str, topics: str | list[str],
                   starting_offsets: str | dict = "earliest",
                   max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``.

    ``starting_offsets`` may be "earliest", "latest" or a mapping
    ``{topic: {partition: offset}}`` (for example the tail of each partition).
    """
    if not bootstrap_servers:
        raise ValueError("bootstrap_servers is required")
    names = topics if isinstance(topics, str) else ",".join(topics)
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": names,
        "startingOffsets": starting_offsets if isinstance(starting_offsets, str)
        else json.dumps({t: {str(p): int(o) for p, o in parts.items()}
                         for t, parts in starting_offsets.items()}),
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options for ``write.format("kafka")``: unkeyed messages go to ``topic``."""
    if not bootstrap_servers:
        raise ValueError("bootstrap_servers is required")
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topics: str | list[str],
                      starting_offsets: str | dict = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    opts = source_options(bootstrap_servers, topics, starting_offsets, max_offsets_per_trigger)
    return (spark.readStream.format("kafka").options(**opts).load()
            .select("topic", "partition", "offset", "timestamp", "key", "value"))


def write_topic(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish the ``value`` column of a batch DataFrame as unkeyed messages."""
    cols = ["value"] + (["partition"] if "partition" in df.columns else [])
    df.select(*cols).write.format("kafka").options(**sink_options(bootstrap_servers, topic)).save()
