"""Tail a topic: the last messages of each partition, then every newer one as it arrives.

The end of each partition is read once. Messages just before it are the tail, messages from it
on are newer, so none is shown twice or left out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.config import LIVE_TOPIC, TAIL_N
from murmur.operators.messages import any_of, envelope_json, from_offset, next_offsets
from murmur.sources.tables import TableSet
from murmur.streaming.sinks import run, trigger_options


def newer(ends: dict[str, dict[int, int]]) -> Column:
    """Messages from the ends on, and all of partitions that have no end."""
    known = any_of([(F.col("topic") == topic) & F.col("partition").isin(list(parts)) for topic, parts in ends.items()])
    return from_offset(ends) | ~known


def start_follow(log: DataFrame, ends: dict[str, dict[int, int]], show: Callable[[str], None] = print,
                 available_now: bool = False, processing_time: str | None = "1 second"):
    """Show each message of the stream ``log`` past ``ends`` as a JSON record, in order within a partition."""
    def show_batch(batch: DataFrame, epoch_id: int) -> None:
        for row in batch.orderBy("topic", "partition", "offset").select("record").toLocalIterator():
            show(row["record"])

    return (envelope_json(log.where(newer(ends))).writeStream.foreachBatch(show_batch)
            .trigger(**trigger_options(available_now, processing_time)).start())


def topic_tail(spark: SparkSession, tables: str, n: int = TAIL_N, show: Callable[[str], None] = print) -> DataFrame:
    """The last ``n`` offsets of each partition of the live topic as JSON records.

    Messages that arrive after the ends were read are shown too. ``start_follow`` goes on for as long as it runs.
    """
    t = TableSet(spark, tables)
    live = F.col("topic") == LIVE_TOPIC
    ends = next_offsets(t.feed().where(live))
    run(start_follow(t.feed_stream().where(live), ends, show, available_now=True, processing_time=None))
    tail = t.feed().where(live & from_offset(ends, n) & ~from_offset(ends))
    return envelope_json(tail).select("partition", "offset", "record")
