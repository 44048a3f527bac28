"""Cluster sentiment as a stream: streaming k-means over daily batches of relayed tweets.

Each micro-batch of log rows is featurized (tokens, mean word vector, token sentiment) and
staged as its own ``epoch`` folder. Then the models of the days it touched are brought up to
date. A day's update needs only the count and vector sum of each cluster's points under the
model of the day before. These are stored with the model, so a micro-batch adds its own points
and leaves the earlier ones unread. Rows arriving late for a day change that day's model, and
the days after it are then summed anew.

Every micro-batch writes its model versions to its own ``epoch`` folder, and the newest
version of a day counts. A replayed micro-batch starts from the versions before it and replaces its own,
so no day is decayed twice, whatever the micro-batch boundaries, retries or restarts.
"""

from __future__ import annotations

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur import config as C
from murmur.config import LIVE_TOPIC
from murmur.operators import kmeans as K
from murmur.operators import vectors as W
from murmur.plans.clustering import assign_by_batch, batch_ids, message_tokens, previous_models, scored_points, sentiment_sums
from murmur.session import scratch_path
from murmur.sources.tables import TableSet
from murmur.streaming.sinks import run, trigger_options, write_epoch

PREVIEW_ROWS = 10
VERSION_SCHEMA = "batch_id bigint, cluster int, center array<double>, weight double, points bigint, sum array<double>"


class ClusterJob:
    """State folders and lookup tables of one streaming k-means job."""

    def __init__(self, root: str, word_vectors: DataFrame, lexicon: DataFrame, shifters: DataFrame,
                 start: K.Model | None = None, decay: float = C.KMEANS_DECAY, show_preview: bool = True):
        self.root = root.rstrip("/")
        self.valid = W.split_word_vectors(word_vectors)[0]
        self.lexicon, self.shifters = lexicon, shifters
        self.start = start or K.initial_model()
        self.decay = decay
        self.show_preview = show_preview

    @property
    def points(self) -> str:
        return f"{self.root}/points"

    @property
    def models(self) -> str:
        return f"{self.root}/models"

    def featurize(self, log: DataFrame) -> DataFrame:
        tokens = message_tokens(log.where(F.col("topic") == LIVE_TOPIC))
        return scored_points(tokens, self.valid, self.lexicon, self.shifters)

    def versions(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest model of each day, k rows a day; with ``before``, as of the micro-batches before that one."""
        try:
            stored = spark.read.parquet(self.models)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], VERSION_SCHEMA)
        if before is not None:
            stored = stored.where(F.col("epoch") < before)
        newest = F.max("epoch").over(Window.partitionBy("batch_id"))
        return stored.withColumn("_newest", newest).where(F.col("epoch") == F.col("_newest")).drop("epoch", "_newest")

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        write_epoch(self.featurize(batch), self.points, epoch_id)
        staged = spark.read.parquet(self.points)
        own = staged.where(F.col("epoch") == int(epoch_id))
        touched = batch_ids(own)
        if not touched:
            return
        first = touched[0]
        known = self.versions(spark, int(epoch_id))
        # Each earlier day with points has a model, so the points need not be read for their days.
        days = sorted({*touched, *batch_ids(known.where(F.col("batch_id") > first))})
        known = known.where(F.col("batch_id") <= first)
        last = known.where(F.col("batch_id") < first).agg(F.max("batch_id")).first()[0]
        rows = known.where(F.col("batch_id").isin(first, -1 if last is None else last)).collect()  # 2 k rows
        before, so_far = ([r for r in rows if r["batch_id"] == day] for day in (last, first))
        model = K.model_from_rows(before) if before else self.start
        counts, sums = np.zeros(len(model.weights), np.int64), np.zeros(model.centers.shape)
        for r in so_far:
            counts[r["cluster"]], sums[r["cluster"]] = r["points"], r["sum"]
        versions, stored = [], []
        for day in days:  # one aggregate job per day; each day needs the model of the day before
            points = own if day == first else staged
            added = K.collect_stats(K.cluster_stats(points.where(F.col("batch_id") == day), model.centers), *sums.shape)
            counts, sums = counts + added[0], sums + added[1]
            model = K.apply_update(model, counts, sums, self.decay)
            versions.append((day, model))
            stored += [(*row, int(n), total.tolist()) for row, n, total in zip(K.model_rows(day, model), counts, sums)]
            counts, sums = np.zeros_like(counts), np.zeros_like(sums)
        write_epoch(spark.createDataFrame(stored, VERSION_SCHEMA), self.models, epoch_id)
        if self.show_preview:
            shown = preview(sentiment_sums(assign_by_batch(own, versions), ["batch_id", "cluster"]))
            shown.orderBy("batch_id", "cluster").show(PREVIEW_ROWS * len(touched), truncate=False)

    def start_stream(self, log: DataFrame, checkpoint: str | None = None,
                     available_now: bool = True, processing_time: str | None = None):
        return (log.writeStream.foreachBatch(self.process)
                .option("checkpointLocation", checkpoint or f"{self.root}/checkpoint")
                .trigger(**trigger_options(available_now, processing_time)).start())

    def results(self, spark: SparkSession, previous: bool = False) -> DataFrame:
        """Sentiment per (batch_id, cluster) of all staged points, each assigned by the model of its own day.

        With ``previous``, by the model as it stood before that day.
        """
        by_day: dict[int, list] = {}
        for r in self.versions(spark).select("batch_id", "cluster", "center", "weight").collect():  # k rows a day
            by_day.setdefault(r["batch_id"], []).append(r)
        models = [(day, K.model_from_rows(by_day[day])) for day in sorted(by_day)]
        if previous:
            models = previous_models(sorted(by_day), models, self.start)
        return sentiment_sums(assign_by_batch(spark.read.parquet(self.points), models), ["batch_id", "cluster"])


def run_cluster_job(spark: SparkSession, tables: str, root: str | None = None,
                    show_preview: bool = True) -> ClusterJob:
    t = TableSet(spark, tables)
    job = ClusterJob(root or scratch_path(spark, "cluster-job"), t.word_vectors(), t.lexicon(), t.shifters(),
                     show_preview=show_preview)
    run(job.start_stream(t.feed_stream().where(F.col("topic") == LIVE_TOPIC)))
    return job


def cluster_sentiment_job(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Sentiment sums per (batch_id, cluster) from the streaming job run over the whole live topic.

    A run with the ``root`` of an earlier one goes on where that one stopped.
    """
    return run_cluster_job(spark, tables, root).results(spark)


def cluster_sentiment_stream_previous(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """The same sums with each tweet assigned by the model before its own day, as a live prediction would be."""
    return run_cluster_job(spark, tables, root).results(spark, previous=True)


def preview(results: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` result rows of each batch, by cluster (at most k rows per batch exist)."""
    rank = F.row_number().over(Window.partitionBy("batch_id").orderBy("cluster"))
    return results.withColumn("row", rank).where(F.col("row") <= n).drop("row")


def batch_preview(spark: SparkSession, tables: str) -> DataFrame:
    """What the job shows for each batch: its first ten result rows."""
    return preview(cluster_sentiment_job(spark, tables))
