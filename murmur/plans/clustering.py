"""Clustering tweets by mean word vector with streaming k-means, and sentiment per cluster.

Points are the live-topic messages with at least one token; a point's vector is the
mean vector of its known token occurrences (zeros when none). Points are batched by
the UTC day of their message time (batch_id = floor(epoch seconds / 86400)), and the
batches are applied in order to the model; days without points are skipped, so they
do not decay the model. Each model version is stored by batch_id.

Only the model (k centres) lives on the driver. Points are written once, partitioned
by batch_id, so each batch's update reads just its own partition.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur import config as C
from murmur.functions import payload as P
from murmur.functions import text as X
from murmur.operators import kmeans as K
from murmur.operators import messages as M
from murmur.operators import vectors as W
from murmur.operators.sentiment import score_sentiment
from murmur.plans.archive import LINE_KEY, archive_tweets
from murmur.plans.feed import live_feed
from murmur.session import scratch_path, stored
from murmur.sources.tables import TableSet

KEY = M.MESSAGE_KEY
SCORES = ["pos", "neg", "neu"]


def message_tokens(messages: DataFrame) -> DataFrame:
    """key, batch_id and non-empty tokens of kept messages with a usable text."""
    kept = M.kept_objects(messages, fields=P.TEXT_FIELDS)
    text = P.json_string(F.col("obj")["text"])
    texts = kept.select(*KEY, K.batch_of(F.col("timestamp")).alias("batch_id"), text.alias("text"))
    tokens = texts.where(F.col("text") != "").withColumn("tokens", X.tokenize(F.col("text"))).drop("text")
    return tokens.where(F.size("tokens") > 0)


def points_from_tokens(tokens: DataFrame, valid_vectors: DataFrame, dim: int = C.VECTOR_DIM) -> DataFrame:
    """key, batch_id, known_tokens, vector for each tokenized message."""
    return W.doc_vectors(tokens, KEY, valid_vectors, dim, carry=["batch_id"])


def scored_points(tokens: DataFrame, valid_vectors: DataFrame, lexicon: DataFrame, shifters: DataFrame) -> DataFrame:
    """key, batch_id, vector and token sentiment of each message.

    Rows that share a key count as one message from the first step on, so each is scored once.
    """
    joined = tokens.withColumn("joined", X.join_tokens(F.col("tokens")))
    points = W.doc_vectors(joined, KEY, valid_vectors, carry=["batch_id", "joined"])
    return score_sentiment(points, "joined", KEY, lexicon, shifters, carry=["batch_id", "vector"])


def live_tokens(spark: SparkSession, tables: str) -> DataFrame:
    return message_tokens(live_feed(spark, tables))


def live_points(spark: SparkSession, tables: str) -> DataFrame:
    t = TableSet(spark, tables)
    valid = W.split_word_vectors(t.word_vectors())[0]
    return points_from_tokens(live_tokens(spark, tables), valid)


def assign_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Each point's nearest initial centre and its squared distance."""
    model = K.initial_model()
    assigned = K.assign(live_points(spark, tables), model.centers)
    return assigned.select(*KEY, "cluster", "distance")


def kmeans_update(spark: SparkSession, tables: str) -> DataFrame:
    """One decayed update of the initial centres with all points as one batch."""
    new, counts = K.update_batch(live_points(spark, tables), K.initial_model())
    rows = [(j, [float(x) for x in new.centers[j]], float(new.weights[j]), int(counts[j]))
            for j in range(len(new.weights))]
    schema = "cluster int, center array<double>, weight double, points bigint"
    return spark.createDataFrame(rows, schema)


def learn_centres(points: DataFrame, k: int = C.KMEANS_K, seeds: int = 5) -> DataFrame:
    """``cluster, centre, tweets``: the best ``k`` centres of ``points(vector)`` out of runs with several seeds.

    With fewer distinct points each of them is a centre. ``tweets`` counts the points nearest to a centre.
    """
    points = stored(points.select("vector"), "centre-points")
    distinct = points.distinct().limit(k + 1).collect()
    if len(distinct) <= k:
        centres = np.array([row["vector"] for row in distinct])
    else:
        vectors = points.select(array_to_vector("vector").alias("features")).persist()
        try:
            models = [KMeans(k=k, seed=seed, maxIter=40).fit(vectors) for seed in range(seeds)]
        finally:
            vectors.unpersist()
        centres = np.array(min(models, key=lambda model: model.summary.trainingCost).clusterCenters())
    if not len(centres):
        return points.sparkSession.createDataFrame([], "cluster int, centre array<double>, tweets bigint")
    nearest = K.assign(points, centres).groupBy("cluster").count().orderBy("cluster").collect()  # k rows
    rows = [(i, centres[row["cluster"]].tolist(), row["count"]) for i, row in enumerate(nearest)]
    return points.sparkSession.createDataFrame(rows, "cluster int, centre array<double>, tweets bigint")


def cluster_centres(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """Centres learned from the captured tweets, stored in the folder ``model`` for ``start_model``."""
    t = TableSet(spark, tables)
    tokens = archive_tweets(t.archive()).withColumn("tokens", X.tokenize(F.col("text"))).where(F.size("tokens") > 0)
    points = W.doc_vectors(tokens, LINE_KEY, W.split_word_vectors(t.word_vectors())[0])
    path = model or scratch_path(spark, "centres")
    learn_centres(points).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def start_model(spark: SparkSession, path: str, weight: float = C.KMEANS_INIT_WEIGHT) -> K.Model:
    """The centres stored at ``path`` as the model that a clustering job starts from."""
    rows = spark.read.parquet(path).orderBy("cluster").collect()  # k rows
    return K.Model(np.array([row["centre"] for row in rows]), np.full(len(rows), weight))


def stage_points(points: DataFrame, path: str) -> DataFrame:
    """Write points partitioned by batch_id and read them back (each batch read alone later)."""
    # Rebalancing gives each day few files and splits large days.
    points.hint("rebalance", "batch_id").write.mode("overwrite").partitionBy("batch_id").parquet(path)
    return points.sparkSession.read.parquet(path)


def batch_ids(staged: DataFrame) -> list[int]:
    """The distinct batches present, in order (one value per day with points)."""
    return sorted(r["batch_id"] for r in staged.select("batch_id").distinct().collect())


def train(staged: DataFrame, days: list[int], model: K.Model,
          decay: float = C.KMEANS_DECAY) -> list[tuple[int, K.Model]]:
    """Apply the batches ``days`` in order; returns every model version after its batch."""
    versions = []
    for day in days:
        model, _ = K.update_batch(staged.where(F.col("batch_id") == day), model, decay)
        versions.append((day, model))
    return versions


def assign_by_batch(points: DataFrame, pairs: list[tuple[int, K.Model]]) -> DataFrame:
    """Assign each point with the centres of the model given for its batch."""
    return K.assign_by_batch(points, {b: m.centers for b, m in pairs})


def trained(spark: SparkSession, tables: str):
    staged = stage_points(live_points(spark, tables), scratch_path(spark, "kmeans-points"))
    days = batch_ids(staged)
    return staged, days, train(staged, days, K.initial_model())


def kmeans_stream_model(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Every model version, one row per (batch_id, cluster), stored under ``out`` by batch_id."""
    _, _, versions = trained(spark, tables)
    out = out or scratch_path(spark, "kmeans-models")
    (K.model_frame(spark, versions).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))
    return spark.read.parquet(out).select("batch_id", "cluster", "center", "weight")


def cluster_assignments(spark: SparkSession, tables: str) -> DataFrame:
    """Each point's cluster under the model updated by its own batch."""
    staged, _, versions = trained(spark, tables)
    return assign_by_batch(staged, versions).select(*KEY, "batch_id", "cluster")


def previous_models(days: list[int], versions: list[tuple[int, K.Model]], start: K.Model):
    before = [start] + [m for _, m in versions[:-1]]
    return list(zip(days, before))


def cluster_assignments_previous(spark: SparkSession, tables: str) -> DataFrame:
    """Each point's cluster under the model as it stood before its own batch."""
    staged, days, versions = trained(spark, tables)
    prev = previous_models(days, versions, K.initial_model())
    return assign_by_batch(staged, prev).select(*KEY, "batch_id", "cluster")


def sentiment_sums(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Per group: tweets, the sums of the rounded scores and their means."""
    agg = scored.groupBy(*groups).agg(F.count(F.lit(1)).alias("tweets"),
                                      *[F.sum(s).alias(f"{s}_sum") for s in SCORES])
    means = [(F.col(f"{s}_sum") / F.col("tweets")).alias(f"{s}_mean") for s in SCORES]
    return agg.select(*groups, "tweets", *[f"{s}_sum" for s in SCORES], *means)


def live_scored_points(spark: SparkSession, tables: str) -> DataFrame:
    t = TableSet(spark, tables)
    valid = W.split_word_vectors(t.word_vectors())[0]
    return scored_points(live_tokens(spark, tables), valid, t.lexicon(), t.shifters())


def cluster_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Token sentiment summed per cluster of the initial centres, with counts and means."""
    return sentiment_sums(K.assign(live_scored_points(spark, tables), K.initial_model().centers), ["cluster"])


def cluster_sentiment_by_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Token sentiment per (batch_id, cluster) under each batch's updated model."""
    staged = stage_points(live_scored_points(spark, tables), scratch_path(spark, "kmeans-points"))
    versions = train(staged, batch_ids(staged), K.initial_model())
    return sentiment_sums(assign_by_batch(staged, versions), ["batch_id", "cluster"])


def cluster_terms(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """The ``top`` most characteristic words of each day's clusters.

    A word's score is its occurrences in the cluster times ln((N + 1) / (n + 1)), with n of the day's N
    tweets containing it.
    """
    valid = W.split_word_vectors(TableSet(spark, tables).word_vectors())[0]
    points = W.doc_vectors(live_tokens(spark, tables), KEY, valid, carry=["batch_id", "tokens"])
    staged = stage_points(points, scratch_path(spark, "kmeans-points"))
    assigned = assign_by_batch(staged, train(staged, batch_ids(staged), K.initial_model()))
    words = assigned.select("batch_id", "cluster", "tokens", F.posexplode("tokens").alias("pos", "token"))
    first = F.array_position("tokens", F.col("token")) == F.col("pos") + 1
    counts = words.groupBy("batch_id", "cluster", "token").agg(
        F.count("*").alias("occurrences"), F.count_if(first).alias("tweets"))
    containing = F.sum("tweets").over(Window.partitionBy("batch_id", "token"))  # at most one row per cluster
    sizes = staged.groupBy("batch_id").agg(F.count("*").alias("size"))
    rarity = F.log((F.col("size") + 1) / (F.col("containing") + 1))
    scored = (counts.withColumn("containing", containing).join(sizes, "batch_id")
              .withColumn("score", F.round(F.col("occurrences") * rarity, 6)))
    rank = F.row_number().over(Window.partitionBy("batch_id", "cluster").orderBy(F.desc("score"), "token"))
    return (scored.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("batch_id", "cluster", "rank", "token", "occurrences", "score"))
