"""Track embeddings learned from co-occurrence in listening sessions."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.graph import symmetrize_edges
from playledger.operators.ordering import with_global_row_number
from playledger.operators.sessions import count_transitions
from playledger.scratch import materialize_with_count, get_task_count


def track_embeddings(
    history: DataFrame, dimensions: int = 16, iterations: int = 6, seed: int = 1
) -> DataFrame:
    """Return each track's `plays` and L2-normalized `embedding`, so that a dot product is a cosine similarity.

    The co-occurrence matrix of tracks adjacent in a session is factorized by alternating least squares
    for implicit feedback (Hu, Koren and Volinsky, 2008). Unlike with Word2Vec, the vectors stay
    distributed across the executors, so the catalog need not fit on one machine.
    """
    play_counts = (
        history.filter(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.count("*").alias("plays"))
    )
    tracks = with_global_row_number(play_counts, ["track_id"], "id").withColumn(
        "id", F.col("id").cast("int")
    )
    track_index = tracks.select("track_id", "id")
    adjacent_pairs = (
        symmetrize_edges(
            count_transitions(history, "track_id").filter(
                F.col("source") != F.col("target")
            )
        )
        .groupBy("source", "target")
        .agg(F.log1p(F.sum("weight")).alias("rating"))
        .join(track_index.toDF("source", "user"), "source")
        .join(track_index.toDF("target", "item"), "target")
    )
    # Add a self-loop for every track, so that tracks with no adjacent plays also get an embedding.
    self_loops = track_index.selectExpr("id as user", "id as item", "1d as rating")
    ratings, rating_count = materialize_with_count(
        adjacent_pairs.select(*self_loops.columns).unionByName(self_loops)
    )
    if not rating_count:
        return play_counts.withColumn("embedding", F.array().cast("array<double>"))

    als = ALS(
        rank=dimensions,
        maxIter=iterations,
        implicitPrefs=True,
        alpha=10.0,
        regParam=0.1,
        seed=seed,
    )
    factors = als.setNumBlocks(get_task_count(ratings)).fit(ratings).itemFactors
    norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    embedding = F.transform(
        "features", lambda x: F.coalesce(F.try_divide(x, "length"), F.lit(0.0))
    )
    vectors = factors.withColumn("length", norm).select(
        "id", embedding.alias("embedding")
    )
    return tracks.join(vectors, "id").drop("id")
