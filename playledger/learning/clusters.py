"""Listener segmentation by k-means clustering on genre play counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger.operators.artists import real_genres
from playledger.operators.joins import join_summary
from playledger.operators.ordering import with_global_row_number
from playledger.scratch import materialize


def _normalized_genre_weights(artist_plays: DataFrame, genres: DataFrame) -> DataFrame:
    """Return each listener's L2-normalized play counts per genre as `weight`."""
    plays = (
        artist_plays.join(genres, "artist_id")
        .groupBy("listener_id", "genre")
        .agg(F.sum("count").alias("plays"))
    )
    norms = plays.groupBy("listener_id").agg(
        F.sqrt(F.sum(F.pow("plays", 2))).alias("length")
    )
    return join_summary(plays, norms, "listener_id").selectExpr(
        "listener_id", "genre", "plays / length as weight"
    )


def _sparse_vectors(genre_weights: DataFrame) -> DataFrame:
    """Build a sparse `features` vector per listener, one dimension per genre. JSON is the only way to avoid a UDF."""
    genre_index = with_global_row_number(
        genre_weights.select("genre").distinct(), ["genre"]
    )
    size = max(genre_index.count(), 1)
    entries = (
        genre_weights.join(genre_index, "genre")
        .selectExpr("listener_id", "position - 1 as index", "round(weight, 6) as value")
        .groupBy("listener_id")
        .agg(F.sort_array(F.collect_list(F.struct("index", "value"))).alias("entries"))
    )
    fields = f"named_struct('type', 0, 'size', {size}, 'indices', entries.index, 'values', entries.value)"
    vector = F.from_json(
        F.expr(f"to_json(named_struct('vector', {fields}))"),
        StructType().add("vector", VectorUDT()),
    )
    return entries.select("listener_id", vector["vector"].alias("features"))


def _assign_clusters(vectors: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add a `cluster` column, capping k at the number of distinct vectors because k-means fails otherwise."""
    num_clusters = (
        vectors.select(F.xxhash64("features")).distinct().limit(num_clusters).count()
    )
    if num_clusters < 2:
        return vectors.withColumn("cluster", F.lit(0))
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        initSteps=4,
        maxIter=30,
        tol=1e-2,
        predictionCol="cluster",
    )
    return kmeans.fit(vectors).transform(vectors)


def _centroid_distances(
    clustered_weights: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compute each listener's exact Euclidean distance to their cluster centroid, over the known genres."""
    cluster_sizes = assignments.groupBy("cluster").count()
    weight_sums = clustered_weights.groupBy("cluster", "genre").agg(
        F.sum("weight").alias("sum")
    )
    centroids = weight_sums.join(cluster_sizes, "cluster").selectExpr(
        "cluster", "genre", "sum / count as mean"
    )
    centroid_squared_norms = centroids.groupBy("cluster").agg(
        F.sum(F.pow("mean", 2)).alias("mean_squared")
    )
    return (
        join_summary(clustered_weights, centroids, ["cluster", "genre"])
        .groupBy("listener_id", "cluster")
        .agg(
            F.sum(F.col("weight") * (F.col("weight") - 2 * F.col("mean"))).alias(
                "own_part"
            )
        )
        .join(F.broadcast(centroid_squared_norms), "cluster")  # one row per cluster
        .selectExpr(
            "listener_id",
            "cluster",
            "sqrt(greatest(own_part + mean_squared, 0)) as distance",
        )
    )


def listener_taste_clusters(
    history: DataFrame, genres: DataFrame, num_clusters: int = 12, seed: int = 1
) -> DataFrame:
    """Assign each listener a k-means `cluster` by genre mix, with their `distance` to its centroid.

    Listeners who never played a tagged artist are excluded.
    """
    genres = real_genres(genres)
    artist_plays = history.groupBy("listener_id", "artist_id").count()
    genre_weights = materialize(_normalized_genre_weights(artist_plays, genres))
    assignments = materialize(
        _assign_clusters(
            materialize(_sparse_vectors(genre_weights)), num_clusters, seed
        ).drop("features")
    )
    tagged_plays = F.sum("count").alias("tagged_plays")
    tagged_counts = (
        artist_plays.join(genres, "artist_id", "left_semi")
        .groupBy("listener_id")
        .agg(tagged_plays)
    )
    distances = _centroid_distances(
        genre_weights.join(assignments, "listener_id"), assignments
    ).join(tagged_counts, "listener_id")
    return distances.select("listener_id", "cluster", "tagged_plays", "distance")
