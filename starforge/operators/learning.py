"""Naive Bayes and k-means implemented as aggregations, so that results don't depend on partitioning.

MLlib's naive Bayes holds a capped vocabulary on one machine, and its k-means initialises from a sample.
"""

from collections.abc import Sequence, Set
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.lookups import balanced_join, lookup_join
from starforge.sources.scratch import materialize

# Fixed-point scale: log-probabilities are summed as integers, so the sum is independent of order.
_PARTS = 10**9

# Per feature, the grid has 32 cells within four standard deviations, plus an overflow cell on either side.
_GRID_CELLS, _GRID_REACH = 32, 4.0
_MAX_GRID_FEATURES = 3

# Squared distances that round to 0 at this many decimals are too small to distinguish centroids.
_DISTANCE_DIGITS = 13

Centroids = dict[int, list[float]]


def classify_naive_bayes(
    training_df: DataFrame, df: DataFrame, id_col: str, prediction_col: str
) -> DataFrame:
    """Classify rows using multinomial naive Bayes with add-one smoothing, ignoring out-of-vocabulary words.

    `training_df` has a `words` array and a low-cardinality `label`. `df` has `words` and a unique `id_col`.
    The most likely label is added as `prediction_col`, which is null if the training set is empty.
    The model is a table with one row per word, so the vocabulary may be of any size.
    """
    label_stats = (
        training_df.groupBy("label").agg(F.count("*"), F.sum(F.size("words"))).collect()
    )
    if not label_stats:
        return df.withColumn(
            prediction_col, F.lit(None).cast(training_df.schema["label"].dataType)
        )
    labels, doc_counts, word_counts = zip(*sorted(label_stats))

    tokens_df = training_df.select("label", F.explode("words").alias("word"))
    weights = [
        (F.log1p(F.count_if(F.col("label") == label)) * _PARTS).cast("bigint")
        for label in labels
    ]
    model_df = materialize(
        tokens_df.groupBy("word").agg(F.array(*weights).alias("weights")),
        "word-weights",
    )
    vocab_size = max(model_df.count(), 1)

    scores = [
        F.sum(F.col("weights")[index] - int(log(word_count + vocab_size) * _PARTS))
        + int(log(doc_count) * _PARTS)
        for index, (doc_count, word_count) in enumerate(zip(doc_counts, word_counts))
    ]
    token_weights_df = balanced_join(
        df.select(id_col, F.explode("words").alias("word")), model_df, "word"
    )
    best_position = F.array_position("scores", F.array_max("scores")).cast("int")
    predictions_df = token_weights_df.groupBy(id_col).agg(
        F.array(*scores).alias("scores")
    )
    predictions_df = predictions_df.select(
        id_col, F.element_at(F.lit(list(labels)), best_position).alias(prediction_col)
    )
    return lookup_join(df, predictions_df, id_col, "left").fillna(
        labels[doc_counts.index(max(doc_counts))], prediction_col
    )


def standardize_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale the features to zero mean and unit variance over `df`; constant features become 0."""
    stats = [
        F.struct(F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature))
        for feature in features
    ]
    return [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(
            features, df.agg(*stats).collect()[0]
        )
    ]


def _with_nearest_centroid(
    points_df: DataFrame,
    features: Sequence[str],
    centroids: Centroids,
    cluster_col: str,
) -> DataFrame:
    """Set `cluster_col` to the label of the nearest centroid, breaking ties by lowest label."""
    scores = {}
    for label, centroid in sorted(centroids.items()):
        # Squared distance minus the point's squared norm, which is the same for every centroid.
        terms = [
            f"{-2 * value!r}D * `{name}`" for name, value in zip(features, centroid)
        ]
        scores[f"_score_{label}"] = F.expr(
            " + ".join([*terms, f"{sum(value**2 for value in centroid)!r}D"])
        )
    when_clauses = " ".join(
        f"WHEN _score_{label} THEN {label}" for label in sorted(centroids)
    )
    nearest = F.expr(
        f"CASE least({', '.join(scores)}, double('inf')) {when_clauses} END"
    )
    return points_df.withColumns(scores).withColumn(cluster_col, nearest).drop(*scores)


def _compute_centroid(features: Sequence[str]) -> Column:
    """Average each feature, rounding so that summation order across tasks doesn't affect the result."""
    return F.array(*(F.round(F.avg(name), 9) for name in features))


def _initialize_centroids(
    points_df: DataFrame, features: Sequence[str], cluster_col: str
) -> Centroids:
    """Return the centroids of the initial clusters, or those from k-means on a grid if they have lower inertia.

    The grid summarises any number of points in at most 34**3 cells, which saves dozens of passes over the data.
    """
    initial_clusters = sorted(
        points_df.groupBy(cluster_col)
        .agg(_compute_centroid(features), F.count("*"))
        .collect()
    )
    if not initial_clusters or len(features) > _MAX_GRID_FEATURES:
        return {label: mean for label, mean, _ in initial_clusters}
    buckets = [
        F.width_bucket(name, F.lit(-_GRID_REACH), F.lit(_GRID_REACH), _GRID_CELLS)
        for name in features
    ]
    grid = sorted(
        row[-2:]
        for row in points_df.groupBy(*buckets)
        .agg(_compute_centroid(features), F.count("*"))
        .collect()
    )
    cell_means, cell_counts = map(np.array, zip(*grid))

    def explained_sum_of_squares(means: np.ndarray, sizes: np.ndarray) -> float:
        """Return the between-cluster sum of squares. The total is fixed, so a higher value means lower inertia."""
        return sizes @ (means**2).sum(axis=1)

    labels, means, sizes = map(np.array, zip(*initial_clusters))
    while True:
        nearest = ((cell_means[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
        nonempty_indices = np.unique(nearest)
        weights = (nearest == nonempty_indices[:, None]) * cell_counts
        next_sizes = weights.sum(axis=1)
        next_means = weights @ cell_means / next_sizes[:, None]
        if explained_sum_of_squares(next_means, next_sizes) <= explained_sum_of_squares(
            means, sizes
        ):
            return dict(zip(labels.tolist(), means.tolist()))
        labels, means, sizes = labels[nonempty_indices], next_means, next_sizes


def _farthest_point(
    assigned_df: DataFrame,
    features: Sequence[str],
    centroids: Centroids,
    cluster_col: str,
) -> list[float] | None:
    """Return the point farthest from its centroid (largest coordinates on ties), or None if all distances round to 0."""
    centroid = F.coalesce(
        *(
            F.when(F.col(cluster_col) == label, F.lit(coords))
            for label, coords in centroids.items()
        )
    )
    squared_distance = sum(
        (F.col(name) - centroid[axis]) ** 2 for axis, name in enumerate(features)
    )
    max_distance, *point = assigned_df.agg(
        F.max(F.struct(F.round(squared_distance, _DISTANCE_DIGITS), *features))
    ).first()[0]
    return point if max_distance > 0 else None


def _assign_clusters(
    points_df: DataFrame,
    features: Sequence[str],
    centroids: Centroids,
    cluster_col: str,
    labels: Set[int],
) -> tuple[DataFrame, Centroids]:
    """Assign each point to its nearest centroid, and return the points with the updated cluster means.

    Empty clusters are reseeded from the farthest point, as long as any point differs from its centroid.
    """
    while True:
        assigned_df = _with_nearest_centroid(
            points_df, features, centroids, cluster_col
        )
        means = dict(
            assigned_df.groupBy(cluster_col).agg(_compute_centroid(features)).collect()
        )
        empty_clusters = labels - means.keys()
        seed_point = (
            _farthest_point(assigned_df, features, centroids, cluster_col)
            if empty_clusters
            else None
        )
        if seed_point is None:
            return assigned_df, means
        centroids = {label: centroids[label] for label in means} | {
            min(empty_clusters): seed_point
        }


def refine_clusters(
    points_df: DataFrame,
    features: Sequence[str],
    cluster_col: str,
    num_clusters: int,
    tolerance: float,
) -> DataFrame:
    """Run Lloyd's k-means on standardised features, replacing the initial labels (1 to `num_clusters`) in `cluster_col`.

    Converges once the fraction of points nearer to another centroid than to their own is at most `tolerance`.
    No iteration increases inertia, and no cluster is left empty if there are enough distinct points.
    """
    centroids = _initialize_centroids(points_df, features, cluster_col)
    while centroids:
        assigned_df, centroids = _assign_clusters(
            points_df, features, centroids, cluster_col, set(range(1, num_clusters + 1))
        )
        is_reassigned = (F.col(cluster_col) != F.col("_next")).cast("int")
        if (
            _with_nearest_centroid(assigned_df, features, centroids, "_next")
            .agg(F.avg(is_reassigned))
            .first()[0]
            <= tolerance
        ):
            return assigned_df
    return points_df
