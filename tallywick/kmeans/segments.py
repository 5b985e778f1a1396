"""Cluster users and documents by converting them to feature vectors."""

from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    desc,
    lit,
    log,
    stddev_pop,
    when,
)

from tallywick.arguments import require_at_least
from tallywick.functions.draws import DEFAULT_SEED
from tallywick.functions.text import split_words
from tallywick.kmeans.fitting import kmeans_fit
from tallywick.operators.assignment import assign_nearest_center, filter_valid_points
from tallywick.operators.words import count_words
from tallywick.plans.ranking import collect_top
from tallywick.plans.workspace import materialize


def user_segments(
    reviews: DataFrame,
    k: int,
    max_iter: int = 20,
    seed: int = DEFAULT_SEED,
    tolerance: float = 0.0,
) -> DataFrame:
    """Segment users and return ``(user_id, n_reviews, mean_rating, rating_spread, segment_no)``.

    The features are the mean and population standard deviation of a user's ratings, and the
    natural logarithm of their review count.
    """
    user_stats = materialize(
        reviews.groupBy("user_id").agg(
            count("*").alias("n_reviews"),
            avg("rating").alias("mean_rating"),
            stddev_pop("rating").alias("rating_spread"),
        )
    )
    # Round so that users with the same ratings get the same features regardless of summation order.
    features = array(
        F.round("mean_rating", 9), F.round("rating_spread", 9), log("n_reviews")
    )
    points = user_stats.withColumns({"point_id": col("user_id"), "features": features})
    centers = kmeans_fit(filter_valid_points(points, 3), k, max_iter, seed, tolerance)
    assignments = assign_nearest_center(points, centers)
    return assignments.select(
        *user_stats.columns, col("cluster_no").alias("segment_no")
    )


def document_clusters(
    documents: DataFrame,
    key: str,
    n_terms: int,
    k: int,
    max_iter: int = 20,
    seed: int = DEFAULT_SEED,
    tolerance: float = 0.0,
) -> DataFrame:
    """Cluster documents by term frequency and return ``(key, n_terms, cluster_no)``.

    The vocabulary is the ``n_terms`` most frequent non-empty words, with ties broken
    lexicographically. A document's features are its L2-normalized term counts. Documents with no
    vocabulary terms get a null ``cluster_no``.
    """
    require_at_least(1, n_terms=n_terms)
    word_counts = count_words(documents).filter(col("word") != "")
    vocabulary = [
        row.word for row in collect_top(word_counts, n_terms, [desc("n"), "word"])
    ]
    if not vocabulary:
        default_cols = {
            "n_terms": lit(0).cast("long"),
            "cluster_no": lit(None).cast("int"),
        }
        return documents.select(key).withColumns(default_cols)

    points = _build_term_vectors(
        documents.select(col(key).alias("point_id"), "text"), vocabulary
    )
    centers = kmeans_fit(
        points.filter(col("n_terms") > 0), k, max_iter, seed, tolerance
    )
    assignments = assign_nearest_center(points, centers)
    return assignments.select(col("point_id").alias(key), "n_terms", "cluster_no")


def _build_term_vectors(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="words", outputCol="counts"
    )
    normalizer = Normalizer(inputCol="counts", outputCol="unit")
    vectors = normalizer.transform(
        vectorizer.transform(documents.withColumn("words", split_words("text")))
    )
    n_terms = aggregate(vector_to_array("counts"), lit(0.0), lambda acc, x: acc + x)
    sparse_vectors = materialize(
        vectors.select("point_id", "unit", n_terms.cast("long").alias("n_terms"))
    )
    features = when(col("n_terms") > 0, vector_to_array("unit"))
    return sparse_vectors.select("point_id", "n_terms", features.alias("features"))
