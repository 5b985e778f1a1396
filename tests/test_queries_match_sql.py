"""Test that every query with an exact result matches its DuckDB SQL in schema and rows."""

import pytest

from tallywick.queries import (
    centers,
    centers_sql,
    clusters,
    clusters_sql,
    files,
    files_sql,
    kmeans,
    kmeans_sql,
    ratings,
    ratings_sql,
    words,
    words_sql,
)
from tests.comparing import assert_matches_sql, get_final_plan

SQL_BY_QUERY = {
    files.input_file_audit: files_sql.INPUT_FILE_AUDIT,
    ratings.user_mean_rating: ratings_sql.USER_MEAN_RATING,
    ratings.normalize_ratings: ratings_sql.NORMALIZE_RATINGS,
    ratings.max_normalized_rating: ratings_sql.MAX_NORMALIZED_RATING,
    ratings.top_products: ratings_sql.TOP_PRODUCTS,
    ratings.top_products_with_evidence: ratings_sql.TOP_PRODUCTS_WITH_EVIDENCE,
    ratings.monthly_top_products: ratings_sql.MONTHLY_TOP_PRODUCTS,
    ratings.product_rating_summary: ratings_sql.PRODUCT_RATING_SUMMARY,
    ratings.review_upsert_latest: ratings_sql.REVIEW_UPSERT_LATEST,
    ratings.product_score_refresh: ratings_sql.PRODUCT_SCORE_REFRESH,
    ratings.user_and_product_biases: ratings_sql.USER_AND_PRODUCT_BIASES,
    words.count_documents: words_sql.COUNT_DOCUMENTS,
    words.tokenize_documents: words_sql.TOKENIZE_DOCUMENTS,
    words.document_term_counts: words_sql.DOCUMENT_TERM_COUNTS,
    words.word_count: words_sql.WORD_COUNT,
    words.word_count_salted: words_sql.WORD_COUNT,
    words.word_count_partitioned: words_sql.WORD_COUNT,
    words.word_count_by_file: words_sql.WORD_COUNT_BY_FILE,
    words.distinct_word_count: words_sql.DISTINCT_WORD_COUNT,
    words.average_word_length: words_sql.AVERAGE_WORD_LENGTH,
    words.word_length_distribution: words_sql.WORD_LENGTH_DISTRIBUTION,
    words.vocabulary_coverage: words_sql.VOCABULARY_COVERAGE,
    words.vocabulary_growth: words_sql.VOCABULARY_GROWTH,
    words.vocabulary_statistics_by_source: words_sql.VOCABULARY_STATISTICS_BY_SOURCE,
    words.top_words_by_language: words_sql.TOP_WORDS_BY_LANGUAGE,
    clusters.cluster_sizes: clusters_sql.CLUSTER_SIZES,
    clusters.inclusion_probabilities: clusters_sql.INCLUSION_PROBABILITIES,
    clusters.exact_silhouette_points: clusters_sql.EXACT_SILHOUETTE_POINTS,
    clusters.exact_silhouette: clusters_sql.EXACT_SILHOUETTE,
    clusters.evaluate_clustering_replay: clusters_sql.EVALUATE_CLUSTERING_REPLAY,
    clusters.silhouette_by_cluster: clusters_sql.SILHOUETTE_BY_CLUSTER,
    clusters.cluster_profiles: clusters_sql.CLUSTER_PROFILES,
    clusters.cluster_representatives: clusters_sql.CLUSTER_REPRESENTATIVES,
    clusters.cluster_distance_matrix: clusters_sql.CLUSTER_DISTANCE_MATRIX,
    clusters.relabel_suggestions: clusters_sql.RELABEL_SUGGESTIONS,
    centers.assign_nearest_center: centers_sql.ASSIGN_NEAREST_CENTER,
    centers.export_labeled_points: centers_sql.EXPORT_LABELED_POINTS,
    centers.center_set_comparison: centers_sql.CENTER_SET_COMPARISON,
    centers.center_set_migration: centers_sql.CENTER_SET_MIGRATION,
    centers.cluster_outliers: centers_sql.CLUSTER_OUTLIERS,
    kmeans.kmeans_from_given_centers: kmeans_sql.KMEANS_FROM_GIVEN_CENTERS,
    kmeans.kmeans_convergence_trace: kmeans_sql.KMEANS_CONVERGENCE_TRACE,
    kmeans.kmeans_sweep_resume: kmeans_sql.KMEANS_SWEEP_RESUME,
    kmeans.kmeans_per_source: kmeans_sql.KMEANS_PER_SOURCE,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
def test_query_matches_sql(spark, data_dirs, tables, query):
    assert_matches_sql(
        query(spark, data_dirs[tables]), data_dirs[tables], SQL_BY_QUERY[query]
    )


@parametrize_queries
def test_large_table_code_paths_match_sql(spark, data_dirs, as_if_large, query):
    result = query(spark, data_dirs["awkward"])
    assert_matches_sql(result, data_dirs["awkward"], SQL_BY_QUERY[query])
    plan = get_final_plan(result)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
