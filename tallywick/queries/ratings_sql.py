"""DuckDB SQL for :mod:`tallywick.queries.ratings`."""

from tallywick.queries.files_sql import PARSED_REVIEW_LINES

VALID_REVIEWS = """
SELECT * FROM product_reviews
WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND isfinite(rating)
"""

NEW_REVIEWS = f"SELECT * FROM ({PARSED_REVIEW_LINES}) WHERE well_formed"

_RANKING_ORDER = "round(max_norm_rating, 6) DESC, product_id"


def select_user_means(reviews_sql: str) -> str:
    return f"""
    SELECT user_id, count(*) AS n_reviews, avg(rating) AS mean_rating
    FROM ({reviews_sql}) GROUP BY user_id
    """


def _select_normalized_ratings(reviews_sql: str) -> str:
    return f"""
    SELECT *, rating - mean_rating AS norm_rating
    FROM ({reviews_sql}) JOIN ({select_user_means(reviews_sql)}) USING (user_id)
    """


def _select_product_scores(reviews_sql: str) -> str:
    return f"""
    SELECT product_id, max(norm_rating) AS max_norm_rating
    FROM ({_select_normalized_ratings(reviews_sql)}) GROUP BY product_id
    """


def select_top_ten_products(reviews_sql: str) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY {_RANKING_ORDER}))::INTEGER AS rank_no, *
    FROM ({_select_product_scores(reviews_sql)}) QUALIFY rank_no <= 10
    """


USER_MEAN_RATING = select_user_means(VALID_REVIEWS)

NORMALIZE_RATINGS = f"""
SELECT review_id, product_id, user_id, rating, norm_rating FROM ({_select_normalized_ratings(VALID_REVIEWS)})
"""

MAX_NORMALIZED_RATING = _select_product_scores(VALID_REVIEWS)

TOP_PRODUCTS = select_top_ten_products(VALID_REVIEWS)

TOP_PRODUCTS_WITH_EVIDENCE = f"""
WITH best AS (
    SELECT product_id, max(norm_rating) OVER (PARTITION BY product_id) AS max_norm_rating,
           review_id, user_id, rating, n_reviews AS user_n_reviews, mean_rating AS user_mean_rating
    FROM ({_select_normalized_ratings(VALID_REVIEWS)})
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY round(norm_rating, 6) DESC, review_id
    ) = 1
)
SELECT (rank() OVER (ORDER BY round(max_norm_rating, 6) DESC))::INTEGER AS rank_no, *
FROM best QUALIFY rank_no <= 10
"""

MONTHLY_TOP_PRODUCTS = f"""
WITH scores AS (
    SELECT date_trunc('month', reviewed_at)::DATE AS month_start, product_id,
           max(norm_rating) AS max_norm_rating
    FROM ({_select_normalized_ratings(VALID_REVIEWS)}) WHERE reviewed_at IS NOT NULL GROUP BY ALL
)
SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY {_RANKING_ORDER}))::INTEGER AS rank_no,
       product_id, max_norm_rating
FROM scores QUALIFY rank_no <= 10
"""

PRODUCT_RATING_SUMMARY = f"""
SELECT product_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, avg(norm_rating) AS mean_norm_rating,
       median(norm_rating) AS median_norm_rating, min(norm_rating) AS min_norm_rating,
       max(norm_rating) AS max_norm_rating
FROM ({_select_normalized_ratings(VALID_REVIEWS)}) GROUP BY product_id
"""

REVIEW_UPSERT_LATEST = f"""
SELECT * FROM (
    SELECT user_id, product_id, rating,
           epoch_us(date_trunc('second', reviewed_at)) // 1000000 AS review_time
    FROM ({VALID_REVIEWS})
    UNION ALL
    SELECT user_id, product_id, rating, review_time FROM ({NEW_REVIEWS})
)
QUALIFY row_number() OVER (
    PARTITION BY user_id, product_id ORDER BY review_time DESC NULLS LAST, rating DESC
) = 1
"""

PRODUCT_SCORE_REFRESH = f"""
SELECT product_id, earlier.max_norm_rating AS old_score, later.max_norm_rating AS new_score
FROM ({_select_product_scores(f"({VALID_REVIEWS}) UNION ALL BY NAME ({NEW_REVIEWS})")}) AS later
LEFT JOIN ({MAX_NORMALIZED_RATING}) AS earlier USING (product_id)
WHERE old_score IS NULL OR abs(new_score - old_score) > 1e-9
"""

_BIAS_ITERATION = """
users_{i} AS MATERIALIZED (
    SELECT user_id, count(*) AS n_reviews, avg(rating - other.bias) AS bias
    FROM reviews JOIN products_{before} AS other USING (product_id) GROUP BY user_id
),
products_{i} AS MATERIALIZED (
    SELECT product_id, count(*) AS n_reviews, avg(rating - other.bias) AS bias
    FROM reviews JOIN users_{i} AS other USING (user_id) GROUP BY product_id
)
"""

USER_AND_PRODUCT_BIASES = f"""
WITH reviews AS ({VALID_REVIEWS}),
products_0 AS (SELECT DISTINCT product_id, 0::DOUBLE AS bias FROM reviews),
{", ".join(_BIAS_ITERATION.format(i=i, before=i - 1) for i in range(1, 6))}
SELECT 'user' AS kind, user_id AS entity_id, n_reviews, bias FROM users_5
UNION ALL
SELECT 'product', product_id, n_reviews, bias FROM products_5
"""
