"""DuckDB reference SQL for :mod:`tallywick.queries.centers`."""

from tallywick.queries.clusters_sql import MEAN_SCORE, is_valid_vector, squared_distance

FEATURE_POINTS = f"SELECT * FROM feature_points WHERE {is_valid_vector('features', 8)}"

_CENTER_SETS = f"SELECT * FROM center_sets WHERE {is_valid_vector('center', 8)}"


def select_centers(set_name: str) -> str:
    return (
        f"SELECT cluster_no, center FROM ({_CENTER_SETS}) WHERE set_name = '{set_name}'"
    )


def assign_to_centers(
    points_sql: str, centers_sql: str, dimension: int, join_condition: str = "true"
) -> str:
    return f"""
    SELECT p.*, c.cluster_no, {squared_distance("p.features", "c.center", dimension)} AS sq_distance
    FROM ({points_sql}) AS p JOIN ({centers_sql}) AS c ON {join_condition}
    QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY sq_distance, c.cluster_no) = 1
    """


CURRENT_ASSIGNMENT = assign_to_centers(FEATURE_POINTS, select_centers("current"), 8)

ASSIGN_NEAREST_CENTER = f"""
SELECT point_id, cluster_no, sq_distance
FROM feature_points LEFT JOIN ({CURRENT_ASSIGNMENT}) USING (point_id)
"""

EXPORT_LABELED_POINTS = f"""
SELECT features, cluster_no FROM ({assign_to_centers(FEATURE_POINTS, select_centers("fine"), 8)})
"""

_LABELED_BY_EACH_SET = f"""
SELECT set_name, point_id, features, cluster_no,
       {squared_distance("features", "center", 8)} AS sq_distance
FROM ({FEATURE_POINTS}), ({_CENTER_SETS})
QUALIFY row_number() OVER (PARTITION BY set_name, point_id ORDER BY sq_distance, cluster_no) = 1
"""

CENTER_SET_MIGRATION = f"""
SELECT previous_cluster_no, current_cluster_no, count(*) AS n_points,
       count(*) / sum(count(*)) OVER (PARTITION BY previous_cluster_no) AS share_of_previous
FROM (
    SELECT min(cluster_no) FILTER (set_name = 'previous') AS previous_cluster_no,
           min(cluster_no) FILTER (set_name = 'current') AS current_cluster_no
    FROM ({_LABELED_BY_EACH_SET}) GROUP BY point_id
)
WHERE previous_cluster_no IS NOT NULL AND current_cluster_no IS NOT NULL
GROUP BY previous_cluster_no, current_cluster_no
"""

CLUSTER_OUTLIERS = f"""
SELECT cluster_no,
       (row_number() OVER (
           PARTITION BY cluster_no ORDER BY round(sq_distance, 6) DESC, point_id
       ))::INTEGER AS rank_no,
       point_id, sq_distance,
       avg(sq_distance) OVER (PARTITION BY cluster_no) AS cluster_mean_sq_distance
FROM ({CURRENT_ASSIGNMENT}) QUALIFY rank_no <= 20
"""

CENTER_SET_COMPARISON = f"""
WITH labeled AS MATERIALIZED ({_LABELED_BY_EACH_SET}),
distances AS (
    SELECT set_name, p.point_id, q.cluster_no, p.cluster_no = q.cluster_no AS is_own,
           avg({squared_distance("p.features", "q.features", 8)}) AS distance
    FROM labeled AS p JOIN labeled AS q USING (set_name) GROUP BY ALL
),
scores AS (
    SELECT set_name, min(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b,
           (b - a) / nullif(greatest(a, b), 0) AS silhouette
    FROM distances GROUP BY set_name, point_id
)
SELECT set_name, n_centers, coalesce(n_used, 0) AS n_clusters, coalesce(total, 0) AS cost,
       score AS silhouette
FROM (SELECT set_name, count(*)::INTEGER AS n_centers FROM ({_CENTER_SETS}) GROUP BY set_name)
LEFT JOIN (
    SELECT set_name, count(DISTINCT cluster_no)::INTEGER AS n_used, sum(sq_distance) AS total
    FROM labeled GROUP BY set_name
) USING (set_name)
LEFT JOIN (SELECT set_name, {MEAN_SCORE} AS score FROM scores GROUP BY set_name) USING (set_name)
"""
