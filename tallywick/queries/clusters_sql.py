"""DuckDB reference SQL for :mod:`tallywick.queries.clusters`.

These queries use brute-force pairwise distances to independently verify the library's
closed-form implementation, so they are only suitable for small tables.
"""


def is_valid_vector(vector: str, dimension: int) -> str:
    finite_count = f"len([x FOR x IN {vector} IF isfinite(x)])"
    return f"len({vector}) = {dimension} AND {finite_count} = {dimension}"


def squared_distance(left: str, right: str, dimension: int) -> str:
    diffs = (f"({left}[{i}] - {right}[{i}])" for i in range(1, dimension + 1))
    return f"({' + '.join(f'{diff} * {diff}' for diff in diffs)})"


def aggregate_per_coordinate(agg_func: str, dimension: int) -> str:
    return (
        f"[{', '.join(f'{agg_func}(features[{i}])' for i in range(1, dimension + 1))}]"
    )


def _mean_distances(points_sql: str, clustering_sql: str, dimension: int) -> str:
    return f"""
    SELECT p.point_id, p.cluster_no, q.cluster_no AS other_cluster_no,
           avg({squared_distance("p.features", "q.features", dimension)}) AS distance
    FROM ({points_sql}) AS p, ({clustering_sql}) AS q GROUP BY ALL
    """


def _select_silhouette_scores(distances_sql: str) -> str:
    return f"""
    SELECT point_id, cluster_no,
           min(distance) FILTER (other_cluster_no = cluster_no) AS a,
           min(distance) FILTER (other_cluster_no <> cluster_no) AS b,
           (b - a) / nullif(greatest(a, b), 0) AS silhouette
    FROM ({distances_sql}) GROUP BY point_id, cluster_no
    """


def select_exact_silhouette(clustering_sql: str, dimension: int) -> str:
    return _select_silhouette_scores(
        _mean_distances(clustering_sql, clustering_sql, dimension)
    )


MEAN_SCORE = "CASE WHEN count(silhouette) = count(*) THEN avg(silhouette) END"

_POINTS = f"SELECT * FROM labeled_points WHERE {is_valid_vector('features', 6)}"
_CLUSTERING = f"{_POINTS} AND cluster_no IS NOT NULL"

_CENTROIDS = f"""
SELECT cluster_no, {aggregate_per_coordinate("avg", 6)} AS centroid FROM ({_CLUSTERING}) GROUP BY cluster_no
"""

CLUSTER_SIZES = f"""
SELECT cluster_no, count(*) AS cluster_size, count(*) / sum(count(*)) OVER () AS point_share
FROM ({_CLUSTERING}) GROUP BY cluster_no
"""

INCLUSION_PROBABILITIES = f"""
SELECT point_id, cluster_no, cluster_size, least(20 / cluster_size, 1) AS p
FROM ({_CLUSTERING}) JOIN ({CLUSTER_SIZES}) USING (cluster_no)
"""

EXACT_SILHOUETTE_POINTS = select_exact_silhouette(_CLUSTERING, 6)

EXACT_SILHOUETTE = f"""
SELECT count(*) AS n_points, count(DISTINCT cluster_no)::INTEGER AS n_clusters,
       {MEAN_SCORE} AS silhouette
FROM ({EXACT_SILHOUETTE_POINTS})
"""

SILHOUETTE_BY_CLUSTER = f"""
SELECT cluster_no, count(*) AS cluster_size, {MEAN_SCORE} AS mean_silhouette,
       CASE WHEN count(silhouette) = count(*) THEN min(silhouette) END AS min_silhouette,
       count(*) FILTER (round(silhouette, 6) < 0) AS n_negative
FROM ({EXACT_SILHOUETTE_POINTS}) GROUP BY cluster_no
"""

EVALUATE_CLUSTERING_REPLAY = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id AS point_id, embedding::DOUBLE[] AS features, label AS cluster_no,
           count(*) OVER (PARTITION BY label) AS cluster_size,
           ('0x' || substr(md5('42:' || vec_id), 1, 8))::BIGINT / 4294967296 AS draw
    FROM embeddings WHERE label IS NOT NULL AND {is_valid_vector("embedding", 64)}
),
drawn AS MATERIALIZED (SELECT * FROM points WHERE draw <= 20 / cluster_size),
estimates AS (
    SELECT p.point_id, p.cluster_no, q.cluster_no AS other_cluster_no,
           sum(CASE WHEN q.draw <= 20 / q.cluster_size
                    THEN {squared_distance("p.features", "q.features", 64)} ELSE 0 END)
               / least(20, q.cluster_size) AS distance
    FROM points AS p, points AS q GROUP BY p.point_id, p.cluster_no, q.cluster_no, q.cluster_size
)
SELECT (SELECT count(*) FROM points) AS n_points,
       (SELECT count(*) FROM drawn) AS sample_size,
       (SELECT {MEAN_SCORE} FROM ({_select_silhouette_scores("FROM estimates")})) AS approx_silh_full,
       (SELECT {MEAN_SCORE} FROM ({select_exact_silhouette("FROM drawn", 64)})) AS exact_silh_sample
"""

CLUSTER_PROFILES = f"""
SELECT cluster_no, count(*) AS cluster_size, centroid,
       {aggregate_per_coordinate("stddev_pop", 6)} AS spread,
       sum({squared_distance("features", "centroid", 6)}) AS scatter,
       sqrt(max({squared_distance("features", "centroid", 6)})) AS radius
FROM ({_CLUSTERING}) JOIN ({_CENTROIDS}) USING (cluster_no) GROUP BY cluster_no, centroid
"""

CLUSTER_REPRESENTATIVES = f"""
SELECT cluster_no, p.point_id, p.features,
       avg({squared_distance("p.features", "q.features", 6)}) AS mean_sq_distance
FROM ({_CLUSTERING}) AS p JOIN ({_CLUSTERING}) AS q USING (cluster_no)
GROUP BY cluster_no, p.point_id, p.features
QUALIFY row_number() OVER (
    PARTITION BY cluster_no ORDER BY round(mean_sq_distance, 6), p.point_id
) = 1
"""

CLUSTER_DISTANCE_MATRIX = f"""
SELECT pairs.*, {squared_distance("own.centroid", "other.centroid", 6)} AS centroid_sq_distance
FROM (
    SELECT cluster_no, other_cluster_no, avg(distance) AS mean_sq_distance
    FROM ({_mean_distances(_CLUSTERING, _CLUSTERING, 6)}) GROUP BY ALL
) AS pairs
JOIN ({_CENTROIDS}) AS own ON own.cluster_no = pairs.cluster_no
JOIN ({_CENTROIDS}) AS other ON other.cluster_no = pairs.other_cluster_no
"""

RELABEL_SUGGESTIONS = f"""
SELECT point_id, cluster_no,
       min(distance) FILTER (other_cluster_no = cluster_no) AS own_distance,
       first(other_cluster_no ORDER BY distance, other_cluster_no) AS suggested_cluster_no,
       min(distance) AS suggested_distance
FROM ({_mean_distances(_POINTS, _CLUSTERING, 6)})
GROUP BY point_id, cluster_no
HAVING cluster_no IS NULL OR own_distance - suggested_distance > 1e-6
"""
