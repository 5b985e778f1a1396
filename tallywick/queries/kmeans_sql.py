"""DuckDB reference SQL for :mod:`tallywick.queries.kmeans` queries with fixed initial centers."""

from tallywick.queries.centers_sql import (
    FEATURE_POINTS,
    assign_to_centers,
    select_centers,
)
from tallywick.queries.clusters_sql import (
    MEAN_SCORE,
    select_exact_silhouette,
    is_valid_vector,
    aggregate_per_coordinate,
    squared_distance,
)


def _build_iteration_ctes(
    points_sql: str,
    initial_centers_sql: str,
    dimension: int,
    iterations: int,
    group: str | None = None,
) -> str:
    """Build CTEs in which ``assigned_i`` uses ``centers_i`` and produces ``centers_<i+1>``."""
    keys = f"{group}, cluster_no" if group else "cluster_no"
    join_condition = f"p.{group} = c.{group}" if group else "true"
    ctes = {"points": points_sql, "centers_0": initial_centers_sql}
    for i in range(iterations + 1):
        assignment_sql = assign_to_centers(
            "FROM points", f"FROM centers_{i}", dimension, join_condition
        )
        ctes[f"assigned_{i}"] = assignment_sql
        ctes[f"centers_{i + 1}"] = f"""
            SELECT {keys}, coalesce(mean, center) AS center, coalesce(n, 0) AS cluster_size
            FROM centers_{i} LEFT JOIN (
                SELECT {keys}, {aggregate_per_coordinate("avg", dimension)} AS mean, count(*) AS n
                FROM assigned_{i} GROUP BY {keys}
            ) USING ({keys})
        """
    return "WITH " + ", ".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )


def _select_trace_row(i: int) -> str:
    previous_assignment = f"assigned_{i - 1}" if i else "(FROM assigned_0 WHERE false)"
    return f"""
    SELECT {i + 1} AS round_no, sum(later.sq_distance) AS cost,
           count(*) FILTER (later.cluster_no IS DISTINCT FROM earlier.cluster_no) AS n_changed,
           (SELECT sqrt(max({squared_distance("c.center", "d.center", 8)}))
            FROM centers_{i} AS c JOIN centers_{i + 1} AS d USING (cluster_no)) AS max_move
    FROM assigned_{i} AS later LEFT JOIN {previous_assignment} AS earlier USING (point_id)
    HAVING count(*) > 0
    """


def _select_sweep_row(k: int) -> str:
    initial_centers_sql = f"""
    SELECT row_number() OVER (ORDER BY point_id) AS cluster_no, features AS center
    FROM points QUALIFY cluster_no <= {k}
    """
    return f"""(
    {_build_iteration_ctes(f"SELECT * FROM wide_points WHERE {is_valid_vector('features', 28)}", initial_centers_sql, 28, 3)}
    SELECT {k} AS k, (SELECT coalesce(sum(sq_distance), 0) FROM assigned_3) AS cost,
           (SELECT {MEAN_SCORE} FROM ({select_exact_silhouette("FROM assigned_3", 28)})) AS silhouette
    )"""


KMEANS_FROM_GIVEN_CENTERS = f"""
{_build_iteration_ctes(FEATURE_POINTS, select_centers("current"), 8, 3)}
SELECT cluster_no, centers_3.center, centers_4.cluster_size,
       sqrt({squared_distance("centers_0.center", "centers_3.center", 8)}) AS moved
FROM centers_0 JOIN centers_3 USING (cluster_no) JOIN centers_4 USING (cluster_no)
"""

KMEANS_CONVERGENCE_TRACE = f"""
{_build_iteration_ctes(FEATURE_POINTS, select_centers("coarse"), 8, 19)}
SELECT * FROM ({" UNION ALL ".join(map(_select_trace_row, range(20)))})
QUALIFY round_no <= coalesce(min(round_no) FILTER (max_move <= 0.0001) OVER (), 20)
"""

KMEANS_SWEEP_RESUME = " UNION ALL ".join(map(_select_sweep_row, range(2, 6)))

_INITIAL_CENTERS_PER_SOURCE = """
SELECT source_id, features AS center,
       (row_number() OVER (PARTITION BY source_id ORDER BY point_id) - 1)::INTEGER AS cluster_no
FROM points QUALIFY cluster_no < 3
"""

_POINTS_WITH_SOURCE = f"{FEATURE_POINTS} AND source_id IS NOT NULL"

KMEANS_PER_SOURCE = f"""
{_build_iteration_ctes(_POINTS_WITH_SOURCE, _INITIAL_CENTERS_PER_SOURCE, 8, 2, group="source_id")}
SELECT source_id, cluster_no, center, cluster_size FROM centers_3
"""
