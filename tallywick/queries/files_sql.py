"""DuckDB reference SQL for line parsing and :mod:`tallywick.queries.files`."""

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def is_number(field: str) -> str:
    return (
        f"coalesce(regexp_full_match({field}, ' *{_DECIMAL} *')"
        f" AND isfinite(try_cast({field} AS DOUBLE)), false)"
    )


PARSED_REVIEW_LINES = f"""
SELECT line_id, file_name, line, fields[1] AS product_id, fields[2] AS user_id,
       try_cast(fields[3] AS DOUBLE) AS rating,
       CASE WHEN regexp_full_match(fields[4], '[0-9]{{1,18}}') THEN fields[4]::BIGINT END
           AS review_time,
       {is_number("fields[3]")} AS well_formed
FROM (SELECT *, string_split(line, ',') AS fields FROM review_lines)
"""

PARSED_LABELED_LINES = f"""
SELECT line_id, file_name, line,
       [try_cast(fields[1] AS DOUBLE), try_cast(fields[2] AS DOUBLE)] AS features,
       try_cast(fields[3] AS INTEGER) AS cluster_no,
       len(fields) = 3 AND {is_number("fields[1]")} AND {is_number("fields[2]")}
           AND regexp_full_match(fields[3], '[+-]?[0-9]+')
           AND try_cast(fields[3] AS INTEGER) IS NOT NULL AS well_formed
FROM (SELECT *, string_split(rtrim(line, ','), ',') AS fields FROM labeled_lines)
"""

PARSED_POINT_LINES = f"""
SELECT line_id, file_name, line, [try_cast(field AS DOUBLE) FOR field IN fields] AS features,
       len(fields) = 5 AND list_bool_and([{is_number("field")} FOR field IN fields])
           AS well_formed
FROM (SELECT *, string_split(rtrim(line, ' '), ' ') AS fields FROM point_lines)
"""

INPUT_FILE_AUDIT = f"""
SELECT table_name, file_name, count(*) AS n_lines, count(DISTINCT line) AS n_distinct,
       count(*) FILTER (line = '') AS n_empty,
       count(*) FILTER (NOT well_formed) AS n_malformed,
       min(line_id) FILTER (NOT well_formed) AS first_bad_line_id
FROM (
    SELECT 'review_lines' AS table_name, * FROM ({PARSED_REVIEW_LINES})
    UNION ALL BY NAME SELECT 'labeled_lines' AS table_name, * FROM ({PARSED_LABELED_LINES})
    UNION ALL BY NAME SELECT 'point_lines' AS table_name, * FROM ({PARSED_POINT_LINES})
)
GROUP BY table_name, file_name
"""
