"""Reference SQL (DuckDB dialect, its own JSON functions) for the review-feed jobs."""

from __future__ import annotations

_PARSED = """
p0 AS (SELECT line_no, received_at, line,
              CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN line::JSON END AS j
       FROM review_lines),
p1 AS (SELECT *,
         json_type(j, '$.helpful') AS t_helpful,
         json_type(j, '$.overall') AS t_overall,
         json_type(j, '$.unixReviewTime') AS t_time
       FROM p0),
p AS (SELECT *, CASE
         WHEN j IS NULL THEN 'not_json_object'
         WHEN coalesce(t_helpful, 'NULL') <> 'NULL' AND NOT (
              t_helpful = 'ARRAY' AND json_array_length(j, '$.helpful') >= 2
              AND list_bool_and(list_transform(json_extract(j, '$.helpful[*]'),
                                               lambda x: json_type(x) IN ('UBIGINT', 'BIGINT')))) THEN 'bad_helpful'
         WHEN coalesce(t_overall, 'NULL') <> 'NULL' AND NOT (
              t_overall IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              OR (t_overall = 'VARCHAR' AND try_cast(json_extract_string(j, '$.overall') AS DOUBLE) IS NOT NULL))
              THEN 'bad_overall'
         WHEN coalesce(t_time, 'NULL') <> 'NULL' AND NOT (
              t_time IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              OR (t_time = 'VARCHAR' AND try_cast(json_extract_string(j, '$.unixReviewTime') AS DOUBLE) IS NOT NULL))
              THEN 'bad_unix_review_time'
       END AS reason
      FROM p1),
a AS (SELECT line_no, received_at, line,
         json_extract_string(j, '$.reviewerID') AS reviewer_id,
         json_extract_string(j, '$.asin') AS asin,
         json_extract_string(j, '$.reviewerName') AS reviewer_name,
         CASE WHEN coalesce(t_helpful, 'NULL') <> 'NULL'
              THEN CAST(json_extract(j, '$.helpful') AS INTEGER[]) END AS helpful,
         json_extract_string(j, '$.reviewText') AS review_text,
         CAST(json_extract_string(j, '$.overall') AS DOUBLE) AS overall,
         json_extract_string(j, '$.summary') AS summary,
         CAST(trunc(CAST(json_extract_string(j, '$.unixReviewTime') AS DOUBLE)) AS BIGINT) AS unix_review_time,
         json_extract_string(j, '$.reviewTime') AS review_time
      FROM p WHERE reason IS NULL)
"""

QUARANTINE_REVIEW_LINES_SQL = "WITH " + _PARSED + "SELECT line_no, reason IS NULL AS accepted, reason FROM p"

LATE_REVIEW_LINES_SQL = "WITH " + _PARSED + """
SELECT line_no, reviewer_id, asin, to_timestamp(unix_review_time) AS review_ts, received_at,
       (epoch_us(received_at) - unix_review_time * 1000000) / (86400.0 * 1000000) AS lag_days
FROM a
WHERE unix_review_time IS NOT NULL AND epoch_us(received_at) - unix_review_time * 1000000 > CAST(604800 AS BIGINT) * 1000000
"""

_REVIEW_COLS = ("reviewer_id, asin, reviewer_name, helpful, review_text, overall, summary, unix_review_time, "
                "review_time")

APPEND_REVIEW_LINES_SQL = "WITH " + _PARSED + f"""
SELECT {_REVIEW_COLS} FROM reviews
UNION ALL
(SELECT {_REVIEW_COLS} FROM a EXCEPT SELECT {_REVIEW_COLS} FROM reviews)
"""

STREAMING_REVIEW_INGEST_SQL = "WITH " + _PARSED + f"""
SELECT line_no, received_at, {_REVIEW_COLS}
FROM a QUALIFY row_number() OVER (PARTITION BY line ORDER BY line_no) = 1
"""
