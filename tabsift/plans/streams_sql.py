"""Batch SQL equivalents of the final outputs of :mod:`tabsift.plans.streams`."""

from tabsift.plans.points_sql import CSV_SCAN
from tabsift.plans.shared_sql import (
    COUNTY,
    SCORED_CUSTOMERS,
    TRANSACTIONS,
    fences,
    union_all_sql,
)
from tabsift.plans.snapshot_sql import PROPERTY_SNAPSHOT

STREAM_PROPERTY_SNAPSHOT = f"""
SELECT id, parcelid, fips, logerror, transactiondate, heating, ac_type FROM ({PROPERTY_SNAPSHOT})
"""

_DAILY_NULLS = """SELECT loaded_at::DATE AS load_date, '{c}' AS column_name, count(*) AS row_count,
                         count(*) - count({c}) AS num_rows_missing FROM t GROUP BY 1"""

STREAM_NULL_MONITOR = f"""
WITH t AS {TRANSACTIONS}
SELECT *, 100.0 * num_rows_missing / row_count AS percent_rows_missing
FROM ({union_all_sql(("parcelid", "logerror", "transactiondate"), _DAILY_NULLS)})
"""

STREAM_OUTLIER_SCREEN = f"""
WITH bounds AS {fences("(SELECT * FROM predictions_2017 WHERE loaded_at < TIMESTAMP '2017-07-01')", "logerror")}
SELECT loaded_at::DATE AS load_date,
       CASE WHEN logerror IS NULL THEN 'missing' WHEN (SELECT low FROM bounds) IS NULL THEN 'unscreened'
            WHEN logerror <= (SELECT low FROM bounds) THEN 'low' WHEN logerror >= (SELECT high FROM bounds) THEN 'high'
            ELSE 'kept' END AS verdict,
       count(*) AS row_count
FROM {TRANSACTIONS} WHERE loaded_at >= TIMESTAMP '2017-07-01' GROUP BY 1, 2
"""

STREAM_COUNTY_ERRORS = f"""
SELECT coalesce({COUNTY}, 'unknown') AS county, date_trunc('month', transactiondate)::DATE AS transaction_month,
       count(*) AS transaction_count, count(*) FILTER (loaded_at::DATE - transactiondate > 7) AS late_count,
       avg(logerror) FILTER (isfinite(logerror)) AS mean_logerror,
       avg(abs(logerror)) FILTER (isfinite(logerror)) AS mean_abs_logerror
FROM predictions_2017
LEFT JOIN (SELECT parcelid, fips FROM properties_2017
           QUALIFY id = max(id) OVER (PARTITION BY parcelid)) USING (parcelid)
WHERE transactiondate IS NOT NULL GROUP BY 1, 2
"""

STREAM_POINT_FILES = f"""
SELECT file_name, count(*) FILTER (status = 'ok') AS ok_lines, count(*) FILTER (status = 'missing') AS missing_lines,
       count(*) FILTER (status = 'invalid') AS invalid_lines, count(*) FILTER (status = 'malformed') AS malformed_lines,
       min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
FROM (SELECT DISTINCT file_name FROM point_lines) LEFT JOIN ({CSV_SCAN}) USING (file_name) GROUP BY 1
"""

STREAM_SEGMENT_ASSIGN = f"""
SELECT date_trunc('month', loaded_at)::DATE AS load_month, coalesce(segment, 'unassigned') AS segment,
       count(*) AS customer_count, avg(squared_distance) AS mean_squared_distance
FROM {SCORED_CUSTOMERS} GROUP BY 1, 2
"""
