"""SQL equivalents of the jobs in :mod:`tabsift.plans.property_quality`."""

from tabsift.plans.shared_sql import (
    PROPERTIES,
    PROPERTY_COLUMNS,
    PROPERTY_NUMERIC_COLUMNS,
    PROPERTY_FINITE_VALUES,
    fences,
    union_all_sql,
    min_max_scale_sql,
)

_CELL = (
    "SELECT id, {i} AS ordinal, '{c}' AS column_name, {c} IS NOT NULL AS filled FROM p"
)
_COUNT = "SELECT {i} AS ordinal, '{c}' AS column_name, count({c}) AS non_null, count(*) AS n FROM p"
_WITH_COUNTS = f"""
WITH p AS MATERIALIZED {PROPERTIES},
     cells AS ({union_all_sql(PROPERTY_COLUMNS, _CELL)}),
     counts AS ({union_all_sql(PROPERTY_COLUMNS, _COUNT)})"""

NULLS_BY_COLUMN = f"""{_WITH_COUNTS}
SELECT column_name, n - non_null AS num_rows_missing, 100.0 * (n - non_null) / nullif(n, 0) AS percent_rows_missing,
       rank() OVER (ORDER BY non_null)::INT AS missing_rank
FROM counts
"""

NULLS_BY_ROW = f"""{_WITH_COUNTS}
SELECT id, count(*) FILTER (NOT filled)::INT AS num_cols_missing, 100.0 * num_cols_missing / 30 AS percent_cols_missing,
       rank() OVER (ORDER BY num_cols_missing DESC) AS missing_rank
FROM cells GROUP BY id
"""

DROP_SPARSE_COLUMNS = f"""{_WITH_COUNTS}
SELECT column_name, non_null, round_even(0.5::DOUBLE * n, 0)::BIGINT AS threshold, non_null >= threshold AS kept,
       CASE WHEN kept THEN (row_number() OVER (PARTITION BY kept ORDER BY ordinal) - 1)::INT END AS new_ordinal
FROM counts
"""

DROP_SPARSE_ROWS = f"""{_WITH_COUNTS}
SELECT * FROM p WHERE id IN (SELECT id FROM cells WHERE filled GROUP BY id HAVING count(*) >= 22)
"""

HANDLE_MISSING = f"""{_WITH_COUNTS}
SELECT column_percent, id, count(*) FILTER (filled)::INT AS values_present, count(*)::INT AS columns_kept,
       round_even(0.75::DOUBLE * count(*), 0)::INT AS row_threshold
FROM (SELECT unnest([50, 60, 75]) AS column_percent)
JOIN counts ON non_null >= round_even(column_percent / 100 * n, 0) JOIN cells USING (column_name)
GROUP BY 1, 2 HAVING values_present >= row_threshold
"""

IQR_BOUNDS = f"""
WITH numbers AS MATERIALIZED {PROPERTY_FINITE_VALUES},
bounds AS (
    SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
           q3 + 1.5 * (q3 - q1) AS upper_bound, q1 - 1.5 * (q3 - q1) AS lower_bound
    FROM (SELECT unnest({PROPERTY_NUMERIC_COLUMNS}) AS column_name) LEFT JOIN numbers USING (column_name) GROUP BY 1)
SELECT bounds.*, count(*) FILTER (v > upper_bound) AS rows_above, count(*) FILTER (v < lower_bound) AS rows_below
FROM bounds LEFT JOIN numbers USING (column_name) GROUP BY ALL
"""

_DISTANCES = ", ".join(
    f"""CASE WHEN {name} IS NOT NULL
        THEN greatest({name} - (SELECT high FROM {fences("properties_2017", name)}), 0) END AS {name}_outliers"""
    for name in PROPERTY_NUMERIC_COLUMNS
)

UPPER_OUTLIER_COLUMNS = f"SELECT id, {_DISTANCES} FROM {PROPERTIES}"

MINMAX_COLUMNS = f"""
SELECT id, fips, assessmentyear,
       {min_max_scale_sql("p.calculatedfinishedsquarefeet")} AS calculatedfinishedsquarefeet,
       {min_max_scale_sql("p.lotsizesquarefeet")} AS lotsizesquarefeet,
       {min_max_scale_sql("p.longitude")} AS longitude, {min_max_scale_sql("p.poolcnt")} AS poolcnt
FROM properties_2017 p
"""
