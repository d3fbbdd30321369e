"""Reference SQL queries for :mod:`tabsift.plans.customer_preparation`."""

from tabsift.plans import catalog
from tabsift.plans.shared_sql import (
    fences,
    union_all_sql,
    min_max_scale_sql,
    summary_report_sql,
)

_TEXT_CELLS = union_all_sql(
    ("gender", "transportation", "hair_color"),
    """SELECT customer_id, loaded_at, {i} AS place, '{c}' AS name, {c} AS level
       FROM mall_customers WHERE {c} IS NOT NULL""",
)

CUSTOMER_CACHED_EXTRACT = """
SELECT 1 AS run_no, 'source' AS served_from, * FROM mall_customers UNION ALL SELECT 2, 'copy', * FROM mall_customers
"""

CUSTOMER_SUMMARY = summary_report_sql(catalog.CUSTOMERS, catalog.CUSTOMER_SCHEMA)

ONE_HOT_APPEND = """
SELECT *, [(hair_color IS NOT DISTINCT FROM level)::INT FOR level IN indicator_names] AS indicator_values
FROM (SELECT customer_id, hair_color,
             (SELECT coalesce(list_sort(list_distinct(list(hair_color)))[2:], [])
              FROM mall_customers) AS indicator_names
      FROM mall_customers)
"""

ONE_HOT_REPLACE = f"""
WITH cells AS ({_TEXT_CELLS}),
indicators AS (
    SELECT place, level, (row_number() OVER (ORDER BY place, level) - 1)::INT AS ordinal FROM cells GROUP BY 1, 2)
SELECT customer_id, (SELECT count(*) FROM indicators)::INT AS indicator_count,
       coalesce(list(name || '_' || level ORDER BY ordinal) FILTER (ordinal IS NOT NULL), []) AS set_names,
       coalesce(list(ordinal ORDER BY ordinal) FILTER (ordinal IS NOT NULL), []) AS set_ordinals
FROM mall_customers LEFT JOIN (cells JOIN indicators USING (place, level)) USING (customer_id) GROUP BY customer_id
"""

MINMAX_TRAIN_FIT = f"""
SELECT customer_id, split, {min_max_scale_sql("age", "split = 'train'")} AS age_scaled,
       {min_max_scale_sql("annual_income", "split = 'train'")} AS annual_income_scaled,
       {min_max_scale_sql("spending_score", "split = 'train'")} AS spending_score_scaled
FROM (SELECT *, CASE WHEN loaded_at < TIMESTAMP '2017-08-01' THEN 'train'
                     WHEN loaded_at < TIMESTAMP '2017-10-15' THEN 'validate' ELSE 'test' END AS split
      FROM mall_customers)
"""

_IS_HISTORY = "loaded_at < TIMESTAMP '2017-10-01'"

SAVED_PREPARATION_APPLY = f"""
WITH cells AS ({_TEXT_CELLS}),
known AS (
    SELECT place, level, row_number() OVER (PARTITION BY place ORDER BY level) AS number
    FROM cells WHERE {_IS_HISTORY} GROUP BY 1, 2),
texts AS (
    SELECT customer_id, string_agg(name || '=' || level, '|' ORDER BY place) FILTER (number > 1) AS indicators,
           string_agg(name || '=' || level, '|' ORDER BY place) FILTER (number IS NULL) AS unseen
    FROM cells LEFT JOIN known USING (place, level) GROUP BY 1),
scaled AS (
    SELECT *, {min_max_scale_sql("age", _IS_HISTORY)} AS age_scaled,
           {min_max_scale_sql("annual_income", _IS_HISTORY)} AS annual_income_scaled
    FROM mall_customers),
bounds AS {fences(f"(SELECT * FROM mall_customers WHERE {_IS_HISTORY})", "annual_income")}
SELECT customer_id,
       annual_income <= (SELECT low FROM bounds) OR annual_income >= (SELECT high FROM bounds) AS income_outlier,
       age_scaled, annual_income_scaled, coalesce(indicators, '') AS indicators, coalesce(unseen, '') AS unseen_levels
FROM scaled LEFT JOIN texts USING (customer_id) WHERE NOT {_IS_HISTORY}
"""
