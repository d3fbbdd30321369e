"""SQL equivalents of the jobs in :mod:`tabsift.plans.segment_reports`."""

from tabsift.plans.shared_sql import (
    SCORED_CUSTOMERS,
    SEGMENT_NAMES,
    SEGMENTED_CUSTOMERS,
)

KMEANS_ASSIGN = (
    f"SELECT customer_id, cluster, segment, squared_distance FROM {SCORED_CUSTOMERS}"
)

SEGMENT_PROFILE = f"""
SELECT segment, count(customer_id) AS customer_count,
       100.0 * customer_count / nullif(sum(customer_count) OVER (), 0) AS percent_customers,
       avg(age) AS mean_age, avg(annual_income) AS mean_annual_income, avg(spending_score) AS mean_spending_score,
       avg(group_size) AS mean_group_size, coalesce(sum(squared_distance), 0) AS inertia
FROM (SELECT unnest({SEGMENT_NAMES}) AS segment) LEFT JOIN {SEGMENTED_CUSTOMERS} USING (segment) GROUP BY segment
"""

CLUSTER_SILHOUETTE = f"""
WITH members AS (
    SELECT customer_id, segment, 2 * age::HUGEINT AS x, annual_income::HUGEINT AS y, spending_score::HUGEINT AS z
    FROM {SEGMENTED_CUSTOMERS}),
sums AS (
    SELECT segment AS other, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(z) AS sz, sum(x * x + y * y + z * z) AS ss
    FROM members GROUP BY 1),
totals AS (
    SELECT customer_id, segment, other, n, n * (x * x + y * y + z * z) - 2 * (x * sx + y * sy + z * sz) + ss AS total
    FROM (SELECT *, unnest({SEGMENT_NAMES}) AS other FROM members) JOIN sums USING (other)),
scores AS (
    SELECT segment, min(total / nullif(n - 1, 0)) FILTER (other = segment) AS a,
           min(total / n) FILTER (other <> segment) AS b, coalesce((b - a) / greatest(a, b), 0) AS score
    FROM totals GROUP BY customer_id, segment)
SELECT segment, count(*) AS customer_count, avg(score) AS mean_silhouette,
       (SELECT avg(score) FROM scores) AS overall_silhouette
FROM scores GROUP BY segment
"""

CLUSTER_CENTROIDS = f"""
SELECT customer_id, age, annual_income, 'Cluster ' || cluster AS cluster_label,
       avg(age) OVER (PARTITION BY cluster) AS centroid_age,
       avg(annual_income) OVER (PARTITION BY cluster) AS centroid_annual_income
FROM {SEGMENTED_CUSTOMERS}
"""

_BIN = """least(coalesce(floor(({c} - min({c}) OVER ()) * 10 / nullif(max({c}) OVER () - min({c}) OVER (), 0)), 0),
                9)::INT"""

CLUSTER_FACETS = f"""
SELECT segment, income_bin, score_bin, count(*) AS customer_count, avg(age) AS mean_age
FROM (SELECT *, {_BIN.format(c="annual_income")} AS income_bin, {_BIN.format(c="spending_score")} AS score_bin
      FROM {SEGMENTED_CUSTOMERS})
GROUP BY ALL
"""

BOX_STATS = f"""
WITH sizes AS (SELECT segment, group_size::DOUBLE AS v FROM {SEGMENTED_CUSTOMERS} WHERE group_size IS NOT NULL),
boxes AS (
    SELECT segment, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM sizes GROUP BY 1)
SELECT segment, count(*) AS value_count, q1, median, q3,
       min(v) FILTER (inside) AS whisker_low, max(v) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count,
       coalesce(list(DISTINCT v ORDER BY v) FILTER (NOT inside), []) AS outlier_values
FROM (SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM sizes JOIN boxes USING (segment))
GROUP BY segment, q1, median, q3
"""
