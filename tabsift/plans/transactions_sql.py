"""SQL equivalents of the jobs in :mod:`tabsift.plans.transactions`."""

from tabsift.plans.shared_sql import PROPERTIES, TRANSACTIONS, fences, union_all_sql

EXACT_QUANTILES = union_all_sql(
    (0, 1, 25, 50, 75, 99, 100),
    """SELECT {c} AS percent_point, quantile_cont(logerror, {c} / 100) AS quantile_value, count(*) AS value_count
       FROM predictions_2017 WHERE isfinite(logerror)""",
)

IQR_FILTER = f"""
SELECT t.* FROM predictions_2017 t JOIN {fences("predictions_2017", "logerror")} ON low < logerror AND logerror < high
"""

UPPER_OUTLIER_DISTANCE = f"""
WITH bounds AS {fences("predictions_2017", "logerror")}
SELECT *, if(logerror IS NULL, NULL, greatest(logerror - (SELECT high FROM bounds), 0)) AS logerror_outliers
FROM {TRANSACTIONS}
"""

LATEST_DATES = """
SELECT parcelid, max(transactiondate) AS transactiondate FROM predictions_2017
WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL GROUP BY parcelid
"""

LATEST_PER_KEY = f"""
SELECT parcelid, transactiondate, logerror, loaded_at, count(*) OVER (PARTITION BY parcelid) AS tied_rows,
       row_number() OVER (PARTITION BY parcelid ORDER BY loaded_at DESC, logerror DESC NULLS LAST) = 1 AS is_chosen
FROM (SELECT * FROM {TRANSACTIONS} WHERE parcelid IS NOT NULL
      QUALIFY transactiondate = max(transactiondate) OVER (PARTITION BY parcelid))
"""

ATTACH_BY_KEY = """
SELECT parcelid, CASE WHEN transaction_count IS NULL THEN 'properties' WHEN record_count IS NULL THEN 'predictions'
                      ELSE 'both' END AS found_in,
       record_count, max_tax_value, transaction_count, mean_logerror
FROM (SELECT parcelid, count(*) AS record_count,
             max(taxvaluedollarcnt) FILTER (isfinite(taxvaluedollarcnt)) AS max_tax_value
      FROM properties_2017 GROUP BY 1)
FULL JOIN (SELECT parcelid, count(*) AS transaction_count, avg(logerror) FILTER (isfinite(logerror)) AS mean_logerror
           FROM predictions_2017 GROUP BY 1) USING (parcelid)
WHERE parcelid IS NOT NULL
"""

PARCEL_FEATURE_STORE = f"""
SELECT t.*, record_count, max_tax_value, transaction_count, mean_logerror
FROM {TRANSACTIONS} t LEFT JOIN ({ATTACH_BY_KEY}) USING (parcelid)
"""

DELINQUENT_SALES = f"""
SELECT t.*, id, fips, taxvaluedollarcnt, taxamount
FROM {TRANSACTIONS} t JOIN {PROPERTIES} USING (parcelid) WHERE taxdelinquencyflag = 'Y'
"""

PROFILE_MERGE = f"""
WITH loads AS (
    SELECT date_trunc('month', loaded_at)::DATE AS loaded, logerror, if(isfinite(logerror), logerror, NULL) AS v
    FROM {TRANSACTIONS})
SELECT load_month, count(*) FILTER (loaded = load_month) AS month_rows, count(*) AS total_rows,
       count(*) - count(logerror) AS missing_errors,
       avg(v) AS mean_logerror, stddev_samp(v) AS std_logerror, min(v) AS min_logerror, max(v) AS max_logerror
FROM (SELECT DISTINCT loaded AS load_month FROM loads) JOIN loads ON loaded <= load_month GROUP BY 1
"""

RUNNING_DISTINCT_COUNTS = union_all_sql(
    ("parcelid", "transactiondate"),
    """SELECT load_month, '{c}' AS column_name, count(*) AS month_distinct, count(*) FILTER (is_new) AS new_distinct,
              (sum(new_distinct) OVER (ORDER BY load_month))::BIGINT AS total_distinct
       FROM (SELECT load_month, load_month = min(load_month) OVER (PARTITION BY {c}) AS is_new
             FROM (SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS load_month, {c} FROM predictions_2017))
       GROUP BY load_month""",
)
