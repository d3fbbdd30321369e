"""Reference SQL queries for :mod:`tabsift.plans.snapshot`."""

from tabsift.plans.catalog import CODE_TABLES
from tabsift.plans.shared_sql import PROPERTIES, TRANSACTIONS

_DESCRIPTIONS = ", ".join(
    f"{description} AS {name}" for description, name in CODE_TABLES.values()
)
_LOOKUP_JOINS = " ".join(
    f"LEFT JOIN {table} USING ({table}id)" for table in CODE_TABLES
)


def _snapshot_sql(transaction_filter: str = "true") -> str:
    return f"""
SELECT p.*, logerror, transactiondate, {_DESCRIPTIONS}
FROM {PROPERTIES} p
JOIN (SELECT * FROM {TRANSACTIONS} WHERE {transaction_filter}
      QUALIFY transactiondate = max(transactiondate) OVER (PARTITION BY parcelid)) USING (parcelid)
{_LOOKUP_JOINS}
WHERE propertylandusedesc = 'Single Family Residential' AND transactiondate <= DATE '2017-12-31'
  AND latitude IS NOT NULL AND longitude IS NOT NULL
"""


PROPERTY_SNAPSHOT = _snapshot_sql()

LOOKUP_ENRICH = (
    f"SELECT id, parcelid, {_DESCRIPTIONS} FROM properties_2017 {_LOOKUP_JOINS}"
)

SNAPSHOT_FUNNEL = f"""
WITH latest AS (
    SELECT parcelid, transactiondate, count(*) AS sales FROM predictions_2017 WHERE transactiondate IS NOT NULL
    GROUP BY 1, 2 QUALIFY transactiondate = max(transactiondate) OVER (PARTITION BY parcelid)),
judged AS (
    SELECT parcelid, sales,
           CASE WHEN sales IS NULL THEN 'no_transaction'
                WHEN propertylandusedesc IS DISTINCT FROM 'Single Family Residential' THEN 'other_land_use'
                WHEN transactiondate > DATE '2017-12-31' THEN 'after_cutoff'
                WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
                ELSE 'kept' END AS outcome
    FROM {PROPERTIES} LEFT JOIN latest USING (parcelid) LEFT JOIN propertylandusetype USING (propertylandusetypeid))
SELECT outcome, count(parcelid) AS record_count, count(DISTINCT parcelid) AS parcel_count,
       coalesce(sum(sales), 0)::BIGINT AS joined_rows
FROM (SELECT unnest(['no_transaction', 'other_land_use', 'after_cutoff', 'no_coordinates', 'kept']) AS outcome)
LEFT JOIN judged USING (outcome) GROUP BY outcome
"""

LOOKUP_COVERAGE = " UNION ALL ".join(
    f"""
SELECT '{table}' AS lookup_name, coalesce(used.code, {table}id) AS code, {description} AS description,
       CASE WHEN used.code IS NULL AND {table}id IS NULL THEN 'no_code' WHEN {table}id IS NULL THEN 'unknown'
            WHEN records IS NULL THEN 'unused' WHEN {description} IS NULL THEN 'undescribed'
            ELSE 'decoded' END AS status,
       coalesce(records, 0) AS record_count
FROM (SELECT {table}id AS code, count(*) AS records FROM properties_2017 GROUP BY 1) used
FULL JOIN {table} ON used.code = {table}id"""
    for table, (description, _) in CODE_TABLES.items()
)

SNAPSHOT_MERGE = f"""
WITH old AS (SELECT id, count(*) AS n, max(transactiondate) AS day
             FROM ({_snapshot_sql("loaded_at < TIMESTAMP '2017-10-01'")}) GROUP BY id),
     new AS (SELECT id, count(*) AS n, max(transactiondate) AS day FROM ({PROPERTY_SNAPSHOT}) GROUP BY id)
SELECT id, CASE WHEN old.n IS NULL THEN 'inserted' WHEN new.n IS NULL THEN 'deleted'
                WHEN old.n <> new.n OR old.day <> new.day THEN 'updated' ELSE 'unchanged' END AS change_kind,
       coalesce(old.n, 0) AS rows_before, coalesce(new.n, 0) AS rows_after,
       old.day AS date_before, new.day AS date_after
FROM old FULL JOIN new USING (id)
"""
