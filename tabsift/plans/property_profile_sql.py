"""SQL equivalents of the jobs in :mod:`tabsift.plans.property_profile`."""

from tabsift.plans import catalog
from tabsift.plans.shared_sql import (
    COUNTY,
    PROPERTIES,
    PROPERTY_COLUMNS,
    PROPERTY_NUMERIC_COLUMNS,
    PROPERTY_FINITE_VALUES,
    parse_column_types,
    union_all_sql,
    nan_to_null_sql,
)

_TEXTS = [name for name, dtype in PROPERTY_COLUMNS.items() if dtype == "string"]
_SCHEMAS = {
    catalog.PROPERTIES: catalog.PROPERTY_SCHEMA,
    catalog.TRANSACTIONS: catalog.TRANSACTION_SCHEMA,
    catalog.CUSTOMERS: catalog.CUSTOMER_SCHEMA,
}

HEAD_ROWS = f"SELECT * FROM {PROPERTIES} ORDER BY id LIMIT 5"

COLUMN_INFO = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal,
       '{dtype.removesuffix("_ntz")}' AS data_type,
       data_type = 'string' AS is_categorical, data_type IN ('bigint', 'double') AS is_number,
       count({name}) AS non_null, count(*) AS row_count, {len(parse_column_types(schema))} AS column_count
FROM {nan_to_null_sql(table, schema)}"""
    for table, schema in _SCHEMAS.items()
    for ordinal, (name, dtype) in enumerate(parse_column_types(schema).items())
)

DESCRIBE_NUMERIC = f"""
SELECT column_name, count(v) AS value_count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM (SELECT unnest({PROPERTY_NUMERIC_COLUMNS}) AS column_name) LEFT JOIN {PROPERTY_FINITE_VALUES} USING (column_name)
GROUP BY column_name
"""

_AS_TEXT = (
    "SELECT '{c}' AS column_name, {c}::VARCHAR AS value_text FROM properties_2017"
)

VALUE_COUNTS = f"""
SELECT column_name, value_text, count(*) AS frequency,
       rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS frequency_rank
FROM ({union_all_sql([*_TEXTS, "propertylandusetypeid"], _AS_TEXT)}) WHERE value_text IS NOT NULL GROUP BY 1, 2
"""

_DISTINCT = """SELECT '{c}' AS column_name, count({c}) < count(*) AS has_missing,
                      count(DISTINCT {c}) + has_missing::INT AS distinct_count FROM p"""

COLUMN_ROLES = f"""
WITH p AS {PROPERTIES}
SELECT *, CASE WHEN column_name IN {_TEXTS} OR distinct_count < 4 THEN 'categorical' ELSE 'numeric' END AS column_role
FROM ({union_all_sql(PROPERTY_COLUMNS, _DISTINCT)})
"""

_CUSTOMER_TEXTS = union_all_sql(
    ("gender", "transportation", "hair_color"),
    "SELECT DISTINCT 'mall_customers', '{c}', {c} FROM mall_customers",
)

DISTINCT_VALUES = f"""
SELECT DISTINCT 'flowers' AS table_name, 'species' AS column_name, species AS value_text FROM flowers
UNION ALL {_CUSTOMER_TEXTS}
"""

COUNTY_COUNTS = f"SELECT fips, {COUNTY} AS county, count(*) AS record_count FROM properties_2017 GROUP BY fips"

ZERO_COUNTS = union_all_sql(
    catalog.NONZERO_COLUMNS,
    "SELECT '{c}' AS column_name, count(*) FILTER ({c} = 0) AS zero_rows, count(*) AS row_count FROM properties_2017",
)

HISTOGRAM = f"""
WITH numbers AS MATERIALIZED {PROPERTY_FINITE_VALUES},
spread AS (
    SELECT column_name, count(*) AS n, min(v) AS smallest, max(v) AS largest,
           quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
    FROM numbers GROUP BY 1),
axes AS (
    SELECT column_name, smallest - if(smallest = largest, 0.5, 0) AS lo, largest + if(smallest = largest, 0.5, 0) AS hi,
           if(smallest = largest, 1, ceil(greatest(log2(n) + 1,
              least((largest - smallest) * cbrt(n) / (2 * nullif(iqr, 0)), 2 * sqrt(n)))))::INT AS bins
    FROM spread),
counts AS (
    SELECT column_name, least(floor((v - lo) * bins / (hi - lo)), bins - 1)::INT AS bin, count(*) AS n
    FROM numbers JOIN axes USING (column_name) GROUP BY 1, 2)
SELECT column_name, bin, lo + bin * (hi - lo) / bins AS lower_edge, lo + (bin + 1) * (hi - lo) / bins AS upper_edge,
       coalesce(n, 0) AS frequency
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM axes) LEFT JOIN counts USING (column_name, bin)
"""

_BINNED = """SELECT id, {i} AS place, '{c}' AS name,
    least(coalesce(floor(({c} - min({c}) OVER ()) * 20 / nullif(max({c}) OVER () - min({c}) OVER (), 0)), 0),
          19)::INT AS bin
    FROM properties_2017 WHERE isfinite({c})"""

PAIR_GRID = f"""
WITH binned AS MATERIALIZED ({union_all_sql(catalog.MAIN_MEASURES, _BINNED)})
SELECT x.name AS column_x, y.name AS column_y, x.bin AS bin_x, y.bin AS bin_y, count(*) AS frequency
FROM binned x JOIN binned y ON x.id = y.id AND x.place <= y.place GROUP BY ALL
"""

SORT_ROWS = f"""
SELECT id, taxvaluedollarcnt, rank() OVER (ORDER BY taxvaluedollarcnt DESC NULLS LAST) AS value_rank,
       row_number() OVER (ORDER BY taxvaluedollarcnt DESC NULLS LAST, id) AS sort_position
FROM {PROPERTIES}
"""

APPROX_FREQUENT_VALUES = f"""
SELECT column_name, value_text, count(*) AS frequency_estimate,
       sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS value_count
FROM ({union_all_sql(["regionidzip", "propertyzoningdesc"], _AS_TEXT)}
      UNION ALL SELECT 'parcelid', parcelid::VARCHAR FROM predictions_2017)
WHERE value_text IS NOT NULL GROUP BY 1, 2 QUALIFY frequency_estimate * 200 >= value_count
"""
