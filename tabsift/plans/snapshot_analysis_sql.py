"""Reference SQL queries for :mod:`tabsift.plans.snapshot_analysis`.

Dropping sparse columns makes the schema data-dependent, so these queries unpivot to one row per cell.
"""

from tabsift.plans.shared_sql import (
    COUNTY,
    parse_column_types,
    fences,
    union_all_sql,
    get_numeric_columns,
    summary_report_sql,
)
from tabsift.plans.snapshot import SNAPSHOT_SCHEMA
from tabsift.plans.snapshot_sql import PROPERTY_SNAPSHOT

_NUMERIC_COLUMNS = get_numeric_columns(SNAPSHOT_SCHEMA)
_NON_NUMERIC_COLUMNS = [
    name for name in parse_column_types(SNAPSHOT_SCHEMA) if name not in _NUMERIC_COLUMNS
]
_NUMERIC_CELL_TEMPLATE = """SELECT row_id, '{c}' AS name, true AS is_number, {c} IS NOT NULL AS filled, {c}::DOUBLE AS v
                  FROM numbered"""
_NON_NUMERIC_CELL_TEMPLATE = (
    "SELECT row_id, '{c}', false, {c} IS NOT NULL, NULL FROM numbered"
)
_UNPIVOTED_CELLS = f"{union_all_sql(_NUMERIC_COLUMNS, _NUMERIC_CELL_TEMPLATE)} UNION ALL {union_all_sql(_NON_NUMERIC_COLUMNS, _NON_NUMERIC_CELL_TEMPLATE)}"


def _drop_sparse_sql(
    cells_table: str, min_column_completeness: float, min_row_completeness: float
) -> str:
    def build_predicate(partition_key: str, min_completeness: float) -> str:
        window = f"OVER (PARTITION BY {partition_key})"
        return f"sum(filled::INT) {window} >= round_even({min_completeness}::DOUBLE * count(*) {window}, 0)"

    dense_columns_sql = f"SELECT * FROM {cells_table} QUALIFY {build_predicate('name', min_column_completeness)}"
    return f"SELECT * FROM ({dense_columns_sql}) QUALIFY {build_predicate('row_id', min_row_completeness)}"


PROPERTY_CLEAN = f"""
WITH snapshot AS MATERIALIZED ({PROPERTY_SNAPSHOT}),
numbered AS MATERIALIZED (
    SELECT snapshot.*, row_number() OVER () AS row_id
    FROM snapshot JOIN {fences("snapshot", "logerror")} ON low < logerror AND logerror < high),
cells AS ({_UNPIVOTED_CELLS}),
kept AS MATERIALIZED ({_drop_sparse_sql("cells", 0.5, 0.75)})
SELECT id, logerror, transactiondate, {COUNTY} AS fips,
       (numbered.fips IS NOT DISTINCT FROM 6059)::INT AS fips_orange,
       (numbered.fips IS NOT DISTINCT FROM 6111)::INT AS fips_ventura,
       (SELECT string_agg(DISTINCT name, ',' ORDER BY name) FROM kept WHERE name NOT IN
            ('id', 'parcelid', 'buildingqualitytypeid', 'heatingorsystemtypeid', 'propertylandusetypeid')
       ) AS kept_columns
FROM numbered WHERE row_id IN (SELECT row_id FROM kept)
"""

PROPERTY_WRANGLE = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({PROPERTY_SNAPSHOT})),
cells AS ({_UNPIVOTED_CELLS}),
pruned AS MATERIALIZED ({_drop_sparse_sql("cells", 0.6, 0.75)}),
quartiles AS (
    SELECT name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
    FROM pruned WHERE isfinite(v) GROUP BY name),
wide AS (
    SELECT row_id, name, filled, v FROM pruned
    UNION ALL
    SELECT row_id, name || '_outliers', filled, CASE WHEN filled THEN greatest(v - (q3 + 1.5 * (q3 - q1)), 0) END
    FROM pruned LEFT JOIN quartiles USING (name) WHERE is_number)
SELECT name AS column_name, count(*) FILTER (NOT filled) AS num_rows_missing,
       100.0 * num_rows_missing / count(*) AS percent_rows_missing, count(*) AS row_count, max(v) AS max_value
FROM ({_drop_sparse_sql("wide", 0.75, 0.75)}) GROUP BY name
"""

PROPERTY_SUMMARY = summary_report_sql(f"({PROPERTY_SNAPSHOT})", SNAPSHOT_SCHEMA)
