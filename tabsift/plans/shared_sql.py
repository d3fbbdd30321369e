"""SQL fragments shared by the reference queries."""

from tabsift.plans import catalog


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema into a mapping of column name to data type."""
    return dict(field.split() for field in schema.split(","))


def get_numeric_columns(schema: str) -> list[str]:
    """Return the names of the bigint and double columns in a flat DDL schema."""
    return [
        name
        for name, dtype in parse_column_types(schema).items()
        if dtype in ("bigint", "double")
    ]


def nan_to_null_sql(table: str, schema: str) -> str:
    """Build a subquery that replaces NaN with null in ``table``."""
    double_columns = [
        name for name, dtype in parse_column_types(schema).items() if dtype == "double"
    ]
    select_exprs = (
        f"if(isnan({name}), NULL, {name}) AS {name}" if name in double_columns else name
        for name in parse_column_types(schema)
    )
    return f"(SELECT {', '.join(select_exprs)} FROM {table})"


def union_all_sql(columns, template: str) -> str:
    """Build a UNION ALL of ``template`` rendered per column, with ``{c}`` as its name and ``{i}`` as its index."""
    return "\nUNION ALL ".join(
        f"({template.format(c=name, i=idx)})" for idx, name in enumerate(columns)
    )


def finite_values_sql(table: str, columns) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``v``, keeping only finite values."""
    casts = ", ".join(f"{name}::DOUBLE AS {name}" for name in columns)
    unpivot_sql = f"UNPIVOT (SELECT {casts} FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE v"
    return f"(SELECT * FROM ({unpivot_sql}) WHERE isfinite(v))"


def fences(table: str, column: str) -> str:
    """Build a single-row subquery with the IQR outlier bounds ``low`` and ``high`` of a column."""
    return f"""(
        SELECT q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM (SELECT quantile_cont({column}::DOUBLE, 0.25) AS q1, quantile_cont({column}::DOUBLE, 0.75) AS q3
              FROM {table} WHERE isfinite({column}::DOUBLE)))"""


def min_max_scale_sql(column: str, fit_condition: str = "true") -> str:
    """Build a min-max scaling expression fitted on the finite values in rows matching ``fit_condition``."""
    value_expr = f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"
    min_expr, max_expr = (
        f"{agg_func}({value_expr}) FILTER ({fit_condition}) OVER ()"
        for agg_func in ("min", "max")
    )
    return (
        f"({value_expr} - {min_expr}) / coalesce(nullif({max_expr} - {min_expr}, 0), 1)"
    )


def summary_report_sql(table: str, schema: str) -> str:
    """Build the long-format summary report query. The table must not contain NaN."""
    column_types = parse_column_types(schema)
    string_columns = [name for name, dtype in column_types.items() if dtype == "string"]
    nulls_template = """SELECT 'nulls', '{c}', unnest(['present', 'missing', 'percent']),
        unnest([count({c}), count(*) - count({c}), 100.0 * (count(*) - count({c})) / nullif(count(*), 0)]) FROM t"""
    describe_template = """SELECT 'describe', '{c}', unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']),
        unnest([count(v), avg(v), stddev_samp(v), min(v),
                quantile_cont(v, 0.25), quantile_cont(v, 0.5), quantile_cont(v, 0.75), max(v)])
        FROM (SELECT {c}::DOUBLE AS v FROM t) WHERE isfinite(v)"""
    return f"""
WITH t AS MATERIALIZED (SELECT * FROM {table})
SELECT 'shape' AS section, '' AS column_name, 'rows' AS item, count(*)::DOUBLE AS figure FROM t
UNION ALL SELECT 'shape', '', 'columns', {len(column_types)}
UNION ALL {union_all_sql(column_types, nulls_template)}
UNION ALL {union_all_sql(get_numeric_columns(schema), describe_template)}
UNION ALL (SELECT 'row_nulls', '', ({" + ".join(f"({name} IS NULL)::INT" for name in column_types)})::VARCHAR, count(*)
           FROM t GROUP BY 3)
UNION ALL {union_all_sql(string_columns, "SELECT 'value_counts', '{c}', {c}, count(*) FROM t WHERE {c} IS NOT NULL GROUP BY {c}")}
"""


PROPERTY_COLUMNS = parse_column_types(catalog.PROPERTY_SCHEMA)
PROPERTY_NUMERIC_COLUMNS = get_numeric_columns(catalog.PROPERTY_SCHEMA)
PROPERTIES = nan_to_null_sql(catalog.PROPERTIES, catalog.PROPERTY_SCHEMA)
TRANSACTIONS = nan_to_null_sql(catalog.TRANSACTIONS, catalog.TRANSACTION_SCHEMA)
PROPERTY_FINITE_VALUES = finite_values_sql(catalog.PROPERTIES, PROPERTY_NUMERIC_COLUMNS)
COUNTY = (
    "CASE fips WHEN 6037 THEN 'LA' WHEN 6059 THEN 'Orange' WHEN 6111 THEN 'Ventura' END"
)

SEGMENT_NAMES = "['young_ballers', 'old_poor', 'young_spending_above', 'frugal']"
SCORED_CUSTOMERS = f"""(
    SELECT * EXCLUDE (distances), list_min(distances) AS squared_distance,
           CASE WHEN squared_distance IS NOT NULL THEN list_position(distances, squared_distance) - 1 END AS cluster,
           {SEGMENT_NAMES}[cluster + 1] AS segment
    FROM (SELECT *, [pow(2 * (age - c[1]), 2) + pow(annual_income - c[2], 2) + pow(spending_score - c[3], 2)
                     FOR c IN [[32, 88, 80], [58, 44, 38], [25, 34, 68], [46, 92, 18]]] AS distances
          FROM mall_customers))"""
SEGMENTED_CUSTOMERS = f"(SELECT * FROM {SCORED_CUSTOMERS} WHERE segment IS NOT NULL)"
