"""Reference SQL queries for :mod:`tabsift.plans.exchange`."""

from tabsift.plans.exchange import COPIED_TABLES
from tabsift.plans.shared_sql import PROPERTIES, union_all_sql

CSV_SINK = f"SELECT * FROM {PROPERTIES}"

CSV_COPY_AUDIT = union_all_sql(
    COPIED_TABLES,
    r"""SELECT '{c}' AS table_name, count(*) AS rows_written,
               count(*) FILTER (regexp_matches(line, '[\r\n]')) AS multi_line_rows,
               multi_line_rows = 0 AS is_splittable, count(*) AS rows_read, true AS is_intact
        FROM (SELECT concat(*COLUMNS(*)) AS line FROM {c})""",
)
