"""Source datasets for end-to-end job tests."""

import duckdb
import pandas as pd

from tabsift.plans import catalog

TABLES = (
    catalog.PROPERTIES,
    catalog.TRANSACTIONS,
    catalog.CUSTOMERS,
    catalog.FLOWERS,
    catalog.POINT_LINES,
    *catalog.CODE_TABLES,
)

# Inject synthetic edge cases: skewed keys, infinities, signed zeros, adversarial strings and malformed files.
_EDGE_CASE_QUERIES = {
    catalog.PROPERTIES: r"""
        SELECT * REPLACE (
            if(id % 3 = 0, 1, parcelid) AS parcelid,
            CASE id % 97 WHEN 1 THEN 'inf' WHEN 2 THEN '-inf' ELSE taxamount END AS taxamount,
            CASE id % 89 WHEN 1 THEN 'NaN' WHEN 2 THEN 'inf' ELSE latitude END AS latitude,
            CASE id % 83 WHEN 1 THEN '-0.0' WHEN 2 THEN 'NaN' ELSE bedroomcnt END AS bedroomcnt,
            CASE WHEN id % 3 = 1 THEN 250000 WHEN id % 79 = 0 THEN 'NaN'
                 ELSE taxvaluedollarcnt END AS taxvaluedollarcnt,
            if(id % 3 = 2, 700100, regionidzip) AS regionidzip,
            NULL::DOUBLE AS garagecarcnt,
            CASE id % 101 WHEN 1 THEN e'a\r\nb\rc\n' WHEN 2 THEN '""' WHEN 3 THEN '\N' WHEN 4 THEN ' '
                          ELSE propertyzoningdesc END AS propertyzoningdesc)
        FROM properties_2017""",
    catalog.TRANSACTIONS: """
        SELECT * REPLACE (
            CASE hash(loaded_at) % 211 WHEN 1 THEN 'inf' WHEN 2 THEN '-inf' ELSE logerror END AS logerror)
        FROM predictions_2017
        UNION ALL SELECT 2, 0.125, DATE '2017-11-05', TIMESTAMP '2017-11-06' FROM range(9000)
        UNION ALL VALUES (1, 0.5, DATE '2017-02-01', TIMESTAMP '2017-02-02'),
                         (1, 0.01, DATE '2017-09-09', TIMESTAMP '2017-09-10'),
                         (1, NULL, DATE '2017-09-09', TIMESTAMP '2018-01-10'),
                         (1, 0.7, DATE '2017-03-03', TIMESTAMP '2018-02-10'),
                         (NULL, 'NaN'::DOUBLE, NULL, TIMESTAMP '2016-11-30 23:59:59.999999')""",
    catalog.CUSTOMERS: r"""
        SELECT * REPLACE (
            CASE customer_id % 173 WHEN 1 THEN '' WHEN 2 THEN 'Age' WHEN 3 THEN 'a`b, "c"' WHEN 4 THEN 'GREY'
                                   WHEN 5 THEN e'two\nlines' ELSE hair_color END AS hair_color,
            if(customer_id % 997 = 0, 400, group_size) AS group_size)
        FROM mall_customers""",
    catalog.FLOWERS: """
        SELECT * REPLACE (if(flower_id % 71 = 0, 'inf', sepal_length) AS sepal_length,
                          if(flower_id % 301 = 0, '', species) AS species)
        FROM flowers""",
    catalog.POINT_LINES: """
        SELECT * FROM point_lines
        UNION ALL VALUES (-1, 'headless', 2, '1,2'), (-2, 'header_only', 1, 'x,y'), (-3, 'no_y', 1, 'x,z'),
                         (-4, 'no_y', 2, '1,99999999999999999999'), (-5, 'twice', 1, 'X,y,x'),
                         (-6, 'twice', 2, '.5,5.,a'), (-7, 'blank', 3, ''), (-8, 'twice', 3, ' '),
                         (-9, 'twice', 4, '" 1 ",-1E-2,"a,""b"" c"')""",
}


class Dataset:
    """A directory of Parquet source tables, each registered as a DuckDB view."""

    def __init__(self, folder):
        self.folder = str(folder)
        self._connection = duckdb.connect()
        for table in TABLES:
            self.execute(f"CREATE VIEW {table} AS FROM '{self.folder}/{table}.parquet'")

    def execute(self, sql: str):
        return self._connection.execute(sql)

    def frame(self, sql: str) -> pd.DataFrame:
        return self._connection.sql(sql).to_arrow_table().to_pandas()


def write_edge_case_tables(source: Dataset, output_dir) -> Dataset:
    return _derive_dataset(
        source, output_dir, lambda table: _EDGE_CASE_QUERIES.get(table, f"FROM {table}")
    )


def write_empty_tables(source: Dataset, output_dir) -> Dataset:
    return _derive_dataset(
        source, output_dir, lambda table: f"FROM {table} WHERE false"
    )


def write_tables_with_overrides(source: Dataset, output_dir, **queries: str) -> Dataset:
    """Copy the ``source`` tables, replacing each table named in ``queries`` with its query's result on ``source``."""
    return _derive_dataset(
        source, output_dir, lambda table: queries.get(table, f"FROM {table}")
    )


def _derive_dataset(source: Dataset, output_dir, get_query) -> Dataset:
    for table in TABLES:
        source.execute(f"COPY ({get_query(table)}) TO '{output_dir}/{table}.parquet'")
    return Dataset(output_dir)
