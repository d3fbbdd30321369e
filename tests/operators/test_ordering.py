from itertools import accumulate

import pandas as pd

from tabsift.operators.ordering import (
    head,
    running_total,
    sort_descending,
    write_ranked,
)
from tabsift.runtime import create_small_dataframe
from tests.checks import NAN, get_executed_plan


def test_head_avoids_full_sort(spark):
    head_df = head(spark.range(100).selectExpr("-id AS k"), "k", 2)
    assert [row.k for row in head_df.collect()] == [-99, -98]
    assert "TakeOrderedAndProject" in get_executed_plan(head_df)


def test_missing_values_sort_last(spark):
    df = create_small_dataframe(
        spark, enumerate([NAN, 1.0, None, 2.0]), "k int, v double"
    )
    assert [row.k for row in sort_descending(df, "v", "k").collect()] == [3, 1, 0, 2]


def test_sort_positions_match_row_order_in_written_files(spark, uncoalesced, tmp_path):
    df = spark.range(5000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0.5D WHEN 1 THEN sin(id) END AS v"
    )
    ranked = (
        write_ranked(df, "v", "id", str(tmp_path / "sorted"))
        .toPandas()
        .sort_values("sort_position")
    )
    files = sorted((tmp_path / "sorted").glob("part-*"))
    stored = pd.concat(map(pd.read_parquet, files))
    assert len(files) == 8
    assert list(ranked.id) == list(stored.id) and list(ranked.sort_position) == list(
        range(1, 5001)
    )
    assert list(ranked.value_rank) == list(
        stored.v.rank(method="min", ascending=False, na_option="bottom")
    )
    assert ranked.value_rank.is_monotonic_increasing


def test_running_totals_carry_over_between_partitions(spark, uncoalesced):
    totals = running_total(
        spark.range(3000).selectExpr("id", "id % 7 AS amount"), "id", "amount", "total"
    )
    assert [row.total for row in sorted(totals.collect())] == list(
        accumulate(n % 7 for n in range(3000))
    )
    assert "SinglePartition" not in get_executed_plan(totals)
