"""Measure how much data is dropped when cleaning a table with different thresholds."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.functions.values import finite_or_null, nan_to_null_sql
from tabsift.operators.columns import select_columns
from tabsift.operators.missing import (
    MIN_COLUMN_COMPLETENESS,
    MIN_ROW_COMPLETENESS,
    Completeness,
    drop_sparse_rows,
)
from tabsift.operators.outliers import IQR_MULTIPLIER, Fences, fit_fences
from tabsift.runtime import run_in_parallel


class CleaningThresholds(NamedTuple):
    """The IQR multiplier for outlier fences, and the minimum completeness of columns and rows."""

    multiplier: float = IQR_MULTIPLIER
    column_share: float = MIN_COLUMN_COMPLETENESS
    row_share: float = MIN_ROW_COMPLETENESS


@dataclass(frozen=True)
class CleaningOutcome:
    """Result of one setting: its ``fences``, row counts per :meth:`Fences.verdict`, and cleaned table (``kept``)."""

    fences: Fences
    verdicts: Counter[str]
    kept: DataFrame


def audit_cleaning(
    df: DataFrame, screen: str, settings: Sequence[CleaningThresholds]
) -> list[CleaningOutcome]:
    """Clean ``df`` with each setting. Infinite values in the ``screen`` column are treated as missing.

    Quartiles are computed once, and settings with the same multiplier share a single aggregation pass.
    """
    quartiles = fit_fences(df, screen)[screen]
    fences = {
        setting.multiplier: Fences.around(
            quartiles.q1, quartiles.q3, setting.multiplier
        )
        for setting in settings
    }
    count_tasks = [
        partial(_count_by_verdict, df, screen, fence) for fence in fences.values()
    ]
    counts = dict(
        zip(fences, run_in_parallel(df.sparkSession, count_tasks), strict=True)
    )
    outcomes = []
    for multiplier, column_share, row_share in settings:
        inlier_stats = counts[multiplier].get(
            "kept", Completeness(0, dict.fromkeys(df.columns, 0))
        )
        dense = select_columns(
            df.filter(fences[multiplier].contain(screen)),
            inlier_stats.dense_columns(column_share),
        )
        verdict_counts = Counter(
            {verdict: stats.rows for verdict, stats in counts[multiplier].items()}
        )
        outcomes.append(
            CleaningOutcome(
                fences[multiplier], verdict_counts, drop_sparse_rows(dense, row_share)
            )
        )
    return outcomes


def _count_by_verdict(
    df: DataFrame, screen: str, fences: Fences
) -> dict[str, Completeness]:
    non_null_counts = F.expr(
        f"array({', '.join(f'count({nan_to_null_sql(field)})' for field in df.schema)})"
    )
    stats = (
        df.withColumn(screen, finite_or_null(screen))
        .groupBy(fences.verdict(screen))
        .agg(F.count("*"), non_null_counts)
    )
    return {
        verdict: Completeness(rows, dict(zip(df.columns, counts)))
        for verdict, rows, counts in stats.collect()
    }
