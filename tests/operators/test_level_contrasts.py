import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabsift.operators.level_contrasts import (
    contrast_levels,
    student_t_p_value,
    with_false_discovery_rates,
)
from tabsift.plans.snapshot_analysis_sql import PROPERTY_CLEAN
from tabsift.plans.snapshot_models import CONTRASTED_COLUMNS, property_error_drivers
from tabsift.plans.snapshot_sql import PROPERTY_SNAPSHOT
from tabsift.runtime import create_small_dataframe

NODES, NODE_WEIGHTS = np.polynomial.legendre.leggauss(1000)


def integrate_t_tails(t, dof):
    """Return the two-sided p-value by numerically integrating Student's t density, with t = sqrt(dof) * sinh(u)."""
    upper = math.asinh(abs(t) / math.sqrt(dof))
    area = (
        upper
        / 2
        * NODE_WEIGHTS
        @ np.exp(-dof * np.log(np.cosh((NODES + 1) * upper / 2)))
    )
    return 1 - 2 * area * math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(math.pi)


def reference_adjusted_p_values(p_values):
    sorted_p_values = sorted(p_values)
    scaled_p_values = [
        p * len(sorted_p_values) / rank for rank, p in enumerate(sorted_p_values, 1)
    ]
    return [min(scaled_p_values[sorted_p_values.index(p) :]) for p in p_values]


def reference_contrasts(pdf, columns, measure):
    rows = []
    for name in columns:
        for level in pdf[name].dropna().unique():
            group = pdf[measure][pdf[name] == level]
            rest = pdf[measure][pdf[name] != level]
            t = p = np.nan
            if min(group.nunique(), rest.nunique()) > 1:
                a = group.var() / len(group)
                b = rest.var() / len(rest)
                t = (group.mean() - rest.mean()) / math.sqrt(a + b)
                p = integrate_t_tails(
                    t, (a + b) ** 2 / (a**2 / (len(group) - 1) + b**2 / (len(rest) - 1))
                )
            rows.append((name, level, len(group), group.mean(), rest.mean(), t, p))
    report = pd.DataFrame(
        rows, columns=["name", "value", "rows", "mean", "rest", "t", "p"]
    )
    report.loc[report.p.notna(), "adjusted"] = reference_adjusted_p_values(
        report.p.dropna().tolist()
    )
    return report.sort_values(["name", "value"])


def assert_same_contrasts(actual, expected):
    actual = actual.toPandas().sort_values(["column_name", "value_text"])
    assert (
        actual.iloc[:, :3].to_numpy().tolist()
        == expected.iloc[:, :3].to_numpy().tolist()
    )
    expected_stats = pytest.approx(
        expected.iloc[:, 3:].to_numpy(float), rel=1e-7, abs=1e-9, nan_ok=True
    )
    assert actual.iloc[:, 3:].to_numpy(float) == expected_stats


def test_student_t_p_values_match_closed_forms(spark):
    t_values = [0.0, 1e-6, -0.7, 2.9, 3.0, 6.0, -30.0]
    cases = [(t, 1.0, 1 - 2 * math.atan(abs(t)) / math.pi) for t in t_values]
    cases += [(t, 2.0, 1 - abs(t) / math.sqrt(2 + t * t)) for t in t_values]
    cases += [(t, 1e8, math.erfc(abs(t) / math.sqrt(2))) for t in t_values[:5]] + [
        (1e200, 3.0, 0.0)
    ]
    df = create_small_dataframe(
        spark, [*cases, (None, 3.0, None)], "t double, freedom double, expected double"
    )
    *actual, null_result = [
        p
        for (p,) in df.select(student_t_p_value(F.col("t"), F.col("freedom"))).collect()
    ]
    assert (
        actual == pytest.approx([expected for *_, expected in cases], rel=1e-6)
        and null_result is None
    )


def test_adjusted_p_values_across_blocks_with_ties_and_nulls(
    spark, monkeypatch, uncoalesced
):
    monkeypatch.setattr("tabsift.operators.level_contrasts.BLOCK_RANKS", 16)
    p_values = (np.random.default_rng(0).random(300) ** 1.2).round(2).tolist()
    df = create_small_dataframe(spark, enumerate([*p_values, None]), "id int, p double")
    actual = [
        row.q for row in sorted(with_false_discovery_rates(df, "p", "q").collect())
    ]
    assert actual == pytest.approx([*reference_adjusted_p_values(p_values), None])


def test_contrasts_handle_small_constant_and_empty_groups(spark, monkeypatch):
    monkeypatch.setattr("tabsift.operators.level_contrasts.LEVEL_PARTS", 3)
    values = 1e4 + np.random.default_rng(0).normal(size=400)
    values[:4] = [1e4 + 1, 1e4 + 1, 1e4 + 1.001, 1e4 - 3]
    pdf = pd.DataFrame(
        {
            "y": values,
            "many": [f"v{n % 23}" for n in range(400)],
            "alone": "all",
            "empty": None,
        }
    )
    pdf["constant_rest"] = ["x", None, *["most"] * 398]
    pdf["tiny_rest"] = ["a", "a", "A", *["most"] * 397]
    schema = ", ".join(["y double", *(f"{name} string" for name in pdf.columns[1:])])
    df = create_small_dataframe(
        spark, [*pdf.itertuples(index=False), (math.inf, *["ignored"] * 5)], schema
    )
    columns = list(pdf.columns[1:])
    assert_same_contrasts(
        contrast_levels(df, columns, "y"), reference_contrasts(pdf, columns, "y")
    )


def test_property_error_drivers_match_reference(spark, awkward):
    string_casts = ", ".join(
        f"{name}::VARCHAR AS {name}" for name in CONTRASTED_COLUMNS
    )
    attributes_sql = f"SELECT DISTINCT id, {string_casts} FROM ({PROPERTY_SNAPSHOT})"
    pdf = awkward.frame(
        f"FROM (SELECT id, logerror FROM ({PROPERTY_CLEAN})) JOIN ({attributes_sql}) USING (id)"
    )
    expected = reference_contrasts(pdf, CONTRASTED_COLUMNS, "logerror")
    assert_same_contrasts(property_error_drivers(spark, awkward.folder), expected)
