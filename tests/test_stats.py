"""Percentiles from value counts against numpy, on values that all differ."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabselect.operators.encode import fit_numeric
from tabselect.operators.profile import class_density, histogram, iqr_outliers, kernel_density, numeric_profile
from tabselect.operators.stats import value_range


@pytest.fixture(scope="module")
def measured(spark):
    """Columns of 20,000 different values, with nulls, NaN and infinities added."""
    draw = np.random.default_rng(7)
    columns = {
        "wide": np.exp(draw.normal(0, 20, 20_000)) * draw.choice([-1, 1], 20_000),
        "narrow": 1e9 + draw.random(20_000),
        "unit": draw.random(20_000),
    }
    rows = [tuple(map(float, r)) for r in zip(*columns.values(), strict=True)]
    rows += [(None, float("nan"), float("inf")), (0.0, None, float("-inf"))]
    columns["wide"] = np.append(columns["wide"], 0.0)
    return spark.createDataFrame(rows, "wide double, narrow double, unit double"), columns


def test_percentiles_of_different_values(measured):
    df, columns = measured
    probs = {"p01": 1, "p05": 5, "p25": 25, "p50": 50, "p75": 75, "p95": 95, "p99": 99}
    found = {r["column_name"]: r for r in numeric_profile(df).collect()}
    for name, values in columns.items():
        row = found[name]
        assert row["count"] == len(values)
        assert row["mean"] == pytest.approx(values.mean())
        assert row["std"] == pytest.approx(values.std(ddof=1), rel=1e-6)
        for label, p in probs.items():
            assert row[label] == pytest.approx(np.percentile(values, p), rel=1e-12)


def test_ranges_rise_with_the_value(spark):
    edges = [float("-inf"), -1.7e308, -3.0, -1.0, -1e-9, -5e-324, 0.0, 5e-324, 1e-9, 1.0, 1.0001, 3.0, 1.7e308, float("inf")]
    rows = spark.createDataFrame([(x,) for x in edges], "x double").select(value_range(F.col("x"))).collect()
    ranges = [r[0] for r in rows]
    assert ranges == sorted(ranges)
    assert len(set(ranges)) >= len(edges) - 1


def test_outliers_medians_and_ranges(measured):
    df, columns = measured
    values = columns["wide"]
    q1, q3 = np.percentile(values, [25, 75])
    row = iqr_outliers(df, ["wide"]).first()
    assert (row["below"], row["above"]) == ((values < q1 - 1.5 * (q3 - q1)).sum(), (values > q3 + 1.5 * (q3 - q1)).sum())
    fitted = {r["attribute"]: r for r in fit_numeric(df.drop("unit").replace(float("nan"), None), ("wide", "narrow")).collect()}
    assert fitted["wide"]["median"] == np.median(values)
    assert fitted["narrow"]["nulls"] == 2
    assert fitted["narrow"]["max"] == columns["narrow"].max()


def test_histogram_counts(measured):
    df, columns = measured
    rows = histogram(df, ["unit"], bins=10).orderBy("bin").collect()
    expected, edges = np.histogram(columns["unit"], bins=10)
    assert [r["rows"] for r in rows] == list(expected)
    assert [r["lower"] for r in rows] == pytest.approx(edges[:-1])


def test_densities_have_area_one(spark):
    rows = [("a", float(x)) for x in range(50)] + [("b", 3.5)] * 3 + [("b", 60.0), (None, 5.0), ("a", None)]
    df = spark.createDataFrame(rows, "label string, age double")
    bins = class_density(df, "age", "label", bins=5).collect()
    for label, n in (("a", 50), ("b", 4)):
        own = [r for r in bins if r["label"] == label]
        assert sum(r["rows"] for r in own) == n
        assert sum(r["density"] * (r["upper"] - r["lower"]) for r in own) == pytest.approx(1)
    curve = kernel_density(df, "age", "label", points=40).filter("grp = 'a' and k = 20").first()
    ages = np.arange(50.0)
    width = ages.std(ddof=1) * 50**-0.2
    bell = np.exp(-0.5 * ((curve["x"] - ages) / width) ** 2).sum() / (50 * width * np.sqrt(2 * np.pi))
    assert curve["density"] == pytest.approx(bell)
