"""Each raw-table profile job against its DuckDB statement, on the small
tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tabselect.plans import profiling

CASES = {
    "table_overview": profiling.TABLE_OVERVIEW_SQL,
    "null_profile": profiling.NULL_PROFILE_SQL,
    "cardinality_profile": profiling.CARDINALITY_PROFILE_SQL,
    "constant_columns": profiling.CONSTANT_COLUMNS_SQL,
    "infinity_profile": profiling.INFINITY_PROFILE_SQL,
    "duplicate_profile": profiling.DUPLICATE_PROFILE_SQL,
    "rule_violations": profiling.RULE_VIOLATIONS_SQL,
    "date_profile": profiling.DATE_PROFILE_SQL,
    "sentinel_profile": profiling.SENTINEL_PROFILE_SQL,
    "iqr_outliers": profiling.IQR_OUTLIERS_SQL,
    "numeric_profile": profiling.NUMERIC_PROFILE_SQL,
    "categorical_profile": profiling.CATEGORICAL_PROFILE_SQL,
    "year_counts": profiling.YEAR_COUNTS_SQL,
    "describe_by_class": profiling.DESCRIBE_BY_CLASS_SQL,
    "class_crosstab": profiling.CLASS_CROSSTAB_SQL,
    "class_composition": profiling.CLASS_COMPOSITION_SQL,
    "class_distribution": profiling.CLASS_DISTRIBUTION_SQL,
    "top_values": profiling.TOP_VALUES_SQL,
    "box_summary": profiling.BOX_SUMMARY_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return str(v)[:19]
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    rows = con.execute(sql).fetchall()
    return [c[0] for c in con.description], rows


@pytest.mark.parametrize("folder_fixture", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_profile_matches_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(profiling, name)(spark, folder)
    cols, expected = _duck(folder, CASES[name])
    assert df.columns == cols
    assert _rows(df.collect()) == _rows(expected)
