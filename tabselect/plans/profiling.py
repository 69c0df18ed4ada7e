"""Profiling jobs over the raw registry, before any cleaning.

Each job takes ``(spark, data_dir)`` and profiles ``death_records`` as
stored: repeated rows count as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabselect.operators import profile as P
from tabselect.plans.common import cleaned_records, raw_records
from tabselect.plans.sql_text import (
    NUMERIC_COLUMNS as _NUM,
    REGISTRY_COLUMNS as _ALL,
    TEXT_COLUMNS as _TXT,
    DOUBLE_COLUMNS as _DBL,
    dmy as _dmy,
    long_numeric as _long_numeric,
    long_text as _long_text,
    q as _q,
    strip as _strip,
    value_text as _vt,
)
from tabselect.session import read_table
from tabselect.spec import REGISTRY

# Coded categories whose class make-up is reported.
CROSSTAB_COLUMNS = [
    "RACACOR", "ESTCIV", "ESC", "LOCOCOR", "ASSISTMED", "EXAME", "CIRURGIA", "NECROPSIA",
    "res_SIGLA_UF", "res_REGIAO", "ocor_SIGLA_UF", "ocor_REGIAO",
]
# Columns screened for implausible values by the interquartile rule.
IQR_COLUMNS = ["idade_obito_anos", "NUDIASOBCO"]
# Day-first date columns of the raw table.
DATE_COLUMNS = ["DTOBITO", "DTNASC"]
# High-cardinality place and facility codes.
PLACE_CODE_COLUMNS = ["NATURAL", "CODMUNNATU", "CODMUNRES", "CODMUNOCOR", "CODESTAB"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_records(spark, data_dir)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and numeric columns of the raw registry."""
    return P.table_overview(_raw(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column."""
    return P.null_profile(_raw(spark, data_dir))


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and exact distinct count per column."""
    return P.cardinality_profile(_raw(spark, data_dir))


def infinity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infinite values per numeric column."""
    return P.infinity_profile(_raw(spark, data_dir))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of repeated rows."""
    return P.duplicate_profile(_raw(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant and nearly constant columns, candidates for dropping."""
    return P.constant_columns(_raw(spark, data_dir))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible ages and births after death."""
    return P.rule_violations(_raw(spark, data_dir), REGISTRY.age, "DTNASC", "DTOBITO")


def date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed share and range of the death and birth dates."""
    return P.date_profile(_raw(spark, data_dir), DATE_COLUMNS)


def sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-informed codes per column."""
    return P.sentinel_profile(_raw(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values beyond the 1.5 IQR fences of age and the investigation interval."""
    return P.iqr_outliers(_raw(spark, data_dir), IQR_COLUMNS)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every raw column."""
    return P.describe_columns(_raw(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail percentiles, IQR and missing share of numeric columns."""
    return P.numeric_profile(_raw(spark, data_dir))


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count and missing share of text columns."""
    return P.categorical_profile(_raw(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """40-bin histograms of the numeric columns."""
    return P.histogram(_raw(spark, data_dir))


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class age histograms scaled to area one."""
    return P.class_density(_raw(spark, data_dir), REGISTRY.age, REGISTRY.label)


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of age, overall and per class."""
    return P.kernel_density(_raw(spark, data_dir), REGISTRY.age, REGISTRY.label)


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers per numeric column and for age per class."""
    raw = _raw(spark, data_dir)
    return P.box_summary(raw, P.numeric_columns(raw), REGISTRY.age, REGISTRY.label)


def year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per year of death and of birth."""
    return P.year_counts(_raw(spark, data_dir), DATE_COLUMNS)


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age statistics per class label."""
    return P.describe_by_class(_raw(spark, data_dir), REGISTRY.age, REGISTRY.label)


def class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class percentages for the 20 largest values of each coded category."""
    return P.class_crosstab(_raw(spark, data_dir), CROSSTAB_COLUMNS, REGISTRY.label, REGISTRY.classes)


def class_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class shares within every value of each coded category."""
    return P.class_composition(_raw(spark, data_dir), CROSSTAB_COLUMNS, REGISTRY.label)


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each raw column alone gives away the label of the cleaned rows."""
    columns = [c for c in _raw(spark, data_dir).columns if c != REGISTRY.label]
    roles = read_table(spark, data_dir, "column_roles").select("column_name", "role")
    audit = P.label_leakage(cleaned_records(spark, data_dir), columns, REGISTRY.label)
    return audit.join(roles, "column_name", "left").select(
        "column_name", "role", "rows", "n_values", "hits", "hit_rate", "base_rate"
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts with percent and running percent."""
    return P.class_distribution(_raw(spark, data_dir), REGISTRY.label)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most frequent values of every raw column."""
    return P.top_values(_raw(spark, data_dir))


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap distinct-count estimates for very large extracts."""
    return P.approx_cardinality_profile(_raw(spark, data_dir))


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate tail percentiles without a full sort."""
    return P.approx_numeric_profile(_raw(spark, data_dir))


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant values of the place and facility codes."""
    return P.approx_top_values(_raw(spark, data_dir), PLACE_CODE_COLUMNS)


# Equivalent DuckDB SQL over the same tables, stating what each job returns.

TABLE_OVERVIEW_SQL = (
    f"SELECT CAST(count(*) AS BIGINT) AS rows, {len(_ALL)} AS columns, {len(_NUM)} AS numeric_columns, "
    f"{len(_TXT)} AS other_columns FROM death_records"
)

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({_q(c)} IS NULL{' OR isnan(' + _q(c) + ')' if c in _DBL else ''}) AS BIGINT) AS nulls, "
    f"100.0 * count_if({_q(c)} IS NULL{' OR isnan(' + _q(c) + ')' if c in _DBL else ''}) / count(*) AS percent FROM death_records"
    for c in _ALL
)

_DISTINCT = (
    "SELECT column_name, CAST(count(DISTINCT value) AS BIGINT) AS distinct_values FROM ("
    + _long_text(_ALL)
    + ") GROUP BY column_name"
)
_TYPES = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{'double' if c in _DBL else 'bigint' if c in _NUM else 'string'}' AS data_type" for c in _ALL
)

CARDINALITY_PROFILE_SQL = (
    f"SELECT t.column_name, t.data_type, coalesce(d.distinct_values, 0) AS distinct_values "
    f"FROM ({_TYPES}) t LEFT JOIN ({_DISTINCT}) d USING (column_name)"
)

CONSTANT_COLUMNS_SQL = (
    f"SELECT column_name, distinct_values, CASE WHEN distinct_values <= 1 THEN 'constant' ELSE 'near_constant' END AS status "
    f"FROM ({CARDINALITY_PROFILE_SQL}) WHERE distinct_values <= 3"
)

INFINITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({'isinf(' + _q(c) + ')' if c in _DBL else 'false'}) AS BIGINT) AS infinities, "
    f"100.0 * count_if({'isinf(' + _q(c) + ')' if c in _DBL else 'false'}) / count(*) AS percent FROM death_records"
    for c in _NUM
)

DUPLICATE_PROFILE_SQL = (
    "SELECT CAST(n - d AS BIGINT) AS duplicate_rows, 100.0 * (n - d) / n AS percent, CAST(d AS BIGINT) AS distinct_rows "
    "FROM (SELECT (SELECT count(*) FROM death_records) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM death_records)) AS d)"
)

_AGE = "(CASE WHEN isnan(idade_obito_anos) THEN NULL ELSE idade_obito_anos END)"
RULE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, CAST(count_if(coalesce({cond}, false)) AS BIGINT) AS violations, "
    f"100.0 * count_if(coalesce({cond}, false)) / count(*) AS percent FROM death_records"
    for name, cond in [
        ("age_null", f"{_AGE} IS NULL"),
        ("age_negative", f"{_AGE} < 0"),
        ("age_above_120", f"{_AGE} > 120"),
        ("birth_after_death", f"{_dmy(_vt('DTNASC'))} > {_dmy(_vt('DTOBITO'))}"),
    ]
)

DATE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({_dmy(_vt(c))}) AS BIGINT) AS valid, "
    f"CAST(count(*) - count({_dmy(_vt(c))}) AS BIGINT) AS invalid_or_null, min({_dmy(_vt(c))}) AS min_date, "
    f"max({_dmy(_vt(c))}) AS max_date FROM death_records"
    for c in DATE_COLUMNS
)

_SENTINELS = "('', '9', '99', '999', '9999', 'IGN', 'IGNORADO', 'NAO INFORMADO')"
SENTINEL_PROFILE_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count_if(upper({_strip(_vt(c))}) IN {_SENTINELS}) AS BIGINT) AS sentinels, "
        f"100.0 * count_if(upper({_strip(_vt(c))}) IN {_SENTINELS}) / count(*) AS percent FROM death_records"
        for c in _ALL
    )
    + ") WHERE sentinels > 0"
)

IQR_OUTLIERS_SQL = (
    "WITH v AS (" + _long_numeric(tuple(IQR_COLUMNS)) + "), "
    "q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY column_name), "
    "f AS (SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q) "
    "SELECT f.column_name, q1, q3, lower_fence, upper_fence, "
    "CAST(count_if(value < lower_fence) AS BIGINT) AS below, CAST(count_if(value > upper_fence) AS BIGINT) AS above, "
    "CAST(count_if(value < lower_fence OR value > upper_fence) AS BIGINT) AS total, "
    "100.0 * count_if(value < lower_fence OR value > upper_fence) / (SELECT count(*) FROM death_records) AS percent "
    "FROM f JOIN v USING (column_name) GROUP BY ALL"
)

NUMERIC_PROFILE_SQL = (
    "WITH v AS (" + _long_numeric(_NUM) + "), "
    "s AS (SELECT column_name, CAST(count(*) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, "
    + ", ".join(f"quantile_cont(value, {p}) AS {n}" for n, p in [("p01", 0.01), ("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95), ("p99", 0.99)])
    + ", max(value) AS max FROM v GROUP BY column_name), "
    "m AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, 100.0 * count_if({_q(c)} IS NULL{' OR isnan(' + _q(c) + ')' if c in _DBL else ''}) / count(*) AS missing_percent FROM death_records"
        for c in _NUM
    ) + ") "
    "SELECT m.column_name, coalesce(s.count, 0) AS count, mean, std, min, p01, p05, p25, p50, p75, p95, p99, max, p75 - p25 AS iqr, "
    "missing_percent FROM m LEFT JOIN s USING (column_name)"
)

CATEGORICAL_PROFILE_SQL = (
    "WITH d AS (SELECT column_name, CAST(count(DISTINCT value) AS BIGINT) AS distinct_values FROM ("
    + _long_text(_TXT)
    + ") GROUP BY column_name), m AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, 100.0 * count_if({_q(c)} IS NULL) / count(*) AS missing_percent FROM death_records" for c in _TXT)
    + ") SELECT m.column_name, coalesce(distinct_values, 0) AS distinct_values, missing_percent FROM m LEFT JOIN d USING (column_name)"
)

YEAR_COUNTS_SQL = (
    "SELECT column_name, CAST(year(d) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS rows FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {_dmy(_vt(c))} AS d FROM death_records" for c in DATE_COLUMNS)
    + ") WHERE d IS NOT NULL GROUP BY ALL"
)

DESCRIBE_BY_CLASS_SQL = (
    "SELECT label_cid AS label, CAST(count(*) AS BIGINT) AS count, avg(idade_obito_anos) AS mean, stddev_samp(idade_obito_anos) AS std, "
    "min(idade_obito_anos) AS min, "
    + ", ".join(f"quantile_cont(idade_obito_anos, {p}) AS {n}" for n, p in [("p10", 0.1), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)])
    + ", max(idade_obito_anos) AS max FROM death_records "
    "WHERE label_cid IS NOT NULL AND idade_obito_anos IS NOT NULL AND NOT isnan(idade_obito_anos) GROUP BY label_cid"
)

_VALUE_LABEL = "SELECT column_name, value, label_cid FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_vt(c)} AS value, label_cid FROM death_records" for c in CROSSTAB_COLUMNS
) + ") WHERE value IS NOT NULL"

CLASS_CROSSTAB_SQL = (
    "WITH c AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS total, count(label_cid) AS labelled, "
    + ", ".join(f"count_if(label_cid = '{k}') AS n_{k}" for k in REGISTRY.classes)
    + " FROM (" + _VALUE_LABEL + ") GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY total DESC, value ASC) AS rk FROM c) "
    "SELECT column_name, value, total, "
    + ", ".join(f"CASE WHEN labelled = 0 THEN 0.0 ELSE 100.0 * n_{k} / labelled END AS pct_{k}" for k in REGISTRY.classes)
    + " FROM r WHERE rk <= 20"
)

CLASS_COMPOSITION_SQL = (
    "WITH v AS (" + _VALUE_LABEL + " AND label_cid IS NOT NULL), "
    "labels AS (SELECT DISTINCT label_cid AS label FROM death_records WHERE label_cid IS NOT NULL), "
    "vals AS (SELECT column_name, value, count(*) AS value_rows FROM v GROUP BY ALL), "
    "cells AS (SELECT column_name, value, label_cid AS label, count(*) AS n FROM v GROUP BY ALL) "
    "SELECT vals.column_name, vals.value, labels.label, CAST(coalesce(cells.n, 0) AS BIGINT) AS rows, "
    "100.0 * coalesce(cells.n, 0) / vals.value_rows AS percent "
    "FROM vals CROSS JOIN labels LEFT JOIN cells ON cells.column_name = vals.column_name AND cells.value = vals.value "
    "AND cells.label = labels.label"
)

CLASS_DISTRIBUTION_SQL = (
    "WITH c AS (SELECT label_cid AS label, CAST(count(*) AS BIGINT) AS rows FROM death_records GROUP BY label_cid) "
    "SELECT label, rows, 100.0 * rows / sum(rows) OVER () AS percent, "
    "100.0 * sum(rows) OVER (ORDER BY rows DESC, label ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    "/ sum(rows) OVER () AS cumulative_percent FROM c"
)

TOP_VALUES_SQL = (
    "WITH c AS (SELECT column_name, value, count(*) AS rows FROM (" + _long_text(_ALL) + ") GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC NULLS LAST) AS rk FROM c) "
    "SELECT column_name, CAST(rk AS INTEGER) AS rank, value, CAST(rows AS BIGINT) AS rows, "
    "100.0 * rows / (SELECT count(*) FROM death_records) AS percent FROM r WHERE rk <= 15"
)

BOX_SUMMARY_SQL = (
    "WITH v AS (SELECT column_name, 'all' AS grp, value FROM (" + _long_numeric(_NUM) + ") "
    "UNION ALL SELECT 'idade_obito_anos', label_cid, idade_obito_anos FROM death_records WHERE label_cid IS NOT NULL "
    "AND idade_obito_anos IS NOT NULL AND NOT isnan(idade_obito_anos) AND NOT isinf(idade_obito_anos)), "
    "q AS (SELECT column_name, grp, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, "
    "quantile_cont(value, 0.75) AS q3 FROM v GROUP BY ALL) "
    "SELECT q.column_name, q.grp, q1, median, q3, min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low, "
    "max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high, "
    "CAST(count_if(value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers "
    "FROM q JOIN v USING (column_name, grp) GROUP BY q.column_name, q.grp, q1, median, q3"
)

