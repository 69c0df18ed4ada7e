"""Pieces of DuckDB SQL shared by the statements that restate the jobs.

The jobs compute on Spark; these fragments state the same rules in plain
SQL so that tests can check the jobs against an independent engine.
"""

from __future__ import annotations

from tabselect.spec import REGISTRY_COLUMNS

# Stored types of the registry columns; the text rules depend on them.
DOUBLE_COLUMNS = (
    "DTOBITO", "NATURAL", "CODMUNNATU", "idade_obito_anos", "RACACOR", "ESTCIV", "ESC", "ESC2010", "SERIESCFAL",
    "LOCOCOR", "ASSISTMED", "EXAME", "CIRURGIA", "NECROPSIA", "COMUNSVOIM", "NUDIASOBCO", "NUDIASINF", "ALTCAUSA",
    "ESCFALAGR1",
)
BIGINT_COLUMNS = ("TIPOBITO", "CODMUNRES", "CODMUNOCOR", "ocor_CODIGO_UF")
NUMERIC_COLUMNS = tuple(c for c in REGISTRY_COLUMNS if c in DOUBLE_COLUMNS or c in BIGINT_COLUMNS)
TEXT_COLUMNS = tuple(c for c in REGISTRY_COLUMNS if c not in NUMERIC_COLUMNS)


def q(name: str) -> str:
    return '"' + name + '"'


def value_text(col: str) -> str:
    """Canonical text of a registry column in DuckDB SQL."""
    c = q(col)
    if col in DOUBLE_COLUMNS:
        return (
            f"(CASE WHEN isnan({c}) THEN NULL WHEN isinf({c}) THEN (CASE WHEN {c} > 0 THEN 'inf' ELSE '-inf' END) "
            f"WHEN {c} = floor({c}) AND abs({c}) < 9e18 THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) ELSE CAST({c} AS VARCHAR) END)"
        )
    if col in BIGINT_COLUMNS:
        return f"CAST({c} AS VARCHAR)"
    return c


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def dmy(expr: str) -> str:
    """Day-first date of a text expression."""
    digits = f"regexp_replace(regexp_replace({expr}, '\\.0$', ''), '[^0-9]', '', 'g')"
    parsed = f"CAST(try_strptime(lpad({digits}, 8, '0'), '%d%m%Y') AS DATE)"
    return (
        f"(CASE WHEN length({digits}) <= 8 AND year({parsed}) BETWEEN 1678 AND 2261 THEN {parsed} END)"
    )


def category(expr: str, tokens: tuple[str, ...] = ("", "9", "99", "999", "9999", "NAN", "NONE", "<NA>")) -> str:
    cleaned = f"regexp_replace({strip(expr)}, '\\.0$', '')"
    listed = ", ".join("'" + t + "'" for t in tokens)
    return f"(CASE WHEN {expr} IS NULL THEN 'IGNORADO' WHEN upper({cleaned}) IN ({listed}) THEN 'IGNORADO' ELSE {cleaned} END)"


def long_text(columns: tuple[str, ...], table: str = "death_records", extra: str = "") -> str:
    """``(column_name, value[, extra])`` rows of the columns' canonical text."""
    parts = [f"SELECT '{c}' AS column_name, {value_text(c)} AS value{extra} FROM {table}" for c in columns]
    return " UNION ALL ".join(parts)


def long_numeric(columns: tuple[str, ...], finite: bool = True, table: str = "death_records") -> str:
    cond = "value IS NOT NULL AND NOT isnan(value)" + (" AND NOT isinf(value)" if finite else "")
    parts = [f"SELECT '{c}' AS column_name, CAST({q(c)} AS DOUBLE) AS value FROM {table}" for c in columns]
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE {cond}"


CLEANED_SQL = (
    "SELECT * REPLACE (regexp_replace(label_cid, '^\\s+|\\s+$', '', 'g') AS label_cid) "
    "FROM (SELECT DISTINCT * FROM death_records) "
    "WHERE idade_obito_anos IS NOT NULL AND NOT isnan(idade_obito_anos) AND label_cid IS NOT NULL "
    "AND regexp_replace(label_cid, '^\\s+|\\s+$', '', 'g') IN ('C53', 'C54', 'C55')"
)
