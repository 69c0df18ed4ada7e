"""Category, flag and code-group expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabselect.functions.text import strip_dot_zero, strip_ws

# The single "unknown" category text used by the registry.
UNKNOWN = "IGNORADO"

# Upper-cased texts that mean "not informed" in a coded category.
CATEGORY_MISSING_TOKENS = ("", "9", "99", "999", "9999", "NAN", "NONE", "<NA>")

# Tokens a month column keeps, because 9 is September there.
MONTH_EXEMPT_TOKENS = ("9",)

# Not-informed codes searched by the raw-table profile.
PROFILE_SENTINEL_TOKENS = ("", "9", "99", "999", "9999", "IGN", "IGNORADO", "NAO INFORMADO")

# Digit codes that mean an unknown occupation.
CODE_MISSING_TOKENS = ("", "9", "99", "999", "9999")


def normalize_category(
    text: Column,
    tokens: tuple[str, ...] = CATEGORY_MISSING_TOKENS,
    exempt: tuple[str, ...] = (),
    unknown: str = UNKNOWN,
) -> Column:
    """Canonical category text.

    Null gives ``unknown``; otherwise strip white space and one trailing
    ``.0``, and give ``unknown`` when the upper-cased result is one of
    ``tokens`` (minus ``exempt``).  Other values keep their case.
    """
    return known_category(bare_category(text), tokens, exempt, unknown)


def bare_category(text: Column) -> Column:
    """A category's text without white space around it and one trailing ``.0``."""
    return strip_dot_zero(strip_ws(text))


def known_category(
    bare: Column,
    tokens: tuple[str, ...] = CATEGORY_MISSING_TOKENS,
    exempt: tuple[str, ...] = (),
    unknown: str = UNKNOWN,
) -> Column:
    """``normalize_category`` of a text that ``bare_category`` was applied to."""
    active = [t for t in tokens if t not in set(exempt)]
    return F.when(bare.isNull() | F.upper(bare).isin(*active), F.lit(unknown)).otherwise(bare)


def flag_value(text: Column) -> Column:
    """Yes/no flag as a number: ``S`` is 1, ``N`` is 0, other plain numbers
    pass through, and anything else (null and blank included) is 0."""
    t = F.upper(strip_ws(text))
    numeric = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return (
        F.when(t == "S", F.lit(1.0))
        .when(t == "N", F.lit(0.0))
        .when(numeric, t.try_cast("double"))
        .otherwise(F.lit(0.0))
    )


def code_group(text: Column, width: int = 2, unknown: str = UNKNOWN) -> Column:
    """Roll a hierarchical digit code up to its first ``width`` digits.

    One trailing ``.0`` and every non-digit are removed, without padding;
    null, empty and all-nine codes give ``unknown``.  The group is then
    normalised as a category, so a group of ``99`` is unknown as well.
    """
    digits = F.regexp_replace(strip_dot_zero(text), r"[^0-9]", "")
    group = (
        F.when(text.isNull(), F.lit(unknown))
        .when(digits.isin(*CODE_MISSING_TOKENS), F.lit(unknown))
        .otherwise(F.substring(digits, 1, width))
    )
    return normalize_category(group, unknown=unknown)


def is_profile_sentinel(text: Column, tokens: tuple[str, ...] = PROFILE_SENTINEL_TOKENS) -> Column:
    """True when the stripped, upper-cased text is a not-informed code."""
    return F.upper(strip_ws(text)).isin(*tokens)
