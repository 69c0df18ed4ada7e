"""Column expressions shared by the operators.

All of them are built from native Spark functions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from tabselect.functions.text import (
    strip_ws,
    strip_dot_zero,
    value_text,
    value_text_of,
)
from tabselect.functions.dates import dmy_date, ymd_date
from tabselect.functions.categories import (
    UNKNOWN,
    CATEGORY_MISSING_TOKENS,
    MONTH_EXEMPT_TOKENS,
    PROFILE_SENTINEL_TOKENS,
    bare_category,
    known_category,
    normalize_category,
    flag_value,
    code_group,
    is_profile_sentinel,
)

__all__ = [
    "strip_ws",
    "strip_dot_zero",
    "value_text",
    "value_text_of",
    "dmy_date",
    "ymd_date",
    "UNKNOWN",
    "CATEGORY_MISSING_TOKENS",
    "MONTH_EXEMPT_TOKENS",
    "PROFILE_SENTINEL_TOKENS",
    "bare_category",
    "known_category",
    "normalize_category",
    "flag_value",
    "code_group",
    "is_profile_sentinel",
]
