"""Column expressions: label cleaning, name repair, dates and numbers."""

from ridelake.functions.text import (
    NULL_TOKENS,
    capitalize_first,
    null_if_token,
    strip_blanks,
    title_case,
)
from ridelake.functions.dates import (
    WEEKDAY_LABELS_ES,
    calendar_columns,
    parse_dayfirst_date,
)
from ridelake.functions.numbers import (
    coerce_count,
    percent_change,
    round_half_even,
    stable_mean,
)
from ridelake.functions.repair import (
    JURISDICTION_RULES,
    PROVINCE_RULES,
    canonical_jurisdiction,
    canonical_province,
    rain_label,
    repair_operator_name,
    strip_line_prefix,
)

__all__ = [
    "NULL_TOKENS",
    "capitalize_first",
    "null_if_token",
    "strip_blanks",
    "title_case",
    "WEEKDAY_LABELS_ES",
    "calendar_columns",
    "parse_dayfirst_date",
    "coerce_count",
    "percent_change",
    "round_half_even",
    "stable_mean",
    "JURISDICTION_RULES",
    "PROVINCE_RULES",
    "canonical_jurisdiction",
    "canonical_province",
    "rain_label",
    "repair_operator_name",
    "strip_line_prefix",
]
