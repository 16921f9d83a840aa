"""Column expressions shared by the jobs; all are built-in Spark functions."""

from sorlens.functions.columns import (
    as_day,
    canonical_platform,
    in_window,
    month_start,
    month_text,
    parse_day_text,
    percent_of,
    scope_covers,
    version_tag,
)

__all__ = [
    "as_day",
    "canonical_platform",
    "in_window",
    "month_start",
    "month_text",
    "parse_day_text",
    "percent_of",
    "scope_covers",
    "version_tag",
]
