"""Column-expression helpers shared by the operators (all JVM-side built-ins)."""

from lakekit.functions.text import (
    digits_only,
    integer_text_to_long,
    now_literal,
    strict_iso_date,
    trim_spaces,
    utc_date,
)

__all__ = [
    "digits_only",
    "integer_text_to_long",
    "now_literal",
    "strict_iso_date",
    "trim_spaces",
    "utc_date",
]
