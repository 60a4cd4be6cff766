"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the JVM side.
"""

from clusterlens.functions.columns import (
    cast_double,
    cast_long,
    floor_decimals,
    format_row,
    format_summary,
    integer_ratio,
    latest,
    latest_struct,
    parse_number,
    safe_ratio,
)
from clusterlens.functions.stats import pearson_from_sums, pearson_pairs

__all__ = [
    "cast_double",
    "cast_long",
    "floor_decimals",
    "format_row",
    "format_summary",
    "integer_ratio",
    "latest",
    "latest_struct",
    "parse_number",
    "pearson_from_sums",
    "pearson_pairs",
    "safe_ratio",
]
