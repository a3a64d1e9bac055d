"""Column expressions shared by the shop jobs.

Everything here builds plain ``pyspark.sql.Column`` expressions from Spark's
built-in functions, so they run inside whole-stage code generation and never
leave the JVM.
"""

from basketry.functions.dates import (
    months_before,
    ntz_literal,
    parse_day,
    parse_month,
)
from basketry.functions.money import MONEY, line_total, money_sum
from basketry.functions.text import (
    TOKEN_PATTERN,
    fold,
    folded_contains,
    folded_equals,
    folded_startswith,
    full_name,
    tokens,
)

__all__ = [
    "MONEY",
    "TOKEN_PATTERN",
    "fold",
    "folded_contains",
    "folded_equals",
    "folded_startswith",
    "full_name",
    "line_total",
    "money_sum",
    "months_before",
    "ntz_literal",
    "parse_day",
    "parse_month",
    "tokens",
]
