"""Money arithmetic, kept exact in decimal cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Type of every money total a report returns.
MONEY = DecimalType(18, 2)


def line_total(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity × unit_price of one order line, as an exact decimal."""
    return (F.col(quantity) * F.col(unit_price)).cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money column, returned as ``decimal(18,2)``."""
    col = F.col(col) if isinstance(col, str) else col
    return F.sum(col).cast(MONEY)
