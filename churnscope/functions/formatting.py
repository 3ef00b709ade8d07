"""Text forms of numbers for dashboards and assistant replies.

``format_number`` formats the exact binary value of a double and rounds halves to even,
so 0.125 becomes 0.12 and 2.675 becomes 2.67.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def fixed(x: Column, decimals: int, grouping: bool = False) -> Column:
    text = F.format_number(x, decimals)
    return text if grouping else F.regexp_replace(text, ",", "")


def percent_text(x: Column, decimals: int = 2) -> Column:
    """``x`` already in percent, as text with a % sign: 41.27%."""
    return F.concat(fixed(x, decimals), F.lit("%"))


def money_text(x: Column, decimals: int) -> Column:
    return F.concat(F.lit("$"), fixed(x, decimals, grouping=True))


def or_na(text: Column, value: Column, na: str = "n/a") -> Column:
    return F.when(value.isNull(), F.lit(na)).otherwise(text)
