"""Display strings: percentages, money and HTML links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _format(col: Column, pattern: str) -> Column:
    # java.text.DecimalFormat pattern; rounding is half-even.
    return F.call_function("format_number", col, F.lit(pattern))


def percent_text(ratio: Column) -> Column:
    """Ratio as a percentage with at most one decimal: 0.125 -> '12.5%', 0.9 -> '90%'."""
    return F.concat(_format(ratio * 100, "0.#"), F.lit("%"))


def money_text(value: Column) -> Column:
    """'$' and the absolute value with thousands groups and at most one decimal;
    '-' before '$' when negative: -100000 -> '-$100,000', 0.25 -> '$0.2'."""
    sign = F.when(value < 0, F.lit("-$")).otherwise(F.lit("$"))
    return F.concat(sign, _format(F.abs(value), "#,##0.#"))


def html_link(url: Column, text: Column, new_tab: bool = True) -> Column:
    """'<a href="url" target="_blank">text</a>'; NULL when url or text is NULL."""
    target = ' target="_blank"' if new_tab else ""
    return F.concat(F.lit('<a href="'), url, F.lit(f'"{target}>'), text, F.lit("</a>"))


def record_url(prefix: str, id_col: Column, suffix: str = "/view") -> Column:
    return F.concat(F.lit(prefix), id_col.cast("string"), F.lit(suffix))
