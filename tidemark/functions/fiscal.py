"""Fiscal calendar expressions.

A fiscal year starts on the first day of ``fy_start_month`` (February by default)
and is named for the calendar year it ends in: FY27 runs from 2026-02-01 to
2027-01-31. Shifting a date forward by ``13 - fy_start_month`` months maps the
fiscal year onto a calendar year, so ``year`` and ``quarter`` of the shifted
date are the fiscal year and fiscal quarter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _shifted(date_col: Column, fy_start_month: int) -> Column:
    return F.add_months(date_col, (13 - fy_start_month) % 12)


def fiscal_year(date_col: Column, fy_start_month: int = 2) -> Column:
    return F.year(_shifted(date_col, fy_start_month))


def fiscal_quarter(date_col: Column, fy_start_month: int = 2) -> Column:
    return F.quarter(_shifted(date_col, fy_start_month))


def _yy(year_col: Column) -> Column:
    return F.lpad(F.pmod(year_col, F.lit(100)).cast("string"), 2, "0")


def dash_label(year_col: Column, quarter_col: Column) -> Column:
    """'FY27-Q3'."""
    return F.concat(F.lit("FY"), _yy(year_col), F.lit("-Q"), quarter_col.cast("string"))


def apostrophe_label(year_col: Column, quarter_col: Column) -> Column:
    """"FY'27 Q3"."""
    return F.concat(F.lit("FY'"), _yy(year_col), F.lit(" Q"), quarter_col.cast("string"))


def year_label(year_col: Column, quarter_col: Column) -> Column:
    """'2027 Q3'."""
    return F.concat(year_col.cast("string"), F.lit(" Q"), quarter_col.cast("string"))


def quarter_label_of(date_col: Column, fy_start_month: int = 2) -> Column:
    """Dash label of the fiscal quarter holding a date."""
    return dash_label(fiscal_year(date_col, fy_start_month), fiscal_quarter(date_col, fy_start_month))


def quarter_index(year_col: Column, quarter_col: Column) -> Column:
    """Consecutive integer per quarter, so the previous quarter is index - 1."""
    return year_col * 4 + quarter_col - 1


def fiscal_year_start(date_col: Column, fy_start_month: int = 2) -> Column:
    """First day of the fiscal year holding a date."""
    fy = fiscal_year(date_col, fy_start_month)
    start_year = fy - 1 if fy_start_month > 1 else fy
    return F.make_date(start_year, F.lit(fy_start_month), F.lit(1))


def compact_label(label_col: Column) -> Column:
    """"FY'27 Q3" -> 'FY27-Q3': apostrophes removed, blanks turned into '-'."""
    return F.translate(F.translate(label_col, "'", ""), " ", "-")


def parse_quarter_label(label_col: Column) -> tuple[Column, Column]:
    """Fiscal year and quarter of a label in any accepted spelling, else NULLs.

    Accepted, with surrounding blanks ignored and letters in any case:
    "FY'26 Q1", 'FY26-Q1', 'FY26 Q1' and '2026 Q1'.
    """
    norm = F.upper(F.trim(label_col))
    pattern = r"^(?:FY'(\d{2}) Q|FY(\d{2})-Q|FY(\d{2}) Q|(\d{4}) Q)([1-4])$"
    ok = norm.rlike(pattern)
    two = F.coalesce(*[F.nullif(F.regexp_extract(norm, pattern, i), F.lit("")) for i in (1, 2, 3)])
    four = F.nullif(F.regexp_extract(norm, pattern, 4), F.lit(""))
    year = F.when(ok, F.coalesce(four.cast("int"), two.cast("int") + 2000))
    quarter = F.when(ok, F.regexp_extract(norm, pattern, 5).cast("int"))
    return year, quarter
