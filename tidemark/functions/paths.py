"""Hierarchy paths: comma-separated e-mail lists of a record's owner and leads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_tokens(path_col: Column) -> Column:
    """Distinct trimmed, lower-cased tokens of a path; NULL path gives NULL."""
    return F.array_distinct(F.transform(F.split(path_col, ","), lambda t: F.lower(F.trim(t))))


def path_has(path_col: Column, email: str) -> Column:
    """Whole-token test: does the path list this e-mail (case-insensitive)?"""
    return F.array_contains(path_tokens(path_col), email.strip().lower())


def first_token(path_col: Column) -> Column:
    return F.trim(F.split(path_col, ",").getItem(0))
