"""Mining the free-text notes of use cases.

Notes are multi-line; updates usually start with a date. Everything here is a
built-in Column expression (Java regular expressions, ``try_to_date``), so the
text never leaves the JVM.
"""

from __future__ import annotations

import json
import re
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A section runs from its heading to the first blank line (line break, optional
# white space, line break; CR LF counts as a line break) or to the very end.
_SECTION_END = r"(?:\r?\n[ \t\x0B\f]*\r?\n|\z)"


def note_section(notes: Column, heading: str) -> Column:
    """Text after the first ``heading`` up to the first blank line or the end,
    stripped of spaces (line breaks stay); NULL when absent or empty."""
    escaped = heading.replace("[", r"\[").replace("]", r"\]")
    body = F.regexp_extract(notes, rf"(?s){escaped}(.*?){_SECTION_END}", 1)
    return F.nullif(F.trim(body), F.lit(""))


def has_tag(notes: Column, tag: str) -> Column:
    """Case-sensitive substring test; NULL notes give NULL."""
    return notes.contains(tag)


def tagged_date(notes: Column, tag: str = "#planned_tech_win_date") -> Column:
    """Date written as d-MMM-yyyy (upper-case month) after the first occurrence of
    the tag followed by white space; impossible dates give NULL."""
    raw = F.regexp_extract(notes, rf"{tag}\s+(\d{{1,2}}-[A-Z]{{3}}-\d{{4}})", 1)
    return F.try_to_date(F.nullif(raw, F.lit("")), "d-MMM-yyyy")


def leading_runs(notes: Column) -> Column:
    """First runs of digits, of letters and of other characters, in turn, of the notes.

    One leading '#' line is skipped, and an ordinal's suffix ('3rd') left out, as are
    spaces around the hyphen after a short month's name.
    """
    suffix = r"(?:st|nd|rd|th)\b"
    start = F.regexp_extract(notes, rf"^(?:#[^\n]*\n)?+((?:[0-9]+(?:{suffix})?|[A-Za-z]+|[^0-9A-Za-z]+){{0,6}})", 1)
    start = F.regexp_replace(start, rf"(?<=[0-9]){suffix}", "")
    start = F.regexp_replace(start, "^([A-Za-z]{3}) *- *(?=[0-9])", "$1-")
    return F.split(start, "(?<=[0-9])(?=[^0-9])|(?<=[A-Za-z])(?=[^A-Za-z])|(?<=[^0-9A-Za-z])(?=[0-9A-Za-z])")


# What must follow a leading date: anything (even more digits), no digit, the end
# of the word, an underscore, or a colon or white space.
ANYTHING, NO_DIGIT, WORD_END, UNDERSCORE, COLON = None, "", r"^(?!\w)", "^_", r"^[:\s]"

# Dates in square brackets, anywhere in the notes, are read first, in these forms.
BRACKETED_FORMS = ["d MMMM yyyy", "d MMM yyyy", "d-MMM-yyyy"]

# After them, a date that the notes begin with, in these forms. The order decides
# between readings of an ambiguous date. A form without a year takes the as-of year.
LEADING_FORMS = [
    ("yyyy-M-d", ANYTHING),
    ("yyyy/MM/dd", ANYTHING),
    ("yyyy_MM_dd", ANYTHING),
    ("dd/MM/yyyy", ANYTHING),
    ("M/d/yyyy", ANYTHING),
    ("d/M/yy", NO_DIGIT),
    ("M/d/yy", NO_DIGIT),
    ("dd-MM-yyyy", ANYTHING),
    ("yyyyMMdd", WORD_END),
    ("yyMMdd", UNDERSCORE),
    ("MM.dd.yyyy", ANYTHING),
    ("dd.MM.yy", WORD_END),
    ("d MMMM yyyy", ANYTHING),
    ("d MMM yyyy", ANYTHING),
    ("MMM-d", WORD_END),
    ("d-MMM", WORD_END),
    ("dd/MM", COLON),
    ("d/MM", COLON),
    ("M/dd", COLON),
    ("d-M-yy", NO_DIGIT),
    ("MMM d", WORD_END),
    ("MMMM d", WORD_END),
]


def _bracketed_dates(notes: Column) -> list[Column]:
    """The first date in square brackets of each form, or NULL."""
    inside = F.array_join(F.regexp_extract_all(notes, F.lit(r"\[(.*)\]"), F.lit(1)), "\n")
    dates = F.regexp_extract_all(inside, F.lit(r"[0-9]{1,2}([ -])[A-Za-z]+\1[0-9]{4}"), F.lit(0))

    def first(form: str) -> Column:
        month = "[A-Za-z]+" if "MMMM" in form else "[A-Za-z]{3}"
        fitting = F.filter(dates, lambda d: d.rlike(f"{form[1]}{month}{form[1]}"))
        return F.try_to_date(F.get(fitting, F.lit(0)), form)

    return [first(form) for form in BRACKETED_FORMS]


def _form_row(rule: int, form: str, after: str | None, as_of: date) -> dict:
    """What the leading runs must be to fit a form: ``n_runs`` of them, with one ``separator`` between the fields.

    A field is as long as its letters say, but a single letter stands for one or
    two digits and MMMM for a name of any length. Of a last field that anything may
    follow, only the first ``last`` characters belong to the date.
    """
    fields = re.findall("[A-Za-z]+", form)
    sizes = [{"d": (1, 2), "M": (1, 2), "MMMM": (3, 99)}.get(f, (len(f), len(f))) for f in fields]
    last = sizes[-1][1]
    if after is ANYTHING:
        sizes[-1] = (sizes[-1][0], 1 << 30)
    year = "" if "y" in form else f" {as_of.year}"
    return {"rule": rule, "form": form + (" yyyy" if year else ""), "year": year, "n_runs": 2 * len(fields) - 1, "last": last,
            "separator": re.sub("[A-Za-z]", "", form)[:1], "least": [a for a, _ in sizes], "most": [b for _, b in sizes], "after": after or ""}


_FORM_ROWS = ("array<struct<rule int, form string, year string, n_runs int, last int, separator string, "
              "least array<int>, most array<int>, after string>>")


def _leading_dates(runs: Column, as_of: date) -> Column:
    """The dates that the runs begin with, by each form that they fit, in order: an array of (rule, date)."""
    rows = [_form_row(k, form, after, as_of) for k, (form, after) in enumerate(LEADING_FORMS, len(BRACKETED_FORMS) + 1)]

    def fits(form: Column) -> Column:
        tests = [F.length(runs[0]).between(form["least"][0], form["most"][0])]
        for k in (1, 2):
            tests.append((form["n_runs"] < 2 * k + 1) | (
                (F.get(runs, F.lit(2 * k - 1)) == form["separator"])
                & F.length(F.get(runs, F.lit(2 * k))).between(F.get(form["least"], F.lit(k)), F.get(form["most"], F.lit(k)))))
        tests.append((form["after"] == "") | F.rlike(F.coalesce(F.get(runs, form["n_runs"]), F.lit("")), form["after"]))
        return reduce(and_, tests)

    def read(form: Column) -> Column:
        text = F.concat(F.array_join(F.slice(runs, 1, form["n_runs"] - 1), ""),
                        F.substring(F.get(runs, form["n_runs"] - 1), F.lit(1), form["last"]), form["year"])
        return F.struct(form["rule"].alias("rule"), F.call_function("try_to_date", text, form["form"]).alias("date"))

    return F.transform(F.filter(F.from_json(F.lit(json.dumps(rows)), _FORM_ROWS), fits), read)


def last_update(notes: Column, runs: Column, as_of: date) -> Column:
    """Struct of the notes' last-update ``date`` and the number, from 1, of the ``rule`` that read it.

    ``runs`` are the notes' ``leading_runs``. The first form that fits and gives a
    real date wins; NULL when none does.
    """
    bracketed = F.array(*(F.struct(F.lit(k).alias("rule"), d.alias("date")) for k, d in enumerate(_bracketed_dates(notes), 1)))
    read = F.concat(bracketed, _leading_dates(runs, as_of))
    return F.get(F.filter(read, lambda r: r["date"].isNotNull()), F.lit(0))
