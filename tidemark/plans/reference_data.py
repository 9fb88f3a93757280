"""Reference data: fiscal calendar, quarter state, owners, territories, filter lists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import Scope
from tidemark.functions import fiscal as fc
from tidemark.functions.paths import first_token
from tidemark.operators.relational import newest, scoped, viewer_filter

LEVEL_LABELS = {7: "AE", 6: "BU+3 Lead", 5: "BU+2 Lead", 4: "BU+1 Lead"}  # owner level -> label


def first_calendar_month(first_fiscal_year: int, fy_start_month: int = 2) -> date:
    return date(first_fiscal_year - (1 if fy_start_month > 1 else 0), fy_start_month, 1)


def month_columns(month_start: Column, fy_start_month: int = 2) -> dict[str, Column]:
    """Calendar attributes of a month given its first day."""
    fy, q = fc.fiscal_year(month_start, fy_start_month), fc.fiscal_quarter(month_start, fy_start_month)
    return {
        "month_end": F.last_day(month_start),
        "fiscal_year": fy,
        "quarter": q,
        "calendar_year": F.year(month_start),
        "calendar_month": F.month(month_start),
        "quarter_label": fc.dash_label(fy, q),
        "quarter_index": fc.quarter_index(fy, q),
    }


def with_calendar_months(df: DataFrame, first_fiscal_year: int, n_months: int = 24,
                         fy_start_month: int = 2, first: Column | None = None,
                         last: Column | None = None) -> DataFrame:
    """One row per input row and calendar month, as a generator rather than a
    join: at most ``n_months`` rows per input row. ``first`` and ``last``
    optionally bound the month offsets (0-based) per row; an empty range gives
    no rows."""
    # greatest/least skip NULLs, so a missing bound is kept NULL explicitly (no rows)
    lo = F.lit(0) if first is None else F.when(first.isNotNull(), F.greatest(first, F.lit(0)))
    hi = F.lit(n_months - 1) if last is None else F.when(last.isNotNull(), F.least(last, F.lit(n_months - 1)))
    offsets = F.when(lo <= hi, F.sequence(lo, hi))
    start = F.lit(first_calendar_month(first_fiscal_year, fy_start_month))
    out = df.withColumn("_month_offset", F.explode(offsets))
    out = out.withColumn("month_start", F.add_months(start, F.col("_month_offset")))
    return out.withColumns(month_columns(F.col("month_start"), fy_start_month)).drop("_month_offset")


def month_offset(d: Column, first_fiscal_year: int, fy_start_month: int = 2) -> Column:
    """Calendar-month offset of a date from the first calendar month."""
    first = first_calendar_month(first_fiscal_year, fy_start_month)
    return (F.year(d) - first.year) * 12 + F.month(d) - first.month


def fiscal_months(spark: SparkSession, first_fiscal_year: int, n_months: int = 24,
                  fy_start_month: int = 2) -> DataFrame:
    """The calendar: one row per month from the start of ``first_fiscal_year``.

    Columns: month_start, month_end, fiscal_year, quarter, quarter_label
    ('FY27-Q3'), quarter_index, calendar_year, calendar_month. Its size is
    ``n_months`` rows, so joins may broadcast it.
    """
    start = F.lit(first_calendar_month(first_fiscal_year, fy_start_month))
    months = spark.range(n_months).select(F.add_months(start, F.col("id").cast("int")).alias("month_start"))
    return months.withColumns(month_columns(F.col("month_start"), fy_start_month))


def newest_usage_date(daily_usage: DataFrame) -> DataFrame:
    """One row: ``usage_date_max``, the newest usage date (U)."""
    return daily_usage.agg(F.max("usage_date").alias("usage_date_max"))


def fiscal_quarters(months: DataFrame, newest_usage: Column, as_of: date) -> DataFrame:
    """Quarter state per fiscal quarter of the calendar.

    Closed when ``as_of`` is after the end; current when it lies within the
    bounds (so on its last day a quarter is current, not closed). Days left are
    measured from the newest usage date and clamped to the quarter's length.
    """
    q = (months.groupBy("fiscal_year", "quarter", "quarter_label", "quarter_index")
         .agg(F.min("month_start").alias("start_date"), F.max("month_end").alias("end_date")))
    asof = F.lit(as_of)
    q = q.withColumn("usage_date_max", newest_usage).withColumns({
        "length_days": F.datediff("end_date", "start_date") + 1,
        "is_closed": asof > F.col("end_date"),
        "is_current": (F.col("start_date") <= asof) & (asof <= F.col("end_date")),
    })
    return q.withColumns({
        "days_left": F.least(F.greatest(F.datediff("end_date", "usage_date_max"), F.lit(0)),
                             F.col("length_days")),
        "last_closed_q": F.when(F.col("is_closed"), F.col("quarter")),
        "current_quarter_number": F.when(F.col("is_current"), F.col("quarter")).otherwise(0),
    })


FISCAL_QUARTERS_COLUMNS = (
    "fiscal_year int, quarter int, quarter_label string, start_date date, end_date date, "
    "length_days int, is_closed boolean, is_current boolean, days_left int, "
    "last_closed_q int, current_quarter_number int"
)


def fiscal_period_check(daily_usage: DataFrame, fy_start_month: int = 2) -> DataFrame:
    """Per usage date: derived fiscal year, quarter and labels, the number of rows
    and how many stored labels disagree with the derived ones (NULL disagrees)."""
    d = F.col("usage_date")
    fy, fq = fc.fiscal_year(d, fy_start_month), fc.fiscal_quarter(d, fy_start_month)
    apos = fc.apostrophe_label(fy, fq)
    bad = ~F.coalesce((F.col("fiscal_year") == fy) & (F.col("quarter_label") == apos), F.lit(False))
    per_day = (daily_usage.groupBy("usage_date")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count(F.when(bad, F.lit(1))).alias("mismatched_rows")))
    return per_day.withColumns({
        "fiscal_year": fy, "fiscal_quarter": fq,
        "label_dash": fc.dash_label(fy, fq), "label_apos": apos,
    })


def normalize_quarter(labels: DataFrame, label_col: str, current_fiscal_year: int) -> DataFrame:
    """Distinct non-NULL labels with fiscal year, quarter and standard spellings."""
    distinct = labels.select(F.col(label_col).alias("label")).where(F.col("label").isNotNull()).distinct()
    year, quarter = fc.parse_quarter_label(F.col("label"))
    out = distinct.withColumns({"fiscal_year": year, "quarter": quarter})
    return out.withColumns({
        "dash_label": fc.dash_label(F.col("fiscal_year"), F.col("quarter")),
        "year_label": fc.year_label(F.col("fiscal_year"), F.col("quarter")),
        "is_current_year": F.when(F.col("fiscal_year").isNotNull(),
                                  F.col("fiscal_year") == current_fiscal_year),
    })


def level_label(level_col) -> F.Column:
    expr = F.lit(None).cast("string")
    for lvl, label in reversed(list(LEVEL_LABELS.items())):
        expr = F.when(level_col == lvl, F.lit(label)).otherwise(expr)
    return expr


def active_owners(owners: DataFrame, scope: Scope, viewer: str = "") -> DataFrame:
    """Active people of one scope with their level label; optionally only those
    whose path lists the viewer as a whole token."""
    out = scoped(owners.where(F.col("is_active") == F.lit(True)), scope)
    out = viewer_filter(out, "path", viewer)
    return out.withColumn("level_label", level_label(F.col("level")))


ACTIVE_OWNERS_COLUMNS = (
    "owner_id bigint, email string, name string, level int, level_label string, "
    "lead_1_name string, lead_1_email string, lead_2_name string, lead_2_email string, "
    "lead_3_name string, lead_3_email string, region_2 string, region_3 string"
)


def account_territory(accounts: DataFrame, unit: str) -> DataFrame:
    """Territory-based region levels of each account of one unit, beside the
    owner's scope, with a flag telling whether the two agree."""
    out = accounts.where(F.col("parent_3") == unit).select(
        "account_id", "territory_name",
        F.col("parent_3").alias("territory_unit"), F.col("parent_2").alias("territory_region_1"),
        F.col("parent_1").alias("territory_region_2"), F.col("parent_0").alias("territory_region_3"),
        F.col("business_unit").alias("owner_unit"), F.col("region_1").alias("owner_region_1"),
        "region_2", "region_3")
    agrees = ((F.col("territory_unit") == F.col("owner_unit"))
              & (F.col("territory_region_1") == F.col("owner_region_1"))
              & (F.col("territory_region_2") == F.col("region_2"))
              & (F.col("territory_region_3") == F.col("region_3")))
    return out.withColumn("agrees", F.coalesce(agrees, F.lit(False)))


def filter_domains(owners: DataFrame, scope: Scope) -> DataFrame:
    """Distinct (unit, region levels) of one scope, for dashboard filter lists."""
    return (scoped(owners.where(F.col("business_unit").isNotNull()), scope)
            .select("business_unit", "region_1", "region_2", "region_3").distinct())


def user_paths(owners: DataFrame, accounts: DataFrame, scope: Scope) -> DataFrame:
    """Distinct user-to-path rows: active sellers, and architects from account coverage."""
    sellers = (scoped(owners, scope)
               .where((F.col("is_seller") == F.lit(True)) & (F.col("is_active") == F.lit(True)))
               .select(F.lit("seller").alias("kind"), "email", "name", "region_2", "path"))
    architects = (scoped(accounts, scope).where(F.col("architect_path").isNotNull())
                  .select(F.lit("architect").alias("kind"),
                          first_token(F.col("architect_path")).alias("email"),
                          F.lit(None).cast("string").alias("name"),
                          F.lit(None).cast("string").alias("region_2"),
                          F.col("architect_path").alias("path")))
    return sellers.distinct().unionByName(architects.distinct())


def coverage_map(accounts: DataFrame, owners: DataFrame, scope: Scope) -> DataFrame:
    """Which architect paths cover which sellers of one scope."""
    acc = (accounts.where(F.col("owner_id").isNotNull() & F.col("architect_path").isNotNull())
           .select("owner_id", "architect_path").distinct())
    sellers = scoped(owners, scope).select(
        "owner_id", F.col("email").alias("seller_email"), F.col("name").alias("seller_name"),
        "business_unit", "region_1", "region_2")
    return acc.join(sellers, "owner_id").drop("owner_id").distinct()


def snapshot_registry(spark: SparkSession, sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row with the newest date of each source: ``{output: (df, date_col)}``."""
    return spark.range(1).select(*[newest(df, col).alias(name) for name, (df, col) in sources.items()])


def quarter_label_list(spark: SparkSession, first_fiscal_year: int, years: int = 3) -> DataFrame:
    """Fixed list of quarter labels for filters: FY(first)-Q1 .. FY(first+years-1)-Q4."""
    idx = F.col("id").cast("int")
    fy = F.lit(first_fiscal_year) + (idx / 4).cast("int")
    q = idx % 4 + 1
    return spark.range(4 * years).select(fc.dash_label(fy, q).alias("quarter_label"),
                                         fy.alias("fiscal_year"), q.alias("quarter"))
