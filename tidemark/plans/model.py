"""A consumption model per account: a linear daily trend whose past fades with age,
used to forecast the current and next fiscal quarter.

The fit solves the normal equations of weighted least squares. A day's weight halves
every ``HALF_LIFE`` days, so all of an account's history counts, also that of one
which uses much on a few days a year. Days without a usage row count as
zero consumption from the account's first usage on. The slope is drawn towards zero,
as if a flat trend had been seen with a spread of ``STEADINESS`` square days: short or
sparse histories can't give a steep one.

Training is one aggregation with a map-side partial step: only the two sums that
depend on amounts are gathered, the others follow from the length of the history.
Prediction sums the trend over the days still to come, floored at zero per day, in
closed form per account and quarter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import fiscal as fc

HALF_LIFE = 60
STEADINESS = 1e5


def weight_sums(days: Column, ratio: float) -> tuple[Column, Column, Column]:
    """Sums of ``ratio ** k``, of k times that and of k squared times that, for k from 0 to ``days - 1``."""
    n, r, one = days.cast("double"), F.lit(ratio), 1 - ratio
    last = F.pow(r, n)
    total = (1 - last) / one
    first = (r - n * last + (n - 1) * last * r) / one ** 2
    second = (r + r * r - n * n * last + (2 * n * n - 2 * n - 1) * last * r - (n - 1) * (n - 1) * last * r * r) / one ** 3
    return total, first, second


def fit_trend(clean_usage: DataFrame, as_of_usage: Column, half_life: float = HALF_LIFE, steadiness: float = STEADINESS) -> DataFrame:
    """Per account: intercept and slope of daily amount against day offset x, where
    x = 0 is the newest usage day. Rows after that day don't count."""
    ratio = 0.5 ** (1 / half_life)
    rows = clean_usage.withColumn("_x", F.datediff("usage_date", as_of_usage).cast("double")).where("_x <= 0")
    weighted = F.pow(F.lit(ratio), -F.col("_x")) * F.col("amount").cast("double")
    g = rows.groupBy("account_id").agg(F.sum(weighted).alias("_y"), F.sum(weighted * F.col("_x")).alias("_xy"), (1 - F.min("_x")).alias("_days"))
    w, back, squares = weight_sums(F.col("_days"), ratio)
    g = g.withColumns({"_w": w, "_wx": -back, "_wxx": squares + steadiness})
    spread = F.col("_w") * F.col("_wxx") - F.col("_wx") * F.col("_wx")
    g = g.withColumn("slope", F.when(spread > 1e-9, (F.col("_w") * F.col("_xy") - F.col("_wx") * F.col("_y")) / spread).otherwise(0.0))
    return g.select("account_id", "slope", ((F.col("_y") - F.col("slope") * F.col("_wx")) / F.col("_w")).alias("intercept"))


def _quarter_start(d: Column, fy_start_month: int) -> Column:
    month = F.trunc(d, "month")
    return F.add_months(month, -F.pmod(F.month(d) - fy_start_month, F.lit(3)))


def floored_line_sum(a: Column, b: Column, lo: Column, hi: Column) -> Column:
    """Sum of max(a + b*x, 0) over the integers x in [lo, hi], in closed form:
    the part of the range where the line is non-negative is an arithmetic series."""
    lo_d, hi_d = lo.cast("double"), hi.cast("double")
    root = -a / b
    start = F.when(b > 0, F.greatest(lo_d, F.ceil(root).cast("double"))).otherwise(lo_d)
    end = F.when(b < 0, F.least(hi_d, F.floor(root).cast("double"))).otherwise(hi_d)
    flat = F.when(a > 0, (hi_d - lo_d + 1) * a).otherwise(F.lit(0.0))
    n = end - start + 1
    series = F.when(n > 0, n * a + b * (start + end) * n / 2).otherwise(F.lit(0.0))
    return F.when(hi < lo, F.lit(0.0)).when(b == 0, flat).otherwise(series)


def forecast_quarters(clean_usage: DataFrame, trend: DataFrame, as_of_usage: Column,
                      fy_start_month: int = 2) -> DataFrame:
    """Forecast of the quarter holding the newest usage day (U) and the one
    after: actual consumption to date plus the trend over the remaining days,
    floored at zero per day. Day offsets are counted from U."""
    u = as_of_usage
    cur_start = _quarter_start(u, fy_start_month)

    def quarter_of(d: Column) -> dict[str, Column]:
        fy, q = fc.fiscal_year(d, fy_start_month), fc.fiscal_quarter(d, fy_start_month)
        return {"fiscal_year": fy, "quarter": q, "quarter_label": fc.dash_label(fy, q)}

    keys = ["account_id", "fiscal_year", "quarter", "quarter_label"]
    both = trend.withColumn("_qs", F.explode(F.array(cur_start, F.add_months(cur_start, 3))))
    both = both.withColumns(quarter_of(F.col("_qs")))
    lo = F.greatest(F.datediff("_qs", u), F.lit(1))
    hi = F.datediff(F.last_day(F.add_months("_qs", 2)), u)
    both = both.withColumn("predicted_remaining",
                           floored_line_sum(F.col("intercept"), F.col("slope"), lo, hi)).drop("_qs")
    d = F.col("usage_date")
    actual = (clean_usage.where((d >= cur_start) & (d <= u)).withColumns(quarter_of(d))
              .groupBy(*keys).agg(F.sum("amount").cast("double").alias("actual_to_date")))
    out = both.join(actual, keys, "left").fillna(0.0, subset=["actual_to_date"])
    return out.withColumn("forecast", F.col("actual_to_date") + F.col("predicted_remaining"))


def as_model_forecast(pred: DataFrame, quarters: DataFrame) -> DataFrame:
    """The forecasts shaped like the supplied model rows: (account_id,
    quarter_end, model_forecast), ready to replace them in the waterfall."""
    ends = F.broadcast(quarters.select("fiscal_year", "quarter", F.col("end_date").alias("quarter_end")))
    return pred.join(ends, ["fiscal_year", "quarter"]).select(
        "account_id", "quarter_end", F.col("forecast").cast("decimal(18,2)").alias("model_forecast"))
