"""The quarterly forecast waterfall.

Two grains share one set of formulas: owner rows, whose actuals roll up every
account in the owner's hierarchy path, and account rows, attributed to the
account's direct owner only. Path roll-ups aggregate by distinct path before
exploding it, so the work of the join grows with the number of paths, not rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import Scenario, Scope
from tidemark.functions import fiscal as fc
from tidemark.functions.text import money_text, percent_text
from tidemark.operators.relational import (
    carry_current, exact_ratio, hierarchy_join, latest_snapshot, scoped, unpivot_measures,
)

AMT = "decimal(38,2)"
AMT4 = "decimal(38,4)"
USAGE_MEASURES = ["t7d", "t28d", "t7d_prev", "t28d_prev"]
ORG_VIEW, ACCOUNT_VIEW = "Org Forecast", "Account Forecast"
BASE_CAPTIONS = ["Baseline", "Baseline (T7D Projection + OG)",
                 "Baseline (previous quarter's forecast) + OG"]  # closed, current, future
GAP_BRIDGE = [  # (comparator column, bridge label)
    ("target", "Gap to Target"),
    ("model_forecast", "Gap to DS"),
    ("worst", "Gap to Worst Case"),
    ("best", "Gap to Best Case"),
    ("flat_t7d", "Gap to T7D Proj"),
    ("weighted_projection", "Gap to WP"),
]
# forecast measures: output suffix -> source column
MEASURES = {
    "call": "settled_call", "directs": "settled_directs", "best": "best", "worst": "worst",
    "flat_t7d": "flat_t7d", "flat_t28d": "flat_t28d", "weighted": "weighted_projection",
    "model": "model_forecast",
}


def _zero(t: str = AMT) -> Column:
    return F.lit(0).cast(t)


# --------------------------------------------------------------------------- targets

def owner_targets_latest(targets: DataFrame, owners_active: DataFrame, scope: Scope) -> DataFrame:
    """Newest consumption target per active owner and quarter (owner-level rows)."""
    t = latest_snapshot(targets).where(F.col("account_id").isNull() & (F.col("target_type") == "Consumption"))
    t = scoped(t, scope).join(owners_active.select("owner_id"), "owner_id")
    return t.withColumn("quarter_label", fc.apostrophe_label(F.col("fiscal_year"), F.col("quarter")))


def account_targets_direct(targets: DataFrame, accounts: DataFrame, owners_active: DataFrame) -> DataFrame:
    """Newest account-level consumption targets, attached to the account's owner."""
    t = latest_snapshot(targets).where(F.col("account_id").isNotNull() & (F.col("target_type") == "Consumption"))
    t = t.select("account_id", "fiscal_year", "quarter", "target")
    acc = accounts.select("account_id", "owner_id").where(F.col("owner_id").isNotNull())
    return t.join(acc, "account_id").join(owners_active.select("owner_id"), "owner_id")


# --------------------------------------------------------------------------- calls

def model_forecast_rollup(calls: DataFrame, accounts: DataFrame, owners_active: DataFrame,
                          scope: Scope) -> DataFrame:
    """Model forecast per account and quarter (greatest over its month rows),
    credited to every active owner on the account's path, summed per owner."""
    rows = latest_snapshot(calls.where(F.col("account_id").isNotNull()), scope=scope)
    per_account = rows.groupBy("account_id", "quarter_end").agg(F.max("model_forecast").alias("m"))
    return credited_model(per_account, accounts, owners_active)


def credited_model(per_account: DataFrame, accounts: DataFrame, owners_active: DataFrame) -> DataFrame:
    """Credit each account's forecast ``m`` of a quarter to every active owner on its path."""
    with_path = per_account.join(accounts.select("account_id", "path"), "account_id")
    # Accounts sharing a path are summed before the path is exploded.
    per_path = with_path.groupBy("path", "quarter_end").agg(
        F.sum("m").alias("m"), F.count(F.lit(1)).alias("n"))
    people = owners_active.select("owner_id", "email")
    credited = hierarchy_join(per_path, people, "path", "email")
    return credited.groupBy("owner_id", "quarter_end").agg(
        F.sum("m").alias("model_forecast"), F.sum("n").alias("accounts"))


def owner_calls_latest(calls: DataFrame, owners_active: DataFrame, rollup: DataFrame,
                       scope: Scope) -> DataFrame:
    """Newest call per active owner and quarter, missing values as zero."""
    rows = latest_snapshot(calls.where(F.col("account_id").isNull()), scope=scope)
    rows = rows.join(owners_active.select("owner_id"), "owner_id")
    rows = rows.join(rollup.select("owner_id", "quarter_end", F.col("model_forecast").alias("_mf")),
                     ["owner_id", "quarter_end"], "left")
    z = _zero("decimal(18,2)")
    return rows.select(
        "owner_id", "quarter_end",
        F.coalesce("call", z).alias("call"), z.alias("prev_call"),
        F.coalesce("call_with_actuals", z).alias("call_with_actuals"),
        F.coalesce("directs_call", z).alias("directs_call"),
        F.coalesce("weighted_projection", z).alias("weighted_projection"),
        F.coalesce("_mf", _zero()).alias("model_forecast"),
        F.col("call").alias("_submitted_call"), F.col("directs_call").alias("_submitted_directs"))


def account_calls_quarterly(calls: DataFrame, accounts: DataFrame, owners_active: DataFrame) -> DataFrame:
    """Monthly account calls of the newest snapshot summed to quarters per account
    and direct owner; the model value repeats on each month row, so it is the
    greatest rather than the sum."""
    rows = latest_snapshot(calls.where(F.col("account_id").isNotNull()))
    rows = rows.join(owners_active.select("owner_id"), "owner_id", "left_semi")
    g = rows.groupBy("account_id", "owner_id", "quarter_end").agg(
        F.coalesce(F.sum("call"), _zero()).alias("call"),
        F.coalesce(F.sum("call_with_actuals"), _zero()).alias("call_with_actuals"),
        F.coalesce(F.sum("weighted_projection"), _zero()).alias("weighted_projection"),
        F.coalesce(F.max("model_forecast"), _zero("decimal(18,2)")).alias("model_forecast"),
        *[F.sum(c).alias(c) for c in ("organic_in_plan", "model_out_of_plan", "adjustment",
                                       "use_cases_in_plan")])
    g = g.withColumns({"directs_call": F.col("call"), "prev_call": _zero()})
    return g.join(accounts.select("account_id", "account_name"), "account_id", "left")


# --------------------------------------------------------------------------- actuals

def owner_actuals(quarter_usage: DataFrame, owners_active: DataFrame, scope: Scope) -> DataFrame:
    """Quarter-to-date amount and run rates per active owner and quarter, summed
    over every account whose path lists the owner."""
    rows = scoped(quarter_usage, scope)
    per_path = rows.groupBy("path", "quarter_start").agg(
        F.sum("amount_qtd").alias("actuals"), *[F.sum(c).alias(c) for c in USAGE_MEASURES])
    credited = hierarchy_join(per_path, owners_active.select("owner_id", "email"), "path", "email")
    return credited.groupBy("owner_id", "quarter_start").agg(
        F.sum("actuals").alias("actuals"), *[F.sum(c).alias(c) for c in USAGE_MEASURES])


def account_actuals(quarter_usage: DataFrame, owners_active: DataFrame, accounts: DataFrame,
                    scope: Scope) -> DataFrame:
    """The same per account for its direct owner only, with territory regions."""
    rows = scoped(quarter_usage, scope).join(owners_active.select("owner_id"), "owner_id", "left_semi")
    g = rows.groupBy("owner_id", "account_id", "quarter_start").agg(
        F.max("account_name").alias("account_name"),
        F.coalesce(F.sum("amount_qtd"), _zero()).alias("actuals"),
        *[F.coalesce(F.sum(c), _zero()).alias(c) for c in USAGE_MEASURES])
    terr = accounts.select("account_id", F.col("parent_3").alias("territory_unit"),
                           F.col("parent_2").alias("territory_region_1"),
                           F.col("parent_1").alias("territory_region_2"),
                           F.col("parent_0").alias("territory_region_3"))
    return g.join(terr, "account_id", "left")


# --------------------------------------------------------------------------- run rate

def _quarter_frame(quarters: DataFrame) -> DataFrame:
    return F.broadcast(quarters.select(
        F.col("start_date").alias("quarter_start"), F.col("end_date").alias("quarter_end"),
        "fiscal_year", "quarter", "quarter_index", "is_closed", "is_current", "days_left",
        "last_closed_q"))


def _run_rate_columns(df: DataFrame, keys: list[str], zero_missing: bool) -> DataFrame:
    """Shared run-rate formulas over a frame with actuals, rates, call columns
    (``_call``, ``_directs``) and quarter state."""
    closed = F.col("is_closed")
    actuals = F.col("actuals")
    df = carry_current(df, keys, "is_current", ["t7d", "t28d"], prefix="_cur_")
    if zero_missing:
        settled_actuals = F.coalesce(actuals, _zero())
        call, directs = F.coalesce("_call", _zero()), F.coalesce("_directs", _zero())
    else:
        settled_actuals = actuals
        call, directs = F.col("_call"), F.col("_directs")

    def rate(c: str, cur: str) -> Column:
        v = F.col(c)
        return F.when(v.isNotNull() & (v != 0), v).otherwise(F.col(cur))

    df = df.withColumns({
        "settled_call": F.when(closed, settled_actuals).otherwise(call),
        "settled_directs": F.when(closed, settled_actuals).otherwise(directs),
        "rate_t7d": rate("t7d", "_cur_t7d"),
        "rate_t28d": rate("t28d", "_cur_t28d"),
        "actuals_or_call": F.coalesce(F.when(closed, actuals).otherwise(F.col("_call")), _zero()),
    })
    days = F.col("days_left")
    needed = (F.col("_call") - F.coalesce(actuals, _zero())).cast("double")
    return df.withColumns({
        "left_t7d": F.when(closed, _zero()).otherwise(F.col("rate_t7d") * days),
        "left_t28d": F.when(closed, _zero()).otherwise(F.col("rate_t28d") * days),
        "required_t7d": F.when(days == 0, F.lit(0.0))
                         .otherwise(F.coalesce(F.try_divide(needed, days.cast("double")), F.lit(0.0))),
    }).drop("_cur_t7d", "_cur_t28d")


def owner_run_rate(actuals: DataFrame, quarters: DataFrame, calls: DataFrame,
                   targets: DataFrame) -> DataFrame:
    """Actuals beside target and calls per owner and quarter, with run rates
    carried from the current quarter and the remaining run-rate projection."""
    df = actuals.join(_quarter_frame(quarters), "quarter_start")
    c = calls.select("owner_id", "quarter_end", F.col("call").alias("_call"),
                     F.col("directs_call").alias("_directs"), "weighted_projection", "model_forecast")
    df = df.join(c, ["owner_id", "quarter_end"], "left")
    df = df.join(targets.select("owner_id", "fiscal_year", "quarter", "target"),
                 ["owner_id", "fiscal_year", "quarter"], "left")
    return _run_rate_columns(df, ["owner_id"], zero_missing=False)


def account_run_rate(actuals: DataFrame, quarters: DataFrame, calls: DataFrame,
                     targets: DataFrame) -> DataFrame:
    """The run-rate view per account and direct owner; missing targets and calls are 0."""
    df = actuals.join(_quarter_frame(quarters), "quarter_start")
    c = calls.select("owner_id", "account_id", "quarter_end", F.col("call").alias("_call"),
                     F.col("directs_call").alias("_directs"), "weighted_projection", "model_forecast")
    df = df.join(c, ["owner_id", "account_id", "quarter_end"], "left")
    df = df.join(targets.select("owner_id", "account_id", "fiscal_year", "quarter", "target"),
                 ["owner_id", "account_id", "fiscal_year", "quarter"], "left")
    df = df.withColumns({
        "target": F.coalesce("target", _zero("decimal(18,2)")),
        "model_forecast": F.coalesce("model_forecast", _zero("decimal(18,2)")),
        "weighted_projection": F.coalesce("weighted_projection", _zero()),
    })
    return _run_rate_columns(df, ["owner_id", "account_id"], zero_missing=True)


# --------------------------------------------------------------------------- waterfall

_PROJ = ["increment", "green", "yellow", "red", "unknown", "prev_peak_sum"]
BASE_COLUMNS = [
    "view", "owner_id", "account_id", "account_name", "fiscal_year", "quarter", "actuals",
    "target", "settled_call", "settled_directs", "model_forecast", "weighted_projection",
    "rate_t7d", "rate_t28d", "left_t7d", "left_t28d", "actuals_or_call", *_PROJ,
    "is_closed", "is_current",
]


def projection_by_view(account_proj: DataFrame) -> DataFrame:
    """Open-use-case increments for both grains from one pass over the account
    rows: each row counts once for its account view and once, with the account
    blanked, for its owner's org view. One consumer of the projection chain, so
    it is computed once per query."""
    view = F.explode(F.array(F.lit(ACCOUNT_VIEW), F.lit(ORG_VIEW)))
    rows = account_proj.withColumn("view", view).withColumn(
        "account_id", F.when(F.col("view") == ORG_VIEW, F.lit(None).cast("bigint")).otherwise(F.col("account_id")))
    return rows.groupBy("view", "owner_id", "account_id", "fiscal_year", "quarter", "is_closed", "is_current") \
        .agg(*[F.sum(c).alias(c) for c in _PROJ])


def forecast_base(owner_rr: DataFrame, account_rr: DataFrame, account_proj: DataFrame) -> DataFrame:
    """Both grains in one frame, each with its open-use-case increments. Quarter
    flags come from the projection side and are false when it has no row."""
    org = owner_rr.withColumns({
        "view": F.lit(ORG_VIEW), "account_id": F.lit(None).cast("bigint"), "account_name": F.lit("All")})
    acct = account_rr.withColumn("view", F.lit(ACCOUNT_VIEW))
    extra = ["t7d", "t28d", "days_left", "quarter_start", "quarter_end", "quarter_index",
             "is_closed", "is_current", "last_closed_q", "required_t7d"]
    cols = [c for c in BASE_COLUMNS if c not in _PROJ and c not in ("is_closed", "is_current")] + extra
    rr = org.select(*cols).unionByName(acct.select(*cols)) \
        .withColumnsRenamed({"is_closed": "cal_is_closed", "is_current": "cal_is_current"})
    p = projection_by_view(account_proj).alias("p")
    rr = rr.alias("r")
    keys = ["view", "owner_id", "fiscal_year", "quarter"]
    cond = [F.col(f"r.{k}") == F.col(f"p.{k}") for k in keys] + \
        [F.col("r.account_id").eqNullSafe(F.col("p.account_id"))]
    out = rr.join(p, cond, "left").select(
        "r.*", *[F.col(f"p.{c}") for c in _PROJ], F.col("p.is_closed"), F.col("p.is_current"),
        F.col("p.owner_id").isNotNull().alias("has_open_cases"))
    out = out.withColumns({
        **{c: F.coalesce(c, _zero()) for c in _PROJ},
        "is_closed": F.coalesce("is_closed", F.lit(False)),
        "is_current": F.coalesce("is_current", F.lit(False)),
        "actuals": F.coalesce("actuals", _zero()),
    })
    return out.select(*BASE_COLUMNS, *[c for c in out.columns if c not in BASE_COLUMNS])


def weighted_open(s: Scenario) -> Column:
    c = s.confidence
    return (F.col("green") * F.lit(c["green"]) + F.col("yellow") * F.lit(c["yellow"])
            + F.col("red") * F.lit(c["red"]) + F.col("unknown") * F.lit(c["unknown"]))


def scenario_columns(df: DataFrame, keys: list[str], s: Scenario,
                     closed: str = "is_closed", current: str = "is_current") -> DataFrame:
    """prev, base, flat projections and best/worst cases over forecast rows."""
    w = Window.partitionBy(*keys).orderBy("fiscal_year", "quarter")
    df = df.withColumn("prev", F.lag("actuals_or_call", 1).over(w))
    df = df.withColumn("prev", F.coalesce("prev", _zero()))
    is_closed, is_current = F.col(closed), F.col(current)
    tgt, prev = F.col("target").cast("double"), F.col("prev").cast("double")
    df = df.withColumns({
        "target_growth": F.coalesce(
            F.when(prev != 0, (tgt - prev) / prev), F.lit(0.0)),
        "base": F.when(is_closed, _zero()).when(is_current, F.col("left_t7d")).otherwise(F.col("prev")),
        "base_caption": F.when(is_closed, F.lit(BASE_CAPTIONS[0]))
                         .when(is_current, F.lit(BASE_CAPTIONS[1])).otherwise(F.lit(BASE_CAPTIONS[2])),
        "weighted_open": weighted_open(s),
        "flat_t7d": F.when(is_closed, _zero()).otherwise(F.col("actuals") + F.col("left_t7d")),
        "flat_t28d": F.when(is_closed, _zero()).otherwise(F.col("actuals") + F.col("left_t28d")),
    })
    green = F.col("green") * F.lit(s.confidence["green"])
    return df.withColumns({
        "best": F.col("actuals") + F.col("base") * F.lit(s.best_growth) + F.col("weighted_open")
                + F.lit(s.best_adjustment),
        "worst": F.col("actuals") + F.col("base") * F.lit(s.worst_growth) + green
                 + F.lit(s.worst_adjustment),
    })


def _ratio(num: Column, den: Column) -> Column:
    n, d = num.cast("double"), den.cast("double")
    return F.coalesce(F.when(d != 0, n / d), F.lit(0.0))


def variance_columns(df: DataFrame) -> DataFrame:
    """Gaps to target, deltas to the previous quarter and attainment ratios."""
    cols = {}
    for name, src in MEASURES.items():
        cols[f"gap_{name}"] = F.col(src) - F.col("target")
        cols[f"delta_{name}"] = F.col(src) - F.col("prev")
    cols["gap_call_vs_directs"] = F.col("settled_call") - F.col("settled_directs")
    df = df.withColumns(cols)
    return df.withColumns({
        "call_att": _ratio(F.col("settled_call"), F.col("target")),
        "call_qoq": _ratio(F.col("delta_call"), F.col("prev")),
        "directs_att": _ratio(F.col("settled_directs"), F.col("target")),
        "directs_qoq": _ratio(F.col("delta_directs"), F.col("prev")),
    })


def _label(value: Column, delta: Column, gap: Column) -> Column:
    att = percent_text(exact_ratio(value, F.col("target"), 20, 4))
    qoq = percent_text(exact_ratio(delta, F.col("prev"), 20, 4))
    return F.concat(att, F.lit(" | "), qoq, F.lit(" | "), money_text(gap))


def label_columns(df: DataFrame) -> DataFrame:
    """'value/target | delta/prev | gap' per measure; best shows gap/target first."""
    cols = {}
    for name, src in MEASURES.items():
        first = F.col(f"gap_{name}") if name == "best" else F.col(src)
        cols[f"label_{name}"] = _label(first, F.col(f"delta_{name}"), F.col(f"gap_{name}"))
    return df.withColumns(cols)


FORECAST_KEYS = ["view", "owner_id", "account_id"]


def scenario_projection(base: DataFrame, s: Scenario) -> DataFrame:
    return scenario_columns(base, FORECAST_KEYS, s)


def with_trained_model(base: DataFrame, predicted: DataFrame, accounts: DataFrame, owners_active: DataFrame) -> DataFrame:
    """Forecast rows with a trained model's values (account_id, quarter_end,
    model_forecast) in place of the supplied ones where it has any, and with the
    calendar's quarter flags on every row."""
    per_account = predicted.withColumnRenamed("model_forecast", "m")
    by_owner = credited_model(per_account, accounts, owners_active)
    trained = per_account.select("account_id", F.lit(None).cast("bigint").alias("owner_id"), "quarter_end", F.col("m").cast(AMT).alias("_trained")) \
        .unionByName(by_owner.select(F.lit(None).cast("bigint").alias("account_id"), "owner_id", "quarter_end", F.col("model_forecast").alias("_trained")))
    trained = trained.select(F.col("account_id").alias("_a"), F.col("owner_id").alias("_o"), F.col("quarter_end").alias("_q"), "_trained")
    # An owner-level row has no account; an account's forecast is the same whoever owns it.
    owner = F.when(F.col("view") == ORG_VIEW, F.col("owner_id"))
    out = base.join(trained, F.col("account_id").eqNullSafe(F.col("_a")) & owner.eqNullSafe(F.col("_o")) & (F.col("quarter_end") == F.col("_q")), "left")
    supplied = F.col("model_forecast").cast(AMT)
    return out.withColumns({
        "supplied_forecast": supplied, "model_forecast": F.coalesce("_trained", supplied),
        "model_shift": F.coalesce("_trained", supplied, _zero()) - F.coalesce(supplied, _zero()),
        "is_closed": F.col("cal_is_closed"), "is_current": F.col("cal_is_current"),
    }).drop("_a", "_o", "_q", "_trained")


def gap_bridge(scen: DataFrame) -> DataFrame:
    """Six labelled gaps (call minus comparator) per owner row, NULL gaps dropped."""
    org = scen.where(F.col("view") == ORG_VIEW)
    gaps = org.select("owner_id", "fiscal_year", "quarter", "settled_call", "target",
                      *[(F.col("settled_call") - F.col(c)).cast(AMT4).alias(f"_g_{c}") for c, _ in GAP_BRIDGE])
    return unpivot_measures(gaps, ["owner_id", "fiscal_year", "quarter", "settled_call", "target"],
                            [(f"_g_{c}", lbl) for c, lbl in GAP_BRIDGE], "gap_name", "gap")


def coverage_split(acct_actuals: DataFrame, acct_proj: DataFrame, accounts: DataFrame,
                   s: Scenario, fy_start_month: int = 2) -> DataFrame:
    """Actuals, T7D, increments and weighted open value per owner and quarter,
    split between interim-covered and regular accounts."""
    qs = F.col("quarter_start")
    a = acct_actuals.select(
        "owner_id", "account_id",
        fc.fiscal_year(qs, fy_start_month).alias("fiscal_year"),
        fc.fiscal_quarter(qs, fy_start_month).alias("quarter"),
        "actuals", "t7d", _zero().alias("increment"), _zero(AMT4).alias("weighted_open"))
    p = acct_proj.select("owner_id", "account_id", "fiscal_year", "quarter",
                         _zero().alias("actuals"), _zero().alias("t7d"), "increment",
                         weighted_open(s).cast(AMT4).alias("weighted_open"))
    rows = a.unionByName(p).join(accounts.select("account_id", "is_interim"), "account_id", "left")
    interim = F.coalesce(F.col("is_interim"), F.lit(False))
    aggs = []
    for c, t in (("actuals", AMT), ("t7d", AMT), ("increment", AMT), ("weighted_open", AMT4)):
        aggs.append(F.coalesce(F.sum(F.when(interim, F.col(c))), _zero(t)).alias(f"interim_{c}"))
        aggs.append(F.coalesce(F.sum(F.when(~interim, F.col(c))), _zero(t)).alias(f"regular_{c}"))
    return rows.groupBy("owner_id", "fiscal_year", "quarter").agg(*aggs)


def organic_growth(owner_rr: DataFrame, multiplier: Decimal) -> DataFrame:
    """Settled actuals for closed quarters and a T7D run-rate projection with an
    organic-growth multiplier for open ones."""
    closed = F.col("is_closed")
    df = owner_rr.withColumns({
        "closed_value": F.when(closed & F.col("actuals").isNotNull(), F.col("actuals"))
                         .when(closed, F.col("_call")),
        "open_actuals": F.when(closed, _zero()).otherwise(F.coalesce("actuals", _zero())),
    })
    df = df.withColumn("og_projection", F.when(closed, _zero(AMT4)).otherwise(
        F.col("open_actuals") + F.col("t7d") * F.col("days_left") * F.lit(multiplier)))
    w = (Window.partitionBy("owner_id").orderBy("fiscal_year", "quarter")
         .rowsBetween(Window.unboundedPreceding, -1))
    return df.withColumn("quarters_since_close",
                         F.col("quarter") - F.last("last_closed_q", ignorenulls=True).over(w))


# --------------------------------------------------------------------------- account groups

GROUP_KEYS = ["owner_id", "account_group"]


def _group_inputs(quarter_usage: DataFrame, accounts: DataFrame, owners_active: DataFrame,
                  targets: DataFrame, calls: DataFrame, acct_proj: DataFrame,
                  quarters: DataFrame, scope: Scope) -> DataFrame:
    """Per owner, account group and quarter: actuals, rates, calls, target and
    pipeline, before run rates and scenarios.

    Actuals, account targets and account calls are summed together per path, and
    credited to every active owner on it. The directs' call is the sum of the four
    plan components. Quarter flags come from the calendar, so quarters without open
    use cases are still treated as closed or current.
    """
    groups = accounts.select("account_id", "path", "account_group")
    frame = _quarter_frame(quarters)
    usage = scoped(quarter_usage, scope).join(frame.select("quarter_start", "fiscal_year", "quarter"), "quarter_start")
    usage = usage.withColumn("actuals", F.col("amount_qtd"))

    tg = latest_snapshot(targets).where(F.col("account_id").isNotNull() & (F.col("target_type") == "Consumption"))
    tg = tg.select("account_id", "fiscal_year", "quarter", "target").join(groups, "account_id")

    cl = latest_snapshot(calls.where(F.col("account_id").isNotNull()))
    comps = [F.coalesce(F.col(c), _zero("decimal(18,2)"))
             for c in ("organic_in_plan", "model_out_of_plan", "adjustment", "use_cases_in_plan")]
    cl = cl.groupBy("account_id", "quarter_end").agg(
        F.sum("call").alias("_call"), F.sum(comps[0] + comps[1] + comps[2] + comps[3]).alias("_directs"),
        F.sum("weighted_projection").alias("weighted_projection"),
        F.max("model_forecast").alias("model_forecast"))
    cl = cl.join(groups, "account_id").join(frame.select("quarter_end", "fiscal_year", "quarter"), "quarter_end")

    pipe = acct_proj.join(groups.select("account_id", "account_group"), "account_id", "left")

    key = ["account_group", "fiscal_year", "quarter"]
    credited = ["actuals", "t7d", "t28d", "target", "_call", "_directs", "weighted_projection", "model_forecast"]
    planned = ["increment", "green", "yellow", "red", "unknown"]

    def facts(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
        """The key and all ``columns``, NULL where ``df`` lacks them."""
        return df.select(*keys, *[F.col(c).cast("decimal(38,2)").alias(c) if c in df.columns else F.lit(None).cast("decimal(38,2)").alias(c)
                                  for c in columns])

    per_path = facts(usage, ["path", *key], credited)
    for other in (tg, cl):
        per_path = per_path.unionByName(facts(other, ["path", *key], credited))
    per_path = per_path.groupBy("path", *key).agg(*[F.sum(c).alias(c) for c in credited])
    up = hierarchy_join(per_path, owners_active.select("owner_id", "email"), "path", "email")
    both = facts(up, ["owner_id", *key], credited + planned).unionByName(facts(pipe, ["owner_id", *key], credited + planned))
    df = both.groupBy("owner_id", *key).agg(*[F.sum(c).alias(c) for c in credited + planned]).join(frame, ["fiscal_year", "quarter"])
    return df.withColumns({c: F.coalesce(c, _zero()) for c in
                           ("actuals", "target", "weighted_projection", "model_forecast", *planned)})


def group_forecast(quarter_usage: DataFrame, accounts: DataFrame, owners_active: DataFrame,
                   targets: DataFrame, calls: DataFrame, acct_proj: DataFrame,
                   quarters: DataFrame, s: Scenario, scope: Scope) -> DataFrame:
    """The waterfall per owner and customer account group."""
    rows = _group_inputs(quarter_usage, accounts, owners_active, targets, calls, acct_proj, quarters, scope)
    return finish_waterfall(_run_rate_columns(rows, GROUP_KEYS, zero_missing=True), GROUP_KEYS, s)


def finish_waterfall(df: DataFrame, keys: list[str], s: Scenario) -> DataFrame:
    """Scenarios, variance and labels over rows carrying run-rate columns."""
    return label_columns(variance_columns(scenario_columns(df, keys, s)))


def total_with_override(quarter_usage: DataFrame, accounts: DataFrame, owners_active: DataFrame,
                        targets: DataFrame, calls: DataFrame, acct_proj: DataFrame, quarters: DataFrame,
                        owner_targets: DataFrame, owner_calls: DataFrame, s: Scenario,
                        scope: Scope) -> DataFrame:
    """The group waterfall plus an 'All' row per owner and quarter: sums over
    groups, except that the owner's own target and calls win when present;
    run rates, scenarios, gaps, ratios and labels of the total are recomputed.

    Each group row is emitted once for its group and once for 'All' and summed
    in one aggregate, so the group inputs are computed once."""
    rows = _group_inputs(quarter_usage, accounts, owners_active, targets, calls, acct_proj, quarters, scope)
    state = ["owner_id", "fiscal_year", "quarter", "quarter_end", "quarter_start", "quarter_index",
             "is_closed", "is_current", "days_left", "last_closed_q"]
    sums = ["actuals", "target", "_call", "_directs", "weighted_projection", "model_forecast",
            "t7d", "t28d", "increment", "green", "yellow", "red", "unknown"]
    is_total = F.col("_total")
    both = rows.withColumn("_total", F.explode(F.array(F.lit(False), F.lit(True))))
    both = both.withColumn("account_group", F.when(is_total, F.lit("All")).otherwise(F.col("account_group")))
    agg = both.groupBy(*state, "account_group", "_total").agg(*[F.sum(c).alias(c) for c in sums])
    own_t = owner_targets.select("owner_id", "fiscal_year", "quarter", F.col("target").alias("_own_target"),
                                 F.lit(True).alias("_total"))
    own_c = owner_calls.select("owner_id", "quarter_end", F.col("_submitted_call").alias("_own_call"),
                               F.col("_submitted_directs").alias("_own_directs"), F.lit(True).alias("_total"))
    agg = (agg.join(own_t, ["owner_id", "fiscal_year", "quarter", "_total"], "left")
           .join(own_c, ["owner_id", "quarter_end", "_total"], "left"))
    agg = agg.withColumns({
        "target": F.coalesce("_own_target", "target"),
        "_call": F.coalesce("_own_call", "_call"),
        "_directs": F.coalesce("_own_directs", "_directs"),
    }).drop("_own_target", "_own_call", "_own_directs", "_total")
    return finish_waterfall(_run_rate_columns(agg, GROUP_KEYS, zero_missing=True), GROUP_KEYS, s)
