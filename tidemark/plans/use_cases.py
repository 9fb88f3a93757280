"""Use-case pipeline: blockers, changes, note mining, risk and hygiene rules,
approvals, and the open use cases per owner on the hierarchy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import Links, Scope
from tidemark.functions import fiscal as fc
from tidemark.functions import notes as nt
from tidemark.functions.text import html_link, record_url
from tidemark.operators.relational import (
    explode_children, hierarchy_join, newest, scoped, string_aggregate, viewer_filter,
)

STAGE_AGE_BANDS = ["0-30 days", "31-60 days", "61-120 days", "120+ days"]  # days in stage
HYGIENE_MESSAGES = [  # failed-check messages, in check order
    "Health status not defined",
    "Go live date in the past",
    "Past Onboarding date / not U5",
    "Go live < 30 days / Red",
    "Eval doc required",
    "Onboarding doc required",
]


# --------------------------------------------------------------------------- blockers

def _idea_link(links: Links) -> Column:
    ref = F.col("idea.reference")
    return html_link(F.concat(F.lit(links.idea), ref), ref)


def _blocker_items(blockers: DataFrame, links: Links) -> DataFrame:
    """One row per blocker and idea (NULL or empty idea lists keep one row)."""
    return explode_children(blockers, "ideas", "idea").withColumn("idea_url", _idea_link(links))


def blocker_summary(blockers: DataFrame, scope: Scope, links: Links) -> DataFrame:
    """Per use case over every snapshot: blocked and friction item counts and one
    text joining the distinct item descriptions in code-point order."""
    items = _blocker_items(scoped(blockers, scope), links)
    issue_link = html_link(F.concat(F.lit(links.issue), F.col("issue_key")), F.col("issue_key"))
    parts = F.array(F.col("idea_url"), F.col("idea.name"), issue_link,
                    F.col("issue_title"), F.col("comment"))
    text = F.array_join(F.filter(parts, lambda p: p.isNotNull() & (p != "")), " - ")
    items = items.withColumn("item", F.nullif(text, F.lit("")))
    counts = items.groupBy("use_case_id").agg(
        F.count(F.when((F.col("type") == "Blocked") | F.col("type").isNull(), 1)).alias("blocked_count"),
        F.count(F.when(F.col("type") == "Friction", 1)).alias("friction_count"))
    details = string_aggregate(items, ["use_case_id"], "item", ". ", distinct=True)
    return counts.join(details.withColumnRenamed("item", "blocker_details"), "use_case_id", "left")


def blocker_detail(blockers: DataFrame, use_cases: DataFrame, scope: Scope, links: Links,
                   viewer: str = "") -> DataFrame:
    """Blockers of the newest snapshot on open use cases (stages 1-5), one row per
    idea, with blocked and friction amounts, sorted for display."""
    cur = scoped(blockers, scope).where(F.col("snapshot_date") == newest(blockers, "snapshot_date"))
    ucs = use_cases.where(F.col("stage_number").between(1, 5)).select("use_case_id", "monthly_amount")
    rows = viewer_filter(cur.join(ucs, "use_case_id"), "path", viewer)
    rows = _blocker_items(rows, links)
    blocked = F.col("type") == "Blocked"
    friction = F.col("type") == "Friction"
    zero = F.lit(0).cast("decimal(18,2)")
    out = rows.select(
        "region_3", "account_name", "owner_name", "use_case_id", "blocker_id", "blocker_name",
        "category", "type", "monthly_amount",
        F.when(blocked, F.col("monthly_amount")).otherwise(zero).alias("blocked_amount"),
        F.when(blocked, 1).otherwise(0).alias("blocked_count"),
        F.when(friction, F.col("monthly_amount")).otherwise(zero).alias("friction_amount"),
        F.when(friction, 1).otherwise(0).alias("friction_count"),
        "comment", F.col("idea.reference").alias("idea_reference"), "idea_url",
        F.col("idea.status").alias("idea_status"))
    return out.orderBy("region_3", "account_name", "use_case_id", "blocker_id", "idea_reference")


# --------------------------------------------------------------------------- changes

def deal_changes(changes: DataFrame, use_cases: DataFrame, scope: Scope, period: str) -> DataFrame:
    """Stage, go-live date and amount moves over one period, for changes whose
    latest values still equal the in-scope use case's current ones."""
    ch = changes.where((F.col("period") == period) & (F.col("change_type") != "no change")).distinct()
    uc = scoped(use_cases, scope).select(
        "use_case_id", F.col("quarterly_amount").alias("_qa"),
        F.col("stage_number").alias("_stage"), F.col("live_quarter_label").alias("_lql"))
    ch = ch.join(uc, "use_case_id").where(
        (F.col("_qa") == F.col("quarterly_amount_latest"))
        & (F.col("_stage") == F.col("stage_number_latest"))
        & (F.col("_lql") == F.col("live_quarter_label")))

    sp, sl = F.col("stage_number_prior"), F.col("stage_number_latest")
    dp, dl = F.col("live_date_prior"), F.col("live_date_latest")
    ap, al = F.col("quarterly_amount_prior"), F.col("quarterly_amount_latest")

    def direction(prior: Column, up: Column, same: Column) -> Column:
        return (F.when(prior.isNull(), 1).when(up, 1).when(same, 0).otherwise(-1))

    stage_dir = direction(sp, sl > sp, sl == sp)
    date_dir = direction(dp, dl < dp, dl == dp)
    amount_dir = direction(ap, al > ap, al == ap)
    gap_days = F.abs(F.datediff(dl, dp)).cast("string")
    prior_date = F.date_format(dp, "yyyy-MM-dd")
    gap_amount = F.abs(al - ap).cast("bigint").cast("string")
    new = F.lit("New in pipeline")
    out = ch.withColumns({"stage_dir": stage_dir, "date_dir": date_dir, "amount_dir": amount_dir})
    out = out.withColumns({
        "stage_text": F.when(sp.isNull(), new)
            .when(F.col("stage_dir") == 1, F.concat(F.lit("Advanced from stage "), sp.cast("string")))
            .when(F.col("stage_dir") == 0, F.lit("No stage change"))
            .otherwise(F.concat(F.lit("Regressed from stage "), sp.cast("string"))),
        "date_text": F.when(dp.isNull(), new)
            .when(F.col("date_dir") == 1, F.concat(F.lit("Pulled forward by "), gap_days,
                                                    F.lit(" days from "), prior_date))
            .when(F.col("date_dir") == 0, F.lit("No target date change"))
            .otherwise(F.concat(F.lit("Pushed back by "), gap_days, F.lit(" days from "), prior_date)),
        "amount_text": F.when(ap.isNull(), new)
            .when(F.col("amount_dir") == 1, F.concat(F.lit("Increased by $"), gap_amount, F.lit(" per quarter")))
            .when(F.col("amount_dir") == 0, F.lit("No amount change"))
            .otherwise(F.concat(F.lit("Decreased by $"), gap_amount, F.lit(" per quarter"))),
        "date_diff_days": F.datediff(dl, dp),
        "change_amount": al - ap,
    })
    dirs = [F.col("stage_dir"), F.col("date_dir"), F.col("amount_dir")]

    def any_of(v: int) -> Column:
        return dirs[0].eqNullSafe(v) | dirs[1].eqNullSafe(v) | dirs[2].eqNullSafe(v)

    return out.withColumn(
        "change_label",
        F.when(any_of(-1), F.lit("Negative change")).when(any_of(1), F.lit("Positive change"))
         .otherwise(F.lit("No change")))


def open_case_filter(use_cases: DataFrame, scope: Scope) -> DataFrame:
    """Incremental use cases of one scope at stage 5 or lower."""
    return scoped(use_cases, scope).where(
        (F.col("is_incremental") == F.lit(True)) & (F.col("stage_number") <= 5))


def change_counters(use_cases: DataFrame, changes: DataFrame, scope: Scope, period: str) -> DataFrame:
    """Every in-scope open use case with its change directions, defaults for
    unchanged ones, and six 0/1 up and down counters."""
    base = open_case_filter(use_cases, scope).select("use_case_id")
    moves = deal_changes(changes, use_cases, scope, period).select(
        "use_case_id", "stage_dir", "date_dir", "amount_dir", "stage_text", "date_text",
        "amount_text", "change_amount", "change_label", F.lit(True).alias("_changed"))
    out = base.join(moves, "use_case_id", "left")
    missing = F.col("_changed").isNull()
    defaults = {"stage_dir": F.lit(0), "date_dir": F.lit(0), "amount_dir": F.lit(0),
                "stage_text": F.lit("No stage change"), "date_text": F.lit("No target date change"),
                "amount_text": F.lit("No amount change"), "change_label": F.lit("No change"),
                "change_amount": F.lit(0).cast("decimal(19,2)")}
    out = out.withColumns({c: F.when(missing, v).otherwise(F.col(c)) for c, v in defaults.items()})
    for name in ("stage", "date", "amount"):
        d = F.col(f"{name}_dir")
        out = out.withColumns({f"{name}_up": F.when(d == 1, 1).otherwise(0),
                               f"{name}_down": F.when(d == -1, 1).otherwise(0)})
    return out.drop("_changed")


# --------------------------------------------------------------------------- notes

def note_sections(use_cases: DataFrame) -> DataFrame:
    n = F.col("notes")
    out = use_cases.select("use_case_id",
                           nt.note_section(n, "[Risk Mitigation]").alias("mitigation"),
                           nt.note_section(n, "[Acceleration]").alias("acceleration"))
    return out.withColumn("manager_note", F.coalesce("mitigation", "acceleration"))


def note_tags(use_cases: DataFrame) -> DataFrame:
    n = F.col("notes")
    return use_cases.select("use_case_id",
                            nt.has_tag(n, "#keytechwin").alias("is_keytechwin"),
                            nt.tagged_date(n).alias("planned_techwin_date"))


def with_freshness(df: DataFrame, as_of: date, stale_after_days: int = 30) -> DataFrame:
    """Adds the last note-update date by the ordered date rules, the rule that
    found it, its age and a stale flag (no date, or older than the limit)."""
    out = df.withColumn("_runs", nt.leading_runs(F.col("notes")))
    out = out.withColumn("_update", nt.last_update(F.col("notes"), F.col("_runs"), as_of))
    out = out.withColumns({"last_update_date": F.col("_update.date"),
                           "matched_rule": F.col("_update.rule")}).drop("_runs", "_update")
    age = F.datediff(F.lit(as_of), F.col("last_update_date"))
    return out.withColumns({
        "days_since_update": age,
        "is_stale": F.col("last_update_date").isNull() | (age > stale_after_days),
    })


def note_freshness(use_cases: DataFrame, as_of: date, stale_after_days: int = 30) -> DataFrame:
    """Last note-update date by the ordered date rules; stale when no date is
    found or it is more than ``stale_after_days`` before ``as_of``."""
    return with_freshness(use_cases.select("use_case_id", "notes"), as_of, stale_after_days)


# --------------------------------------------------------------------------- rules

def stage_age(days: Column) -> Column:
    return (F.when(days.isNull() | (days <= 30), F.lit(STAGE_AGE_BANDS[0]))
            .when(days <= 60, F.lit(STAGE_AGE_BANDS[1]))
            .when(days <= 120, F.lit(STAGE_AGE_BANDS[2]))
            .otherwise(F.lit(STAGE_AGE_BANDS[3])))


def milestone_columns(as_of: date, fy_start_month: int = 2) -> dict[str, Column]:
    onb, live = F.col("onboarding_date"), F.col("live_date")
    asof = F.lit(as_of)
    return {
        "onboarding_anchor": F.date_add(F.trunc(onb, "month"), 14),
        "live_anchor": F.date_add(F.trunc(live, "month"), 14),
        "ramp_days": F.datediff(live, onb),
        "onboarding_quarter": fc.quarter_label_of(onb, fy_start_month),
        "live_quarter": fc.quarter_label_of(live, fy_start_month),
        "days_to_onboarding": F.datediff(F.last_day(onb), asof),
        "days_to_live": F.datediff(F.last_day(live), asof),
    }


def milestones(use_cases: DataFrame, as_of: date, fy_start_month: int = 2) -> DataFrame:
    out = use_cases.withColumns(milestone_columns(as_of, fy_start_month))
    return out.withColumn("live_in_past", F.coalesce(F.col("days_to_live") < 0, F.lit(False)))


def _first_document(doc_type: str) -> Column:
    return F.get(F.filter("documents", lambda d: d["document_type"] == doc_type), 0)


def document_columns(threshold: int = 10000) -> dict[str, Column]:
    eval_doc = _first_document("Evaluation Plan")["document_link"]
    onb_doc = _first_document("Onboarding Plan")["document_link"]
    return {
        "eval_link": html_link(eval_doc, F.lit("Eval Doc")),
        "onboarding_link": html_link(onb_doc, F.lit("Onboarding Doc")),
    }


def eval_status(threshold: int = 10000) -> Column:
    required = ((F.col("monthly_amount") >= threshold) & F.col("stage_number").between(2, 4)
                & F.col("eval_path").contains("Guided POC"))
    return (F.when(F.col("eval_link").isNotNull(), F.col("eval_link"))
            .when(required, F.lit("Required"))
            .when(F.col("eval_path").isNull(), F.lit("Unknown"))
            .otherwise(F.lit("Not Required")))


def document_status(use_cases: DataFrame, threshold: int = 10000) -> DataFrame:
    out = use_cases.withColumns(document_columns(threshold))
    return out.withColumn("eval_status", eval_status(threshold))


def link_columns(links: Links) -> dict[str, Column]:
    return {
        "use_case_url": html_link(record_url(links.use_case, F.col("use_case_id")), F.col("name")),
        "account_url": html_link(record_url(links.account, F.col("account_id")), F.col("account_name")),
    }


def record_links(use_cases: DataFrame, links: Links) -> DataFrame:
    return use_cases.select("use_case_id", *[c.alias(n) for n, c in link_columns(links).items()])


def _countdowns(df: DataFrame, as_of: date) -> DataFrame:
    asof = F.lit(as_of)
    return df.withColumns({"_L": F.datediff(F.last_day("live_date"), asof),
                           "_O": F.datediff(F.last_day("onboarding_date"), asof)})


def open_stage(use_cases: DataFrame) -> DataFrame:
    return use_cases.where(F.col("stage_number").between(1, 5))


def slippage_risk(use_cases: DataFrame, as_of: date, days_per_stage: int = 30) -> DataFrame:
    """Go-live or onboarding month too close for the remaining stages."""
    return with_slippage(open_stage(use_cases), as_of, days_per_stage)


def with_slippage(df: DataFrame, as_of: date, days_per_stage: int = 30) -> DataFrame:
    """Adds the slippage texts, flags and summary label to use-case rows."""
    df = _countdowns(df, as_of)
    s, h, L, O = F.col("stage_number"), F.col("health"), F.col("_L"), F.col("_O")
    unhealthy = h.isNotNull() & (h != "Green")

    def text(cd: Column, last_stage: int, prefix: str) -> Column:
        base = F.concat(F.lit(prefix), cd.cast("string"), F.lit(" days from stage "), F.col("stage"))
        return (F.when((cd >= 0) & (s < last_stage) & (cd < (last_stage - s) * days_per_stage), base)
                .when((cd >= 0) & (s == last_stage) & unhealthy & (cd < days_per_stage),
                      F.concat(base, F.lit(" ("), h, F.lit(")")))
                .otherwise(F.lit("Ok")))

    out = df.withColumns({"live_text": text(L, 5, "Go live in "),
                          "onboarding_text": text(O, 4, "Onboarding in ")})
    out = out.withColumns({"has_live_risk": F.col("live_text") != "Ok",
                           "has_onboarding_risk": F.col("onboarding_text") != "Ok"})
    return out.withColumn(
        "slippage_label",
        F.when(F.col("has_onboarding_risk"), F.lit("Slippage risk with onboarding date"))
         .when(F.col("has_live_risk"), F.lit("Slippage risk with live date"))
         .otherwise(F.lit("No Risk")))


def legacy_slippage_risk(use_cases: DataFrame, as_of: date) -> DataFrame:
    """The older fixed 30-day slippage rules."""
    df = _countdowns(open_stage(use_cases), as_of)
    s, h, L, O = F.col("stage_number"), F.col("health"), F.col("_L"), F.col("_O")
    near_live = L.between(0, 30)
    near_onb = O.between(0, 30)
    live = (F.when(near_live & (s < 5), F.lit("Go live < 30 / Not U5"))
            .when(near_live & (h == "Red"), F.lit("Go live < 30 days / Red"))
            .when(near_live & (h == "Yellow"), F.lit("Go live < 30 days / Yellow"))
            .otherwise(F.lit("Ok")))
    onb = (F.when(near_onb & (s < 5) & (h == "Red"), F.lit("Onboarding < 30 / Red"))
           .when(near_onb & (s < 5) & (h == "Yellow"), F.lit("Onboarding < 30 / Yellow"))
           .when(near_onb & (s <= 3), F.lit("Onboarding < 30 / <=U3"))
           .otherwise(F.lit("Ok")))
    return df.withColumns({"live_text": live, "onboarding_text": onb})


def hygiene_rules(use_cases: DataFrame, as_of: date, threshold: int = 10000) -> DataFrame:
    """Every failed hygiene check, in fixed order, and a flag."""
    df = open_stage(use_cases).withColumns(document_columns(threshold))
    return with_hygiene(df.withColumn("eval_status", eval_status(threshold)), as_of, threshold)


def with_hygiene(df: DataFrame, as_of: date, threshold: int = 10000) -> DataFrame:
    """Adds the failed hygiene checks to rows that carry document columns."""
    df = _countdowns(df, as_of)
    s, h, L, O = F.col("stage_number"), F.col("health"), F.col("_L"), F.col("_O")
    tests = [
        h.isNull(),
        L < 0,
        (O < 0) & (s < 5),
        L.between(0, 30) & (h == "Red"),
        F.col("eval_status") == "Required",
        F.col("onboarding_link").isNull() & (F.col("monthly_amount") >= threshold) & (s == 4),
    ]
    checks = F.array_compact(F.array(*[F.when(t, F.lit(m)) for t, m in zip(tests, HYGIENE_MESSAGES)]))
    return df.withColumn("failed_checks", checks) \
             .withColumn("has_hygiene_issues", F.size("failed_checks") > 0)


def priority_alert(use_cases: DataFrame, as_of: date, horizon: int = 60) -> DataFrame:
    """The first matching alert rule as (category, message)."""
    df = _countdowns(open_stage(use_cases), as_of)
    s, h, L, O = F.col("stage_number"), F.col("health"), F.col("_L"), F.col("_O")
    near_onb = O.between(0, 30)
    rules = [  # (test, category, message) in priority order
        (L < 0, "Hygiene", "Go live date in the past"),
        (h.isNull(), "Hygiene", "Health status not defined"),
        ((O < 0) & (s < 5), "Hygiene", "Past Onboarding date / not U5"),
        ((L < 30) & (s < 5), "Warning", "Go live < 30 / Not U5"),
        ((L < 30) & (h == "Red"), "Warning", "Go live < 30 days / Red"),
        ((L < 30) & (h == "Yellow"), "Warning", "Go live < 30 days / Yellow"),
        (L < 30, "Warning", "Go live < 30"),
        (near_onb & (s < 5) & (h == "Red"), "Warning", "Onboarding < 30 / Red"),
        (near_onb & (s < 5) & (h == "Yellow"), "Warning", "Onboarding < 30 / Yellow"),
        (near_onb & (s <= 3), "Warning", "Onboarding < 30 / <=U3"),
        (near_onb & (s == 4), "Warning", "Onboarding < 30 / U4"),
        ((L < horizon) & (s == 5), "Opportunity", f"Go live < {horizon} / U5"),
        (O.between(0, horizon) & s.between(2, 3), "Opportunity", "Tech win to accelerate"),
    ]
    alert = F.lit(None).cast("struct<category:string,message:string>")
    for test, cat, msg in reversed(rules):
        alert = F.when(test, F.struct(F.lit(cat).alias("category"), F.lit(msg).alias("message"))).otherwise(alert)
    return df.withColumn("_alert", alert).withColumns(
        {"category": F.col("_alert.category"), "message": F.col("_alert.message")}).drop("_alert")


# --------------------------------------------------------------------------- owners

def open_use_cases(use_cases: DataFrame, owners_active: DataFrame, summary: DataFrame,
                   scope: Scope) -> DataFrame:
    """Open incremental use cases of one scope, one row per use case and each
    active owner listed in its path, with defaults and blocker counts."""
    ucs = open_case_filter(use_cases, scope).withColumnRenamed("owner_id", "case_owner_id")
    people = owners_active.select("owner_id", F.col("email").alias("owner_email"))
    pairs = hierarchy_join(ucs, people, "path", "owner_email")
    counts = summary.select("use_case_id", "blocked_count", "friction_count")
    out = pairs.join(counts, "use_case_id", "left")
    return out.withColumns({
        "raw_health": F.col("health"),
        "raw_monthly_amount": F.col("monthly_amount"),
        "monthly_amount": F.coalesce("monthly_amount", F.lit(0).cast("decimal(18,2)")),
        "health": F.coalesce("health", F.lit("Unknown")),
        "partner": F.coalesce("partner", F.lit("No")),
        "delivery_architect": F.coalesce("delivery_architect", F.lit("No")),
        "blocked_count": F.coalesce("blocked_count", F.lit(0).cast("bigint")),
        "friction_count": F.coalesce("friction_count", F.lit(0).cast("bigint")),
    })


def approval_summary(approvals: DataFrame, open_cases: DataFrame, scope: Scope, links: Links) -> DataFrame:
    """Per open use case, its approval requests as one text in code-point order."""
    ids = open_cases.select("use_case_id").distinct()
    rows = scoped(approvals, scope).join(ids, "use_case_id", "left_semi")
    link = html_link(F.concat(F.lit(links.approval), F.col("request_id"), F.lit("/view")),
                     F.col("name"), new_tab=False)
    item = F.concat(link, F.lit(": "), F.col("type"), F.lit(" - "), F.col("owner_name"),
                    F.lit(" ("), F.col("status"), F.lit(")"))
    return rows.groupBy("use_case_id").agg(
        F.array_join(F.array_sort(F.collect_list(item)), ". ").alias("summary"))


def onboarding_gantt(use_cases: DataFrame, scope: Scope, first_fiscal_year: int, n_months: int = 24,
                     fy_start_month: int = 2) -> DataFrame:
    """One row per open use case and calendar month whose first day lies between
    onboarding and go-live (inclusive); only those months are generated."""
    from tidemark.plans.reference_data import month_offset, with_calendar_months
    ucs = open_case_filter(use_cases, scope)
    onb, live = F.col("onboarding_date"), F.col("live_date")
    first = month_offset(onb, first_fiscal_year, fy_start_month) + F.when(F.dayofmonth(onb) == 1, 0).otherwise(1)
    last = month_offset(live, first_fiscal_year, fy_start_month)
    rows = with_calendar_months(ucs, first_fiscal_year, n_months, fy_start_month, first, last)
    return rows.withColumn("health", F.coalesce("health", F.lit("Unknown")))
