"""The wide use-case table: one row per (use case, owner) with enrichments,
approvals and period columns, and its per-viewer dashboard read."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import Links
from tidemark.functions import notes as nt
from tidemark.functions.fiscal import quarter_label_of
from tidemark.functions.paths import path_tokens
from tidemark.operators.relational import first_per_key
from tidemark.plans import use_cases as uc


def enriched_use_cases(use_cases: DataFrame, as_of: date, links: Links) -> DataFrame:
    """Per use case, every enrichment that does not depend on the owner. All of
    them are row-wise expressions, so they are added to one scan of the table."""
    base = use_cases.select(
        "use_case_id", "name", "account_id", "account_name", "account_group", "path", "stage",
        "stage_number", "health", "monthly_amount", "quarterly_amount", "onboarding_date",
        "live_date", "live_quarter_label", "products", "cloud", "is_migration",
        F.coalesce("migration_source", F.lit("N/A")).alias("migration_source"),
        "days_in_stage", "eval_path", "documents", "notes")
    out = uc.milestones(base, as_of)
    out = out.withColumn("stage_age", uc.stage_age(F.col("days_in_stage")))
    out = uc.document_status(out)
    n = F.col("notes")
    out = out.withColumns({
        "mitigation": nt.note_section(n, "[Risk Mitigation]"),
        "acceleration": nt.note_section(n, "[Acceleration]"),
        "is_keytechwin": nt.has_tag(n, "#keytechwin"),
        "planned_techwin_date": nt.tagged_date(n),
        **uc.link_columns(links),
    }).withColumn("manager_note", F.coalesce("mitigation", "acceleration"))
    out = uc.with_freshness(out, as_of).drop("matched_rule", "days_since_update")
    out = uc.with_slippage(out, as_of).drop("has_live_risk", "has_onboarding_risk")
    out = uc.with_hygiene(out, as_of)
    out = out.withColumn("hygiene_checks", F.array_join("failed_checks", "; "))
    return out.drop("documents", "notes", "failed_checks", "_L", "_O")


def use_case_detail(open_cases: DataFrame, enriched: DataFrame, counters: DataFrame,
                    approvals: DataFrame) -> DataFrame:
    """Enriched open use cases per owner on the hierarchy."""
    ec = enriched.drop("health", "monthly_amount", "account_id", "stage_number")
    out = open_cases.select("owner_id", "owner_email", "use_case_id", "account_id", "stage_number",
                            "health", "monthly_amount", "partner", "delivery_architect",
                            "blocked_count", "friction_count")
    out = out.join(ec, "use_case_id", "left").join(counters, "use_case_id", "left")
    return out.join(approvals.withColumnRenamed("summary", "approvals"), "use_case_id", "left") \
        .withColumn("approvals", F.coalesce("approvals", F.lit("N/A")))


def wide_report(detail: DataFrame, quarter_pivot: DataFrame, month_pivot: DataFrame) -> DataFrame:
    """Detail rows with zero-filled quarter and month columns."""
    period_cols = [c for c in quarter_pivot.columns + month_pivot.columns if c != "use_case_id"]
    out = detail.join(quarter_pivot, "use_case_id", "left").join(month_pivot, "use_case_id", "left")
    return out.fillna(0, subset=period_cols)


def viewer_report(wide: DataFrame, viewer: str = "") -> DataFrame:
    """Dashboard read for one viewer: use cases whose path lists the viewer (all
    when empty), one row per use case."""
    rows = wide
    if viewer:
        rows = rows.where(F.array_contains(path_tokens(F.col("path")), viewer.strip().lower()))
    return first_per_key(rows, ["use_case_id"], [F.col("owner_id").asc()]) \
        .withColumn("live_fiscal_quarter", quarter_label_of(F.col("live_date")))
