"""The finished waterfall as one viewer sees it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import Scenario
from tidemark.plans.forecast import ORG_VIEW

OWN_VIEW = "Individual Forecast"
PEOPLE = ["email", "level_label", *[f"lead_{k}_{part}" for k in (1, 2, 3) for part in ("name", "email")]]
REGIONS = {"unit": ("business_unit", "parent_3"), "region_1": ("region_1", "parent_2"), "region_2": ("region_2", "parent_1"), "region_3": ("region_3", "parent_0")}


def viewer_forecast(waterfall: DataFrame, owners_seen: DataFrame, accounts: DataFrame, quarters: DataFrame, viewer: str, s: Scenario) -> DataFrame:
    """Waterfall rows of the owners the viewer may see, with names, leads, regions and weighted open value.

    The viewer's own owner-level rows form a view of their own. Regions are the
    owner's, or on account rows those of the account's territory. Days left are 0 for
    rows without open use cases.
    """
    people = owners_seen.select("owner_id", F.col("name").alias("owner_name"), *PEOPLE, *[F.col(o).alias(f"_owner_{n}") for n, (o, _) in REGIONS.items()])
    places = accounts.select("account_id", *[F.col(t).alias(f"_account_{n}") for n, (_, t) in REGIONS.items()])
    labels = F.broadcast(quarters.select("fiscal_year", "quarter", "quarter_label"))
    rows = waterfall.join(people, "owner_id").join(places, "account_id", "left").join(labels, ["fiscal_year", "quarter"], "left")
    org = F.col("view") == ORG_VIEW
    own = org & (F.lower("email") == viewer.strip().lower()) if viewer.strip() else F.lit(False)
    return rows.withColumns({
        **{n: F.when(org, F.col(f"_owner_{n}")).otherwise(F.col(f"_account_{n}")) for n in REGIONS},
        **{f"{h}_weighted": F.col(h) * F.lit(weight) for h, weight in s.confidence.items()},
        "days_left": F.when(F.col("has_open_cases"), F.col("days_left")).otherwise(0),
        "view": F.when(own, F.lit(OWN_VIEW)).otherwise(F.col("view")),
    })
