"""Rebuilding the org hierarchy from manager links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpointed


def rebuild_paths(owners: DataFrame) -> DataFrame:
    """Walk each owner's manager links to the top, by pointer doubling.

    An owner's walk holds the people met so far and whom it goes on with. Each round
    appends the walk of that person, so the known part doubles and the rounds grow
    with the logarithm of the depth. A walk ends at a NULL manager, at a manager id
    that matches no owner, or before a person it already holds (a cycle).
    """
    walks = checkpointed(owners.select("owner_id", F.array("email").alias("chain"), F.array("owner_id").alias("seen"),
                                       F.col("manager_id").alias("next")))
    while not walks.where(F.col("next").isNotNull()).isEmpty():
        ahead = walks.select(F.col("owner_id").alias("next"), F.col("chain").alias("_chain"), F.col("seen").alias("_seen"),
                             F.col("next").alias("_next"))
        again = F.col("_again")  # the first person ahead whom the walk already holds
        joined = walks.where(F.col("next").isNotNull()).join(ahead, "next", "left").withColumn(
            "_again", F.get(F.filter("_seen", lambda p: F.array_contains("seen", p)), F.lit(0)))
        length = F.when(again.isNull(), F.size("_seen")).otherwise((F.array_position("_seen", again) - 1).cast("int"))
        known = F.col("_seen").isNotNull()
        longer = joined.select(
            "owner_id",
            *[F.when(known, F.concat(c, F.slice(f"_{c}", F.lit(1), length))).otherwise(F.col(c)).alias(c) for c in ("chain", "seen")],
            F.when(again.isNull(), F.col("_next")).alias("next"))
        walks = checkpointed(walks.where(F.col("next").isNull()).unionByName(longer))
    return walks.select("owner_id", "chain")


def org_path_check(owners: DataFrame) -> DataFrame:
    """Built path per owner, its depth and top, and whether the stored path agrees."""
    built = rebuild_paths(owners)
    out = owners.select("owner_id", "path").join(built, "owner_id")
    stored = F.transform(F.split("path", ","), lambda t: F.trim(t))
    return out.select(
        "owner_id",
        F.array_join("chain", ",").alias("built_path"),
        (F.size("chain") - 1).alias("depth"),
        F.element_at("chain", -1).alias("top_email"),
        F.when(F.col("path").isNotNull(), stored == F.col("chain")).alias("path_matches"))
