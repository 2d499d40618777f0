"""Account tier transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    element_at,
    lit,
)

from shelfline.functions.dates import month_of
from shelfline.functions.retail import (
    ACCOUNT_TIERS,
    BASE_ACCOUNT_TIER,
    raw_account_tier,
)
from shelfline.operators.ordered import previous_non_null, with_running_aggregates
from shelfline.operators.versions import START, has_positive_duration
from shelfline.plans.entities import get_account_versions
from shelfline.sources.bronze import ACCOUNTS, Bronze


def tier_transitions(accounts: DataFrame) -> DataFrame:
    """Return non-deleted versions whose tier differs from the previous one. Ties on start time use the highest tier."""
    tiers_descending = lit([*(name for name, _, _ in ACCOUNT_TIERS), BASE_ACCOUNT_TIER])
    highest_tier_rank = F.min(
        array_position(tiers_descending, raw_account_tier())
    ).cast("int")
    tiers = (
        get_account_versions(accounts)
        .filter(~col("IsDeleted") & has_positive_duration())
        .groupBy("account_id", col(START).alias("moved_at"))
        .agg(element_at(tiers_descending, highest_tier_rank).alias("to_tier"))
    )
    transitions = with_running_aggregates(
        tiers, ["account_id"], ["moved_at"], from_tier=previous_non_null(col("to_tier"))
    )
    return transitions.filter("from_tier != to_tier")


def account_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tier transitions and distinct accounts by month, previous tier and new tier."""
    transitions = tier_transitions(Bronze(spark, data_dir).read(ACCOUNTS))
    return transitions.groupBy(
        month_of("moved_at").alias("move_month"), "from_tier", "to_tier"
    ).agg(count("*").alias("moves"), count_distinct("account_id").alias("accounts"))
