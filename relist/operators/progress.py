"""Analyze the progress log of an interrupted transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relist.model import TRANSFER_STEPS


def find_log_gaps(log_df: DataFrame, listing_ids: DataFrame) -> DataFrame:
    """Return each (step, listing) pair where the log and the run's id list disagree.

    `gap` is 'never_logged', 'unfinished' (attempted, with no 'written' or 'empty' outcome) or
    'unexpected' (logged, but not part of the run). `attempts` counts distinct log entries.
    """
    logged_df = log_df.groupBy("step", "listing_id").agg(
        F.expr("count(DISTINCT entry_id) AS attempts"),
        F.expr("any(outcome IN ('written', 'empty')) AS finished"),
    )
    planned_df = listing_ids.selectExpr(
        f"explode(array{TRANSFER_STEPS}) AS step", "listing_id", "true AS planned"
    )
    gaps_df = planned_df.join(logged_df, ["step", "listing_id"], "full").selectExpr(
        "step",
        "listing_id",
        """CASE WHEN planned IS NULL THEN 'unexpected' WHEN attempts IS NULL THEN 'never_logged'
                WHEN finished IS NOT TRUE THEN 'unfinished' END AS gap""",
        "coalesce(attempts, 0) AS attempts",
    )
    return gaps_df.filter("gap IS NOT NULL")
