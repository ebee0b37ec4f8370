"""Predict churn for recently active listeners."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.clock import DAY_MS, period_number
from tunelake.functions.events import is_play
from tunelake.functions.text import is_non_empty
from tunelake.models.classifier import fit_logistic_regression
from tunelake.sources.scratch import checkpoint

RECENT_DAYS = 28
INACTIVITY_DAYS = 14

# Pages that indicate user dissatisfaction.
_COMPLAINT_PAGES = ("Dislike", "Downgrade", "Error", "Help")


def churn_scores(
    events: DataFrame, cutoff_ms: int, training_cutoffs: int = 6
) -> DataFrame:
    """Predict each recent listener's probability (`score`) of no plays in the next two weeks.

    The model trains on snapshots at `training_cutoffs` earlier weekly cutoffs whose two-week label
    windows end by `cutoff_ms`. This limits the lookback to 35 days plus a week per training cutoff,
    77 days by default. `churned` is the observed label, based only on the available events.
    """
    training_offsets = [-INACTIVITY_DAYS - 7 * week for week in range(training_cutoffs)]
    snapshots = checkpoint(_build_snapshots(events, cutoff_ms, [0, *training_offsets]))
    idle_days = F.col("idle_days")
    active_days = F.col("active_days")
    features = {
        "idle days": F.log(idle_days),
        "active days": F.log(active_days),
        "active days in the last week": F.log1p("last_week_days"),
        "visits overdue": F.log1p(
            (idle_days - 1) * active_days / F.col("observed_days")
        ),
        "plays per active day": F.log(F.col("plays") / active_days),
        "share of paid plays": F.col("paid_plays") / F.col("plays"),
        "complaints per play": F.log1p(F.col("complaints") / F.col("plays")),
    }
    score = fit_logistic_regression(
        snapshots.filter(F.col("cutoff") < 0), features, F.col("churned")
    )
    return snapshots.filter(F.col("cutoff") == 0).select(
        "user_id", "churned", score.alias("score")
    )


def _build_snapshots(
    events: DataFrame, cutoff_ms: int, cutoff_days: list[int]
) -> DataFrame:
    """Compute each recent listener's prior activity and churn label at each cutoff, in one scan."""
    start_ms = cutoff_ms + (min(cutoff_days) - RECENT_DAYS) * DAY_MS
    daily_activity = (
        events.filter(is_non_empty("userId"))
        .filter(F.col("ts").between(start_ms, cutoff_ms + INACTIVITY_DAYS * DAY_MS - 1))
        .groupBy("userId", period_number(F.col("ts") - cutoff_ms, DAY_MS).alias("day"))
        .agg(
            F.count_if(is_play()).alias("plays"),
            F.count_if(is_play() & (F.col("level") == "paid")).alias("paid_plays"),
            F.count_if(F.col("page").isin(*_COMPLAINT_PAGES)).alias("complaints"),
        )
    )
    age_days = F.col("cutoff") - F.col("day")
    is_before_cutoff = age_days > 0
    has_plays = F.col("plays") > 0

    def sum_before_cutoff(column: str) -> Column:
        return F.sum(F.when(is_before_cutoff, F.col(column))).alias(column)

    return (
        daily_activity.withColumn("cutoff", F.explode(F.lit(cutoff_days)))
        .filter(age_days.between(1 - INACTIVITY_DAYS, RECENT_DAYS))
        .groupBy(F.col("userId").alias("user_id"), "cutoff")
        .agg(
            F.min(F.when(is_before_cutoff & has_plays, age_days)).alias("idle_days"),
            F.max(F.when(is_before_cutoff & has_plays, age_days)).alias(
                "observed_days"
            ),
            F.count_if(is_before_cutoff & has_plays).alias("active_days"),
            F.count_if(is_before_cutoff & has_plays & (age_days <= 7)).alias(
                "last_week_days"
            ),
            (F.count_if(~is_before_cutoff & has_plays) == 0).alias("churned"),
            *map(sum_before_cutoff, ("plays", "paid_plays", "complaints")),
        )
        .filter(F.col("active_days") > 0)
    )
