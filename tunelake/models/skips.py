"""Predict whether a play will be skipped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.models.classifier import fit_logistic_regression
from tunelake.operators.joins import lookup_join
from tunelake.sources.scratch import spooled
from tunelake.star.sessions import judged_plays

# Grouping keys for each entity whose historical skip rate is used as a feature.
_ENTITY_KEYS = {"user": ["userId"], "artist": ["artist"], "song": ["artist", "song"]}

# Pseudocount of plays used to smooth each skip rate towards the global rate.
_PRIOR_PLAYS = 20


def skip_scores(events: DataFrame, cutoff_ms: int) -> DataFrame:
    """Predict the skip probability (`score`) of each labelled play at or after the cutoff.

    Fits a logistic regression on song length and historical user, artist and song skip rates. It
    trains on plays whose `next_ts` is also before the cutoff. Training rates are leave-one-out to
    avoid target leakage: as at scoring time, a play never contributes to its own rates.
    """
    plays = spooled(
        judged_plays(events).withColumn("known", F.col("next_ts") < cutoff_ms)
    )
    history = plays.filter("known")
    num_plays, num_skips = history.agg(F.count("*"), F.count_if("skipped")).first()
    global_rate = (num_skips + 1) / (num_plays + 2)

    features = {"length": F.log1p(F.greatest("length", F.lit(0.0)))}
    for entity, keys in _ENTITY_KEYS.items():
        counts = F.struct(
            F.count("*").alias("judged"), F.count_if("skipped").alias("skips")
        )
        entity_counts = spooled(
            history.groupBy(*keys).agg(counts.alias(f"{entity}_tally"))
        )
        plays = lookup_join(plays, entity_counts, keys, "left")
        features[f"{entity} rate"] = _skip_log_odds(
            F.col(f"{entity}_tally"), global_rate
        )

    score = fit_logistic_regression(plays.filter("known"), features, F.col("skipped"))
    return plays.filter(F.col("ts") >= cutoff_ms).select(
        F.col("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        "ts",
        "artist",
        "song",
        "length",
        "skipped",
        score.alias("score"),
    )


def _skip_log_odds(counts: Column, global_rate: float) -> Column:
    is_training_play = F.col("known")
    is_training_skip = F.col("known") & F.col("skipped")
    num_plays = F.coalesce(counts["judged"], F.lit(0)) - is_training_play.cast("int")
    num_skips = F.coalesce(counts["skips"], F.lit(0)) - is_training_skip.cast("int")
    smoothed_rate = (num_skips + _PRIOR_PLAYS * global_rate) / (
        num_plays + _PRIOR_PLAYS
    )
    return F.log(smoothed_rate / (1 - smoothed_rate))
