"""Set similarity join using MinHash LSH for candidate pairs and exact counts for verification.

Identical sets are deduplicated to one representative owner until the final step, so large groups of
duplicates don't skew every band. Sets are never collected, so they can be of any size.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.operators.baskets import frequent_pairs
from tunelake.operators.joins import lookup_join
from tunelake.operators.sizing import get_shuffle_partitions
from tunelake.sources.scratch import checkpoint

# Five hashes per band make a collision of sets with similarity 0.1 three thousand times rarer
# than one at 0.5.
_BAND_HASHES = 5

# Number of bands aggregated per row, limited to keep the generated code small enough to compile.
_BANDS_PER_ROW = 6

# A set with more items than this is hashed by several tasks.
_ITEMS_PER_TASK = 1000


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1, miss_rate: float = 0.01
) -> DataFrame:
    """Find owner pairs `a` < `b` whose sets have a Jaccard `similarity` of at least `threshold`.

    `members` holds distinct (`owner`, `item`) rows. `shared` and `similarity` are exact. The false
    negative rate is `miss_rate` for pairs at the threshold and much lower for more similar pairs.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError("The threshold must lie in (0, 1] and the miss rate in (0, 1)")
    members = checkpoint(members)
    owners = checkpoint(_assign_set_ids(members, min_size))
    distinct_sets = owners.filter(F.col("owner") == F.col("set")).drop("set")
    members = lookup_join(members, distinct_sets, ["owner"])

    candidates = frequent_pairs(checkpoint(_buckets(members, threshold, miss_rate)), 1)
    return (
        _verify_candidates(candidates, members, threshold)
        .join(owners.select("set", "owner").toDF("a", "one"), "a")
        .join(owners.select("set", "owner").toDF("b", "other"), "b")
        .select(
            F.least("one", "other"), F.greatest("one", "other"), "shared", "similarity"
        )
        .union(_pair_owners_of_equal_sets(owners))
        .toDF("a", "b", "shared", "similarity")
    )


def _assign_set_ids(members: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's set `size` and `set` id, which is the smallest owner with the same set.

    Identical sets are detected by an order-independent 128-bit hash of their items.
    """
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(half), "item")).alias(half)
        for half in ("high", "low")
    ]
    fingerprints = (
        members.groupBy("owner")
        .agg(F.count("*").alias("size"), *hash_halves)
        .filter(F.col("size") >= min_size)
    )
    fingerprint_cols = ["size", "high", "low"]
    set_ids = fingerprints.groupBy(*fingerprint_cols).agg(F.min("owner").alias("set"))
    return lookup_join(fingerprints, set_ids, fingerprint_cols).select(
        "owner", "size", "set"
    )


def _buckets(members: DataFrame, threshold: float, miss_rate: float) -> DataFrame:
    """Return one LSH bucket (`basket`) per signature band, with the owner and set size as `item`."""
    band_miss_rate = 1 - threshold**_BAND_HASHES
    num_bands = math.log(miss_rate, band_miss_rate) if band_miss_rate > 0 else 1
    seeds = list(range(math.ceil(num_bands / _BANDS_PER_ROW)))
    band_hashes = [
        F.xxhash64(
            *[
                F.min(F.xxhash64("token", F.lit(band_start + offset)))
                for offset in range(_BAND_HASHES)
            ]
        )
        for band_start in range(0, _BANDS_PER_ROW * _BAND_HASHES, _BAND_HASHES)
    ]
    # Co-locate a set's items so that it shuffles one partial signature instead of one per task.
    salt = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / _ITEMS_PER_TASK))
    return (
        members.repartition(get_shuffle_partitions(members.sparkSession), "owner", salt)
        .withColumn("seed", F.explode(F.lit(seeds)))
        .withColumn("token", F.xxhash64("seed", "item"))
        .groupBy("owner", "size", "seed")
        .agg(F.array(*band_hashes).alias("bands"))
        .select(
            F.explode("bands").alias("basket"), F.struct("owner", "size").alias("item")
        )
    )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Prune pairs by size ratio, then keep those whose exact similarity meets the threshold."""
    sizes = F.col("a.size"), F.col("b.size")
    items = members.select("owner", "item")
    return (
        candidates.filter(F.least(*sizes) / F.greatest(*sizes) >= threshold)
        .select(
            F.col("a.owner").alias("a"),
            F.col("b.owner").alias("b"),
            sum(sizes).alias("total"),
        )
        .join(items.toDF("a", "item"), "a")
        .join(items.toDF("b", "item"), ["b", "item"], "left_semi")
        .groupBy("a", "b", "total")
        .agg(F.count("*").alias("shared"))
        .withColumn("similarity", F.col("shared") / (F.col("total") - F.col("shared")))
        .filter(F.col("similarity") >= threshold)
    )


def _pair_owners_of_equal_sets(owners: DataFrame) -> DataFrame:
    """Return all pairs of owners with identical sets, with a similarity of 1.0."""
    baskets = owners.select(
        F.col("set").alias("basket"), F.struct("owner", "size").alias("item")
    )
    return frequent_pairs(baskets, 1).select("a.owner", "b.owner", "a.size", F.lit(1.0))
