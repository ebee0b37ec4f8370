"""Find and remove the training documents that contain passages of benchmark items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm.identity import (
    DOCUMENT_KEY,
    select_with_document_key,
    exclude_documents,
)
from tunelake.llm.phrase_index import build_postings, find_phrases, hash_terms
from tunelake.llm.workspace import broadcast_if_small, workspace
from tunelake.operators.joins import lookup_join
from tunelake.sources.scratch import spooled


def find_benchmark_matches(
    postings: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Return the `find_phrases` matches for the benchmark's n-grams, with their `item_id`.

    An n-gram is `ngram_size` consecutive words of an item. A shorter item yields a single n-gram,
    and an item without words yields none.
    """
    words = F.col("words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - ngram_size + 1, F.lit(1)))
    ngrams = spooled(
        benchmark.select("item_id", hash_terms("text").alias("words"))
        .filter(F.size(words) > 0)
        .withColumn("first", F.explode(starts))
        .select("item_id", F.slice(words, F.col("first"), ngram_size).alias("terms"))
        .withColumn("phrase", F.xxhash64("terms"))
        .distinct()
    )
    matches = find_phrases(postings, ngrams.select("phrase", "terms").distinct(), slop)
    return matches.join(broadcast_if_small(ngrams.drop("terms")), "phrase").drop(
        "phrase"
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 2
) -> DataFrame:
    """Compute benchmark contamination metrics over the full text of every row.

    - `n_words`: number of words in the text.
    - `n_hit`: number of words covered by an exact n-gram match.
    - `n_items`: number of items with an exact n-gram match.
    - `items_sha256`: digest of those items' IDs, sorted as strings and joined with commas.
    - `contaminated`: whether any word is covered by an exact match.
    - `n_near_items`: number of items with an n-gram whose words all occur within `slop` of their
      expected positions.

    Null and empty texts have no words, and duplicate rows get identical results. Items that share
    an ID count once; an item with a null ID contributes to `n_hit` but not to the item counts. An
    empty benchmark yields no matches, and an empty corpus no rows. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as spool:
        postings = spool(build_postings(docs))
        matches = find_benchmark_matches(postings, benchmark, ngram_size, slop)
        lengths = spooled(
            postings.groupBy(*DOCUMENT_KEY).agg(
                (F.max("position") + 1).alias("n_words")
            )
        )

    position = F.explode(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    ).alias("position")
    hit_positions = matches.filter("exact").select(*DOCUMENT_KEY, position)
    hit_counts = hit_positions.groupBy(*DOCUMENT_KEY).agg(
        F.count_distinct("position").alias("n_hit")
    )
    exact_item_id = F.when(F.col("exact"), F.col("item_id").cast("string"))
    items = matches.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(exact_item_id)).alias("items"),
        F.size(F.collect_set("item_id")).alias("n_near_items"),
    )
    match_stats = lookup_join(
        items.withColumn("n_items", F.size("items")), hit_counts, DOCUMENT_KEY, "left"
    )
    metrics = spooled(lookup_join(lengths, match_stats, DOCUMENT_KEY, "left"))
    report = lookup_join(
        select_with_document_key(docs).drop("text"), metrics, DOCUMENT_KEY, "left"
    )
    count_cols = ["n_words", "n_hit", "n_items", "n_near_items"]
    return report.withColumns(
        {name: F.zeroifnull(name).cast("long") for name in count_cols}
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near_items",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Drop rows that contain an exact match of any benchmark n-gram, preserving all columns."""
    with workspace(docs.sparkSession) as spool:
        matches = find_benchmark_matches(
            spool(build_postings(docs)), benchmark, ngram_size
        )
    return exclude_documents(docs, spooled(matches.select(*DOCUMENT_KEY).distinct()))
