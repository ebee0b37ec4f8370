"""Positional inverted index and phrase search, implemented with DataFrame operations only.

The index has one posting (`term`, document, `position`) per word occurrence. A search starts from
the postings of each phrase's rarest term and intersects them with those of its other terms, shifted
by their offsets in the phrase.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.identity import DOCUMENT_KEY, ascii_lower, select_with_document_key
from tunelake.llm.workspace import Spool, broadcast_if_small, workspace
from tunelake.operators.joins import lookup_join
from tunelake.sources.scratch import spooled

# Matches a word in lowercased text: a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_POSITIONS_PER_CELL = 32

# Sorting a segment's postings takes about 20 times the memory of its text.
_TEXT_BYTES_PER_SEGMENT = 4 << 20


def hash_terms(text: Column | str) -> Column:
    """Return the 64-bit hash of each word after ASCII lowercasing, or null for null text."""
    return F.transform(_extract_words(text), lambda word: F.xxhash64(word))


def build_postings(docs: DataFrame) -> DataFrame:
    """Build a full-text inverted index, to be stored once and queried repeatedly.

    Documents are repartitioned into segments of a few MB, and each task sorts one segment by term.
    This avoids shuffling postings, keeps task memory independent of input file size, and spreads a
    frequent term's posting list across all segments. Null and empty texts have no postings.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = select_with_document_key(docs).repartition(
        1 + text_bytes // _TEXT_BYTES_PER_SEGMENT, *DOCUMENT_KEY
    )
    words = segments.select(
        *DOCUMENT_KEY, F.posexplode(_extract_words("text")).alias("position", "word")
    )
    postings = words.select(F.xxhash64("word").alias("term"), *DOCUMENT_KEY, "position")
    return postings.sortWithinPartitions("term")


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all occurrences of `phrases`, given as distinct rows of `phrase` (an id) and `terms`.

    The result has `doc_id`, `text_hash`, `phrase`, `start`, `length` and `exact`. A phrase matches
    when each term is within `slop` positions of its expected position relative to the rarest term.
    The match is `exact` if no term is displaced. Duplicate postings count once, and empty phrases
    never match.
    """
    with workspace(postings.sparkSession) as spool:
        ranked_terms = spool(_rank_terms_by_rarity(postings, phrases, spool))
        rank = F.col("rank")
        anchor_postings = postings.join(
            broadcast_if_small(ranked_terms.filter(rank == 1)), "term"
        )
        start = (F.col("position") - F.col("offset")).alias("start")
        matches = anchor_postings.select(
            *DOCUMENT_KEY, "phrase", start, "length", F.lit(True).alias("exact")
        )
        # Filter on the second-rarest term first, so common terms are looked up in few documents.
        matches = _intersect_postings(
            spool(matches.distinct()), postings, ranked_terms, 2, F.lit(2), slop
        )
        matches = _intersect_postings(
            spool(matches), postings, ranked_terms, 3, F.col("length"), slop
        )
        return spooled(matches.distinct())


def _extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)


def _rank_terms_by_rarity(
    postings: DataFrame, phrases: DataFrame, spool: Spool
) -> DataFrame:
    """Return each phrase's terms with their `offset` and `rank` by ascending posting count."""
    terms = F.posexplode("terms").alias("offset", "term")
    terms = spool(phrases.select("phrase", F.size("terms").alias("length"), terms))
    distinct_terms = broadcast_if_small(terms.select("term").distinct())
    term_counts = (
        postings.join(distinct_terms, "term", "left_semi").groupBy("term").count()
    )
    rank = F.row_number().over(Window.partitionBy("phrase").orderBy("count", "offset"))
    return (
        lookup_join(terms, term_counts, ["term"], "left")
        .withColumn("rank", rank)
        .drop("count")
    )


def _intersect_postings(
    candidates: DataFrame,
    postings: DataFrame,
    ranked_terms: DataFrame,
    min_rank: int,
    max_rank: Column,
    slop: int,
) -> DataFrame:
    """Keep the candidates that also match all their terms ranked `min_rank` through `max_rank`."""
    terms = ranked_terms.filter(F.col("rank").between(min_rank, max_rank)).select(
        "phrase", "term", "offset"
    )
    pending = candidates.filter(F.col("length") >= min_rank)
    term_postings = postings.join(
        broadcast_if_small(terms.select("term").distinct()), "term", "left_semi"
    )
    doc_keys = broadcast_if_small(pending.select(*DOCUMENT_KEY).distinct())
    term_postings = lookup_join(term_postings, doc_keys, DOCUMENT_KEY, "left_semi")

    def to_bucket(position: Column) -> Column:
        return F.floor(position / _POSITIONS_PER_CELL)

    expected_pos = F.col("start") + F.col("offset")
    buckets = F.explode(
        F.sequence(to_bucket(expected_pos - slop), to_bucket(expected_pos + slop))
    )
    probes = pending.join(broadcast_if_small(terms), "phrase").withColumn(
        "cell", buckets
    )
    term_postings = term_postings.withColumn("cell", to_bucket(F.col("position")))
    distance = F.abs(F.col("position") - expected_pos)
    n_required = max_rank - min_rank + 1
    matched = (
        lookup_join(probes, term_postings, ["text_hash", "term", "cell", "doc_id"])
        .filter(distance <= slop)
        .groupBy(*candidates.columns)
        .agg(
            F.size(F.collect_set("offset")).alias("near"),
            F.size(F.collect_set(F.when(distance == 0, F.col("offset")))).alias(
                "in_place"
            ),
        )
        .filter(F.col("near") == n_required)
        .withColumn("exact", F.col("exact") & (F.col("in_place") == n_required))
    )
    return candidates.filter(F.col("length") < min_rank).union(
        matched.select(*candidates.columns)
    )
