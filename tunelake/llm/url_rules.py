"""URL filtering with allow/block lists and association rules mined from labelled URLs.

FP-growth finds frequent itemsets of URL tokens for each verdict. Rules are pruned by support and
confidence and applied in rank order, as in classification by association (Liu, Hsu and Ma, 1998).
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.identity import ascii_lower
from tunelake.llm.workspace import Spool, broadcast_if_small, workspace
from tunelake.operators.joins import lookup_join
from tunelake.sources.scratch import spooled

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_WORD_PATTERN = r"\p{L}[\p{L}\p{N}]*"
_MINED_RULES_SCHEMA = "tokens array<string>, verdict string, confidence double, support double, anchor string"
_ITEMSET_COUNTS_SCHEMA = (
    "tokens array<string>, hits long, misses long, anchor string, verdict string"
)

# (tokens, hits, misses) per prefix path. Hits count URLs with the target verdict, misses the rest.
_PrefixPaths = list[tuple[tuple[str, ...], int, int]]


def extract_url_part(url: Column | str, part_name: str) -> Column:
    """Extract the `host` (ASCII-lowercased), `path` or `query` of a URL.

    Returns an empty string if the URL is null or has no `://`.
    """
    part = F.regexp_extract(
        url, _URL_PARTS_PATTERN, 1 + ("host", "path", "query").index(part_name)
    )
    return F.coalesce(ascii_lower(part) if part_name == "host" else part, F.lit(""))


def tokenize_url(url: Column | str) -> Column:
    """Split a URL into distinct tokens prefixed by part: `host:blog`, `path:en`, `query:ref`."""

    def tokenize_part(part_name: str) -> Column:
        words = F.regexp_extract_all(
            ascii_lower(extract_url_part(url, part_name)), F.lit(_WORD_PATTERN), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{part_name}:"), word))

    return F.array_distinct(
        F.concat(tokenize_part("host"), tokenize_part("path"), tokenize_part("query"))
    )


def apply_listed_rules(pages: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return the longest matching listed `rule` and its `verdict` for each distinct matched `url`.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix
    of the URL's path. Block rules win ties on length. Rules containing a null are ignored.
    """
    listed_rules = spooled(listed_rules.select("host", "path", "verdict").dropna())
    max_labels = listed_rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    host_suffixes = [
        F.substring_index("host", ".", -num_labels)
        for num_labels in range(1, max_labels + 1)
    ]
    rule = F.concat("host", "path")
    return (
        pages.select("url", extract_url_part("url", "host").alias("host"))
        .select(
            "url", F.explode(F.array_distinct(F.array(*host_suffixes))).alias("host")
        )
        .join(broadcast_if_small(listed_rules, 64 + F.octet_length(rule)), "host")
        .filter(extract_url_part("url", "path").startswith(F.col("path")))
        .groupBy("url")
        .agg(
            F.max(F.struct(F.length(rule), "verdict", rule.alias("rule"))).alias(
                "longest"
            )
        )
        .select("url", "longest.rule", "longest.verdict")
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.9,
    min_count: int = 3,
) -> DataFrame:
    """Mine rules (`tokens`, `verdict`, `confidence`, `support`) from (`url`, `verdict`) rows.

    A rule must hold for at least a `min_support` fraction of the URLs and at least `min_count`
    URLs. It is pruned unless its confidence exceeds that of every parent rule (one token removed).
    `anchor` is its least frequent token. Rows containing a null are ignored and duplicates count
    once.

    Neither URLs nor rules are limited in length. The search skips only itemsets whose rules are
    guaranteed to be pruned, such as those with tokens that always co-occur.
    """
    spark = labelled_urls.sparkSession
    with workspace(spark) as spool:
        transactions = spool(
            labelled_urls.select("url", "verdict")
            .filter(F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
            .distinct()
            .withColumn("tokens", tokenize_url("url"))
        )
        num_transactions = transactions.count()
        min_hits = max(1, min_count, math.ceil(min_support * num_transactions))
        if num_transactions < min_hits:
            return spark.createDataFrame([], _MINED_RULES_SCHEMA)

        def mine_itemsets(pattern_base: pa.Table) -> pa.Table:
            anchor = pattern_base["anchor"][0].as_py()
            verdict = pattern_base["verdict"][0].as_py()
            paths = list(
                zip(
                    *pattern_base.select(["tokens", "hits", "misses"])
                    .to_pydict()
                    .values()
                )
            )
            rows = [
                (*itemset, anchor, verdict)
                for itemset in _grow_itemsets((anchor,), paths, min_hits)
            ]
            records = [dict(zip(pattern_base.column_names, row)) for row in rows]
            return pa.Table.from_pylist(records, pattern_base.schema)

        pattern_bases = _build_conditional_pattern_bases(
            transactions, min_hits, spool
        ).groupBy("anchor", "verdict")
        itemset_counts = spool(
            pattern_bases.applyInArrow(mine_itemsets, _ITEMSET_COUNTS_SCHEMA)
        )
        return spooled(_prune_rules(itemset_counts, num_transactions, min_confidence))


def apply_mined_rules(pages: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Return the best mined rule's `tokens` and `verdict` for each distinct matched `url`.

    A rule matches if the URL contains all its tokens. Rules are indexed by their least frequent
    token to limit candidate pairs. They are ranked by confidence, then support; block rules win
    any remaining ties.
    """
    rule_index = broadcast_if_small(
        mined_rules, 128 + 4 * F.octet_length(F.array_join("tokens", ""))
    )
    return (
        pages.select("url", tokenize_url("url").alias("found"))
        .withColumn("anchor", F.explode("found"))
        .join(rule_index, "anchor")
        .filter(F.size(F.array_except("tokens", "found")) == 0)
        .groupBy("url")
        .agg(
            F.max(F.struct("confidence", "support", "verdict", "tokens")).alias("best")
        )
        .select("url", "best.tokens", "best.verdict")
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns `page_id`, `host`, `path`, the listed `rule`, `verdict` and the applied `mined_rule`.
    Listed rules take precedence over mined rules. Unmatched URLs are allowed, including null or
    malformed ones. Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    pages = pages.select("page_id", "url")
    mined_matches = apply_mined_rules(pages, mined_rules).withColumnRenamed(
        "verdict", "learned"
    )
    matches = apply_listed_rules(pages, listed_rules).join(mined_matches, "url", "full")
    return lookup_join(pages, matches, ["url"], "left").select(
        "page_id",
        extract_url_part("url", "host").alias("host"),
        extract_url_part("url", "path").alias("path"),
        "rule",
        F.coalesce("verdict", "learned", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("rule").isNull(), F.array_join("tokens", " ")).alias("mined_rule"),
    )


def _build_conditional_pattern_bases(
    transactions: DataFrame, min_hits: int, spool: Spool
) -> DataFrame:
    """Count the prefix paths of more frequent `tokens` for each frequent `anchor` and `verdict`."""
    verdict_counts = [
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    url_tokens = transactions.select(
        "url", "verdict", F.explode("tokens").alias("token")
    )
    frequent_tokens = spool(
        url_tokens.groupBy("token")
        .agg(F.count("*").alias("n"), *verdict_counts)
        .filter(F.greatest(ALLOW, BLOCK) >= min_hits)
        .select("token", "n")
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("n", "token")), asc=False)
    is_allow = F.col("verdict") == ALLOW
    hits = F.when(is_allow, F.col(ALLOW)).otherwise(F.col(BLOCK))
    misses = F.when(is_allow, F.col(BLOCK)).otherwise(F.col(ALLOW))
    return (
        url_tokens.join(
            broadcast_if_small(frequent_tokens, 64 + F.octet_length("token")), "token"
        )
        .groupBy("url", "verdict")
        .agg(sorted_tokens["token"].alias("path"))
        .groupBy("path")
        .agg(*verdict_counts)
        .select("*", F.posexplode("path").alias("place", "anchor"))
        .groupBy("anchor", F.slice("path", 1, F.col("place")).alias("tokens"))
        .agg(F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK))
        .withColumn("verdict", F.explode(F.lit([ALLOW, BLOCK])))
        .select(
            "tokens", hits.alias("hits"), misses.alias("misses"), "anchor", "verdict"
        )
    )


def _grow_itemsets(
    itemset: tuple[str, ...], paths: _PrefixPaths, min_hits: int
) -> Iterator[tuple[list, int, int]]:
    """Yield a frequent itemset and its extensions from `paths`, with hit and miss counts.

    A token present in every miss can only reduce hits, for this itemset and any superset. It
    cannot increase confidence, so it is skipped.
    """
    total_hits = sum(path[1] for path in paths)
    total_misses = sum(path[2] for path in paths)
    if total_hits < min_hits:
        return
    yield sorted(itemset), total_hits, total_misses
    hits, misses = Counter(), Counter()
    for path, path_hits, path_misses in paths:
        for token in path:
            hits[token] += path_hits
            misses[token] += path_misses
    candidates = [
        token
        for token in hits
        if hits[token] >= min_hits and misses[token] < total_misses
    ]
    sort_keys = {token: (-misses[token], token) for token in candidates}
    fp_tree = defaultdict(lambda: [0, 0])
    for path, path_hits, path_misses in paths:
        branch = tuple(sorted(sort_keys.keys() & path, key=sort_keys.get))
        for end in range(len(branch)):
            node = fp_tree[branch[: end + 1]]
            node[0] += path_hits
            node[1] += path_misses
    pattern_bases = defaultdict(list)
    for branch, node in fp_tree.items():
        pattern_bases[branch[-1]].append((branch[:-1], *node))
    for token, pattern_base in pattern_bases.items():
        yield from _grow_itemsets((*itemset, token), pattern_base, min_hits)


def _prune_rules(
    itemset_counts: DataFrame, num_transactions: int, min_confidence: float
) -> DataFrame:
    """Keep rules that meet `min_confidence` and have higher confidence than every parent rule.

    A parent rule has one token removed. If the search skipped a parent, the rule contains the same
    uninformative token and is pruned too.
    """
    hits = F.col("hits")
    confidence = (hits / (hits + F.col("misses"))).alias("confidence")
    support = (hits / num_transactions).alias("support")
    rules = itemset_counts.select("tokens", "verdict", confidence, support, "anchor")
    parent_rules = rules.select("tokens", "verdict", "confidence").toDF(
        "others", "verdict", "before"
    )
    return (
        rules.filter(F.col("confidence") >= min_confidence)
        .withColumn("token", F.explode("tokens"))
        .withColumn("others", F.array_except("tokens", F.array("token")))
        .join(parent_rules, ["others", "verdict"], "left")
        .groupBy(*rules.columns)
        .agg(F.count_if(F.col("before") < F.col("confidence")).alias("beaten"))
        .filter((F.size("tokens") == 1) | (F.col("beaten") == F.size("tokens")))
        .drop("beaten")
    )
