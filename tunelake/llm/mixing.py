"""Resample a corpus to match target weights for its sources and predicted domains.

Each document gets a sampling rate: its expected number of copies. Its tokens count fully toward its
source, and toward each domain in proportion to the posterior probability. The rates are bounded by
0 and a maximum rate, and minimise the squared errors between expected and target token totals, each
normalised by that source's or domain's size in the corpus. They are fitted by spectral projected
gradient descent (Birgin, Martínez and Raydan, 2000).

The rates stay in DataFrames; each step collects only the domain totals and a few aggregates. With
many sources, the per-source totals also stay in a DataFrame. With few sources, they are collected
to the driver, which avoids a join and a write per step.
"""

import json
import warnings
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.domains import DomainClassifier
from tunelake.llm.identity import DOCUMENT_KEY, document_join_condition
from tunelake.llm.workspace import Spool, broadcast_if_small, workspace
from tunelake.operators.joins import lookup_join
from tunelake.operators.sizing import choose_partition_count
from tunelake.sources.scratch import spooled

_MEMBER_COLUMNS = [*DOCUMENT_KEY, "source", "n_rows", "n_tokens", "posteriors"]
# Above this count, sources stay in a DataFrame. The optimizer takes the same steps either way.
_FEW_SOURCES = 500
# Distances between rates are token-weighted. Each document contributes twice, to its domains and to
# its source, so a step size of 0.5 never increases the loss.
_SAFE_STEP, _MAX_STEP = 0.5, 1e12
_MAX_ITERATIONS = 2000
_STEPS_PER_SPOOL = 6
_LOSS_HISTORY_SIZE = 8
# Below this token share, a source's tolerance scales with its size; otherwise any rate would pass.
_SMALL_SOURCE = 0.01
# Targets are infeasible when the loss provably cannot decrease by more than this fraction.
_OPTIMALITY_GAP = 0.01


class MissedTargetsWarning(UserWarning):
    """The domain and source weights cannot all be met within the maximum sampling rate."""


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with target (`wanted`) and `expected` token counts per domain.

    `rates` has one row per document: `doc_id`, `text_hash`, `source`, `n_rows`, `n_tokens`,
    `posteriors` by domain, `rate` and `copies`, which is the stochastically rounded rate.
    `sources` has one row per weighted `source`: its `size`, `wanted` and `expected` token counts.
    `match` is true if all targets are met.
    """

    rates: DataFrame
    sources: DataFrame
    wanted: dict[str, float]
    expected: dict[str, float]
    match: bool

    def resample(self, docs: DataFrame) -> DataFrame:
        """Repeat each corpus row `copies` times, preserving all columns."""
        copy_counts = self.rates.filter(F.col("copies") > 0).select(
            *DOCUMENT_KEY, "copies"
        )
        sampled = docs.join(
            broadcast_if_small(copy_counts), document_join_condition(docs, copy_counts)
        )
        copy_index = F.explode(F.sequence(F.lit(1), copy_counts["copies"]))
        return sampled.select(docs["*"], copy_index).select(docs["*"])

    def warn_if_missed(self) -> None:
        """Warn on missed targets, listing each domain and the source with the largest error."""
        if self.match:
            return
        totals = [
            (f"domain {name}", self.expected[name], target)
            for name, target in self.wanted.items()
        ]
        abs_error = F.abs(F.col("expected") - F.col("wanted"))
        if worst := self.sources.orderBy(abs_error.desc(), "source").first():
            totals.append((f"source {worst.source}", worst.expected, worst.wanted))
        details = "; ".join(
            f"{name}: {expected:.1f} of {target:.1f} tokens"
            for name, expected, target in totals
        )
        warnings.warn(
            f"The mix misses its weights. {details}", MissedTargetsWarning, stacklevel=2
        )


def tempered_weights(docs: DataFrame, exponent: float) -> DataFrame:
    """Compute each source's `weight` as its text size in bytes raised to `exponent`.

    An exponent below 1 flattens the distribution. Sources without words are dropped.
    """
    text_bytes = F.sum(F.octet_length("text"))
    has_words = F.bool_or(F.col("text").rlike(r"\S"))
    return (
        docs.groupBy("source")
        .agg(F.when(has_words, text_bytes**exponent).alias("weight"))
        .dropna()
    )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Mapping[str, float],
    source_weights: DataFrame | Mapping[str, float] | None = None,
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates that give each domain and source its share of the token budget.

    The token budget is `budget` times the corpus token count. Any number of sources can be
    weighted, using a mapping or a DataFrame of `source` and `weight`. Weighted sources split their
    combined share of the budget; a null or unlisted `source` has no target. Each total is fitted to
    within `tolerance` times the token budget, with a proportionally tighter bound for sources under
    1% of the tokens. If this is infeasible with rates up to `max_rate`, `match` is false and the
    closest rates are returned: their loss is provably within 1% of the minimum.

    Tokens are words; null and empty texts have none. Duplicate rows all count and share one rate,
    as do documents with the same source and posteriors. Empty input produces no rates, and extra
    columns are ignored.
    """
    spark = docs.sparkSession
    weight_by_domain = {domain: domain_weights[domain] for domain in classifier.domains}
    source_col = F.col("source") if source_weights else None
    if not isinstance(source_weights, DataFrame):
        weight_rows = [
            (name, float(weight)) for name, weight in (source_weights or {}).items()
        ]
        source_weights = spark.createDataFrame(
            weight_rows, "source string, weight double"
        )

    with workspace(spark) as spool:
        non_null_weights = source_weights.select(
            F.col("source").cast("string"), "weight"
        ).dropna()
        weights = spool(non_null_weights)
        min_weight = weights.agg(F.min("weight")).first()[0] or 0
        if min(budget, min_weight, *weight_by_domain.values()) < 0 or max_rate <= 0:
            raise ValueError(
                "Weights and budget must not be negative, and max_rate must be positive"
            )
        memberships = spool(classifier.memberships(docs, source_col))
        doc_partitions = choose_partition_count(spark, memberships.count())
        memberships = memberships.coalesce(doc_partitions)
        sources = _build_source_targets(memberships, weights, spool)
        size_aggs = [
            F.sum(_total_tokens() * F.col("posteriors")[k])
            for k in range(len(weight_by_domain))
        ]
        sizes = [size or 0.0 for size in memberships.agg(*size_aggs).first()]
        can_broadcast = (
            broadcast_if_small(sources, _estimate_source_bytes(len(sizes)))
            is not sources
        )
        n_sources = sources.count()
        source_partitions, optimizer_cls = (
            choose_partition_count(spark, n_sources),
            _RateOptimizer,
        )
        if can_broadcast and 0 < n_sources <= _FEW_SOURCES:
            sources, optimizer_cls = (
                _ListedSources.of(sources, len(sizes)),
                _InlineRateOptimizer,
            )
            memberships = spool(sources.numbered(memberships)).coalesce(doc_partitions)
        base_targets = _allocate_tokens(sum(sizes), weight_by_domain)
        optimizer = optimizer_cls(
            sizes,
            base_targets,
            budget,
            float(max_rate),
            tolerance,
            can_broadcast,
            doc_partitions,
            source_partitions,
            spool,
        )
        fitted_rates, totals = _optimize_rates(memberships, sources, optimizer)

        uniform_draw = F.pmod(
            F.xxhash64(F.lit(seed), *DOCUMENT_KEY), F.lit(1 << 40)
        ) / (1 << 40)
        posteriors = F.map_from_arrays(F.lit(list(weight_by_domain)), "posteriors")
        output_cols = {
            "posteriors": posteriors,
            "copies": F.floor(F.col("rate") + uniform_draw),
        }
        rates = spooled(
            fitted_rates.select(*_MEMBER_COLUMNS, "rate").withColumns(output_cols)
        )
        targets = (optimizer.budget * F.col("due")).alias("wanted")
        sources = optimizer.as_table(totals.sources)
        sources = spooled(
            sources.select("source", "size", targets, "expected").dropna()
        )
    targets = dict(zip(weight_by_domain, optimizer.wanted))
    expected = dict(zip(weight_by_domain, totals.domains))
    return Mixture(rates, sources, targets, expected, not totals.missed)


@dataclass(frozen=True)
class _ListedSources:
    """A small `table` of sources collected into driver-side arrays, with NaN for null."""

    table: DataFrame
    names: tuple[str | None, ...]
    size: np.ndarray
    due: np.ndarray
    expected: np.ndarray
    moves: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, domains: int) -> "_ListedSources":
        names, sizes, targets = zip(*table.select("source", "size", "due").collect())
        initial_state = np.zeros(len(names)), np.zeros((len(names), 0, domains))
        return cls(
            table,
            names,
            np.array(sizes, float),
            np.array(targets, float),
            *initial_state,
        )

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add `source_no`, the array index of each row's `source`."""
        indexed_names = F.posexplode(_array_literal(self.names, "array<string>")).alias(
            "source_no", "source"
        )
        return lookup_join(
            rows,
            F.broadcast(rows.sparkSession.range(1).select(indexed_names)),
            ["source"],
        )


@dataclass(frozen=True)
class _Totals:
    """Expected token totals, loss and number of missed targets for a set of rates.

    `moved` and `shifted` are the squared distances by which the last step changed the rates and the
    source totals. `room` is the step size times an upper bound on how far the loss before that step
    could decrease.
    """

    sources: DataFrame | _ListedSources
    domains: list[float]
    loss: float
    missed: int
    moved: float
    shifted: float
    room: float


@dataclass(frozen=True)
class _RateOptimizer:
    """Run projected gradient steps with per-source state stored in a DataFrame.

    `sizes` and `due` hold each domain's token count and its target at a budget of 1. The source
    table has the corresponding `size` and `due` columns. Its `moves` column holds one update per
    domain for each step since the rates were last materialized, so a single join applies them all.
    Idle tasks add overhead to every step, so documents are coalesced to `tasks` partitions and
    sources to `width` partitions.
    """

    sizes: list[float]
    due: list[float]
    budget: float
    max_rate: float
    tolerance: float
    broadcast: bool
    tasks: int
    width: int
    spool: Spool

    @property
    def wanted(self) -> list[float]:
        return [self.budget * target for target in self.due]

    def squared(self, totals: list[float], reference: list[float]) -> float:
        return sum(
            (a - b) ** 2 / size
            for a, b, size in zip(totals, reference, self.sizes)
            if size
        )

    def excess(self, totals: _Totals) -> list[float]:
        domain_stats = zip(totals.domains, self.wanted, self.sizes)
        return [(a - b) / size if size else 0.0 for a, b, size in domain_stats]

    def stepped(self, totals: _Totals, step_size: float) -> DataFrame:
        """Append an update to `moves`: `step_size` times the source plus domain relative error."""
        error = F.col("expected") - self.budget * F.col("due")
        source_excess = F.zeroifnull(F.try_divide(error, "size"))
        update = F.transform(
            F.lit(self.excess(totals)),
            lambda excess: step_size * (excess + source_excess),
        )
        return totals.sources.withColumn("moves", F.concat("moves", F.array(update)))

    def rested(self, sources: DataFrame) -> DataFrame:
        """Clear the pending updates once the materialized rates include them."""
        return sources.withColumn("moves", _empty_updates())

    def as_table(self, sources: DataFrame) -> DataFrame:
        return sources

    def with_moves(self, memberships: DataFrame, sources: DataFrame) -> DataFrame:
        updates = sources.select("source", "moves")
        return lookup_join(
            memberships, F.broadcast(updates) if self.broadcast else updates, ["source"]
        )

    def share(self, domain_updates: str) -> str:
        """Build SQL for a document's posterior-weighted update (gradient times step size)."""
        return " + ".join(
            f"posteriors[{k}] * {domain_updates}[{k}]" for k in range(len(self.sizes))
        )

    def lowered(self, rate_sql: str, update_sql: str) -> str:
        return f"least(greatest({rate_sql} - ({update_sql}), 0D), double('{self.max_rate}'))"

    def walked(self, memberships: DataFrame, sources: DataFrame) -> DataFrame:
        """Apply pending updates to `rate`; add the last update (`move`) and the rate `before` it."""
        update_sql = self.share("own")
        rate_sql = self.lowered("state.rate", update_sql)
        final_state_sql = (
            "aggregate(moves, struct(rate, 0D AS move, rate AS before), "
            f"(state, own) -> struct({rate_sql} AS rate, {update_sql} AS move, state.rate AS before))"
        )
        updated = self.with_moves(memberships, sources).selectExpr(
            "*", f"{final_state_sql} AS last"
        )
        return updated.selectExpr("* EXCEPT (rate, moves, last)", "last.*")

    def rated(self, memberships: DataFrame, totals: _Totals) -> DataFrame:
        return self.walked(memberships, totals.sources).drop("move", "before")

    def sums(self) -> dict[str, Column]:
        """Return the per-source aggregate expressions over updated documents, keyed by alias."""
        exprs = {
            f"domain_{k}": f"rate * posteriors[{k}]" for k in range(len(self.sizes))
        }
        # The loss is convex, so its decrease is bounded by the slope toward the best feasible vertex.
        slope = f"move * if(move < 0, before - double('{self.max_rate}'), before)"
        exprs |= {"expected": "rate", "moved": "pow(rate - before, 2)", "room": slope}
        return {
            key: F.expr(f"sum(n_rows * n_tokens * {x}) AS {key}")
            for key, x in exprs.items()
        }

    def measure(self, memberships: DataFrame, sources: DataFrame) -> _Totals:
        """Apply pending updates, materialize per-source aggregates and compute overall totals."""
        aggs = self.sums()
        source_totals = (
            self.walked(memberships, sources).groupBy("source").agg(*aggs.values())
        )
        previous = sources.selectExpr(
            "source", "size", "due", "moves", "expected AS earlier"
        )
        merge_exprs = [
            f"first({name}, true) AS {name}"
            for name in ("size", "due", "moves", "earlier")
        ]
        merge_exprs += [f"zeroifnull(sum({name})) AS {name}" for name in aggs]
        combined = previous.unionByName(
            source_totals, allowMissingColumns=True
        ).coalesce(self.width)
        return self.add_up(
            self.spool(combined.groupBy("source").agg(*map(F.expr, merge_exprs)))
        )

    def add_up(self, sources: DataFrame) -> _Totals:
        """Aggregate the per-source metrics and compare them with the targets."""
        max_error = self.tolerance * self.budget * sum(self.sizes)
        error_sql = f"(expected - {self.budget}D * due)"
        tolerance_sql = f"least({max_error}D, {self.tolerance * self.budget / _SMALL_SOURCE}D * size)"
        metrics = sources.coalesce(self.width).selectExpr(
            *(f"sum(domain_{k})" for k in range(len(self.sizes))),
            f"sum(try_divide(pow({error_sql}, 2), size))",
            f"count_if(abs({error_sql}) > {tolerance_sql})",
            "sum(moved)",
            "sum(try_divide(pow(expected - earlier, 2), size))",
            "sum(room)",
        )
        metrics = [metric or 0 for metric in metrics.collect()[0]]
        domain_totals, (squared_error, n_missed, *step_metrics) = (
            metrics[: len(self.sizes)],
            metrics[len(self.sizes) :],
        )
        n_missed += sum(
            abs(a - b) > max_error for a, b in zip(domain_totals, self.wanted)
        )
        loss = (squared_error + self.squared(domain_totals, self.wanted)) / 2
        return _Totals(sources, domain_totals, loss, n_missed, *step_metrics)


class _InlineRateOptimizer(_RateOptimizer):
    """Run the same steps for driver-side sources, inlining updates into a single aggregation."""

    def stepped(self, totals: _Totals, step_size: float) -> _ListedSources:
        sources = totals.sources
        source_excess = _normalize_by_size(
            sources.expected - self.budget * sources.due, sources.size
        )
        update = step_size * (
            np.array(self.excess(totals)) + source_excess[:, None, None]
        )
        return replace(sources, moves=np.concatenate([sources.moves, update], axis=1))

    def rested(self, sources: _ListedSources) -> _ListedSources:
        return replace(sources, moves=sources.moves[:, :0])

    def as_table(self, sources: _ListedSources) -> DataFrame:
        expected = _array_literal(sources.expected.tolist(), "array<double>")
        return sources.numbered(sources.table).withColumn(
            "expected", expected[F.col("source_no")]
        )

    def with_moves(self, memberships: DataFrame, sources: _ListedSources) -> DataFrame:
        updates = _array_literal(sources.moves.tolist(), "array<array<array<double>>>")
        return memberships.withColumn("moves", updates[F.col("source_no")])

    def walked(self, memberships: DataFrame, sources: _ListedSources) -> DataFrame:
        """Apply pending updates as unrolled SQL, since Spark has no codegen for array loops."""
        updates = [self.share(f"moves[{i}]") for i in range(sources.moves.shape[1])]
        *prior_updates, last_update = updates or ["0D"]
        prior_rate = reduce(self.lowered, prior_updates, "rate")
        return (
            self.with_moves(memberships, sources)
            .selectExpr(
                "* EXCEPT (rate, moves)",
                f"{last_update} AS move",
                f"{prior_rate} AS before",
            )
            .selectExpr("*", f"{self.lowered('before', 'move')} AS rate")
        )

    def measure(self, memberships: DataFrame, sources: _ListedSources) -> _Totals:
        aggs = self.sums()
        source_totals = (
            self.walked(memberships, sources).groupBy("source_no").agg(*aggs.values())
        )
        metrics = np.zeros((len(aggs), len(sources.names)))
        for source_index, *row in source_totals.coalesce(self.width).collect():
            metrics[:, source_index] = [metric or 0.0 for metric in row]
        *domain_totals, _, rate_delta_sq, decrease_bound = metrics.sum(axis=1).tolist()
        expected = metrics[len(domain_totals)]
        errors = expected - self.budget * sources.due
        max_error = self.tolerance * self.budget * sum(self.sizes)
        tolerances = np.minimum(
            max_error, self.tolerance * self.budget / _SMALL_SOURCE * sources.size
        )
        n_missed = int((abs(errors) > tolerances).sum())
        n_missed += sum(
            abs(a - b) > max_error for a, b in zip(domain_totals, self.wanted)
        )
        squared_error = float(_normalize_by_size(errors**2, sources.size).sum())
        loss = (squared_error + self.squared(domain_totals, self.wanted)) / 2
        source_delta_sq = float(
            _normalize_by_size((expected - sources.expected) ** 2, sources.size).sum()
        )
        sources = replace(sources, expected=expected)
        return _Totals(
            sources,
            domain_totals,
            loss,
            n_missed,
            rate_delta_sq,
            source_delta_sq,
            decrease_bound,
        )


def _optimize_rates(
    memberships: DataFrame,
    sources: DataFrame | _ListedSources,
    optimizer: _RateOptimizer,
) -> tuple[DataFrame, _Totals]:
    """Iterate from a uniform `rate` until the targets are met or shown to be infeasible.

    Return the documents with their fitted rates, and the resulting totals.
    """
    memberships = memberships.withColumn(
        "rate", F.lit(float(min(optimizer.budget, optimizer.max_rate)))
    )
    totals = optimizer.measure(memberships, sources)
    losses, step_size = [totals.loss], 1.0
    for _ in range(_MAX_ITERATIONS):
        if not totals.missed:
            return optimizer.rated(memberships, totals), totals
        trial = optimizer.measure(memberships, optimizer.stepped(totals, step_size))
        if trial.room / step_size <= _OPTIMALITY_GAP * totals.loss:
            return optimizer.rated(memberships, totals), totals
        if step_size > _SAFE_STEP and trial.loss >= max(losses[-_LOSS_HISTORY_SIZE:]):
            step_size = max(_SAFE_STEP, step_size / 4)
            continue
        curvature = trial.shifted + optimizer.squared(trial.domains, totals.domains)
        step_size = (
            min(max(trial.moved / curvature, _SAFE_STEP), _MAX_STEP)
            if curvature
            else _MAX_STEP
        )
        totals = trial
        losses.append(totals.loss)
        if len(losses) % _STEPS_PER_SPOOL == 0:
            memberships = optimizer.spool(
                optimizer.rated(memberships, totals)
            ).coalesce(optimizer.tasks)
            totals = replace(totals, sources=optimizer.rested(totals.sources))
    raise RuntimeError(f"The rates did not settle in {_MAX_ITERATIONS} steps")


def _build_source_targets(
    memberships: DataFrame, weights: DataFrame, spool: Spool
) -> DataFrame:
    """Compute each source's token count (`size`) and target (`due`); both are null if unweighted."""
    sizes = memberships.select("source", _total_tokens().cast("double").alias("size"))
    size_agg = F.when(F.count("weight") > 0, F.zeroifnull(F.sum("size")))
    sources = spool(
        sizes.unionByName(weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(size_agg.alias("size"), F.sum("weight").cast("double").alias("weight"))
    )
    total_tokens, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    target = F.col("weight") * (total_tokens or 0.0) / (total_weight or 1.0)
    return sources.withColumns(
        {"due": target, "expected": F.lit(0.0), "moves": _empty_updates()}
    )


def _estimate_source_bytes(domains: int) -> Column:
    return (
        64
        + _STEPS_PER_SPOOL * (24 + 8 * domains)
        + F.zeroifnull(F.octet_length("source"))
    )


def _array_literal(values: list | tuple, data_type: str) -> Column:
    """Encode nested lists as a single literal, keeping the values out of the generated code."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def _normalize_by_size(amounts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Divide each source's amount by its size, returning 0 for unweighted or empty sources."""
    return np.divide(amounts, sizes, out=np.zeros(len(sizes)), where=sizes > 0)


def _empty_updates() -> Column:
    return F.array().cast("array<array<double>>")


def _total_tokens() -> Column:
    return F.col("n_rows") * F.col("n_tokens")


def _allocate_tokens(tokens: float, weights: Mapping[str, float]) -> list[float]:
    return [
        tokens * weight / (sum(weights.values()) or 1) for weight in weights.values()
    ]
