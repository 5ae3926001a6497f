"""Weighted source mixing with a cap on the number of epochs per source.

Target sizes are computed by capped water-filling. Each source is included in full once per whole epoch, and the
remaining fractional epoch is sampled from its documents in a seeded random order. The plan has one row per source,
so applying it does not shuffle any text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantgraph.llm.columns import WORD_PATTERN, unwrap_row, split_words, wrap_row
from grantgraph.operators.lineage import store, store_with_metrics
from grantgraph.operators.ranking import with_position, with_preceding_total
from grantgraph.operators.skew import lookup_join, skew_join


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that determines how many times each document is included.

    ``sources`` has one row per source with ``source_size``, ``target``, ``whole_epochs`` and ``last_draw``. Documents
    whose sampling hash is at most ``last_draw`` are included one extra time.
    """

    sources: DataFrame
    seed: int

    def with_repeats(self, docs: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target`` and ``repeats``. Sources missing from the plan get 0 repeats."""
        rows = lookup_join(
            wrap_row(docs, key=_source_key(), draw=_sampling_hash(self.seed)),
            self.sources,
            "key",
            "left",
        )
        repeats = F.expr("coalesce(whole_epochs, 0) + if(draw <= last_draw, 1, 0)")
        return unwrap_row(
            rows,
            source_size=F.col("source_size"),
            target=F.col("target"),
            repeats=repeats,
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per document for each zero-based ``epoch`` it is sampled in.

        Documents without words, including null texts, do not count toward any target and are dropped. Documents
        are never truncated.
        """
        rows = wrap_row(
            docs.filter(F.col("text").rlike(WORD_PATTERN)),
            doc_id=F.col("doc_id"),
            source=F.col("source"),
        )
        sampled = self.with_repeats(rows).filter("repeats > 0")
        return unwrap_row(sampled, epoch=F.expr("explode(sequence(0, repeats - 1))"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized table of ``doc_id``, ``source`` and ``size`` (word count, 0 for null text)."""
    return store(
        docs.select(
            "doc_id", "source", F.size(split_words("text")).cast("long").alias("size")
        )
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern``, with sources sorted in code point order, nulls last."""
    sources = with_position(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight = F.lit([float(weight) for weight in pattern])[
        F.col("position") % len(pattern)
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    total: float | None = None,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``total`` words (by default, the corpus size) across sources in proportion to ``weight``.

    ``sizes`` has the schema returned by ``document_sizes`` and may use any unit. Null is treated as a regular source.
    Sources without a positive weight get a target of 0, and duplicate weight rows are summed. If ``max_epochs`` of
    every weighted source is still less than ``total``, the plan stops at that cap.

    Each source's sampled size is within half its largest document of its target. Rows with the same source and
    ``doc_id``, including null, all count toward the size and are sampled together as one document. The result is
    deterministic for a given input and seed, regardless of row order or partitioning.
    """
    if max_epochs <= 0 or (total is not None and total < 0):
        raise ValueError("max_epochs must be positive, and total must not be negative")
    hashed = sizes.select(
        _source_key().alias("key"),
        _sampling_hash(seed).alias("draw"),
        F.zeroifnull("size").alias("size"),
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key().alias("key"))
        .agg(F.expr("double(sum(weight)) weight"))
    )
    sources, metrics = store_with_metrics(
        hashed.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "key", "left")
        .fillna(0, "weight"),
        size="coalesce(sum(source_size), 0)",
    )
    cap = F.col("source_size") * float(max_epochs)
    size_per_weight = _solve_size_per_weight(
        sources, cap, metrics["size"] if total is None else total
    )
    targets = sources.withColumn(
        "target", F.least(cap, F.col("weight") * size_per_weight)
    ).withColumn(
        "whole_epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )

    candidates = hashed.groupBy("key", "draw").agg(F.sum("size").alias("size"))
    candidates = skew_join(
        with_preceding_total(candidates, "ahead", F.col("size"), ["draw"], ["key"]),
        targets,
        "key",
    )
    partial_epoch = candidates.filter(
        "ahead + size / 2 < target - whole_epochs * source_size"
    )
    return MixPlan(
        targets.join(
            partial_epoch.groupBy("key").agg(F.max("draw").alias("last_draw")),
            "key",
            "left",
        ),
        seed,
    )


def _solve_size_per_weight(sources: DataFrame, cap: Column, total: float) -> float:
    """Find the size per unit of weight at which the targets, each limited to its ``cap``, sum to ``total``.

    Each iteration clamps the sources that exceed their cap and redistributes the excess, until none exceeds it.
    """
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * size_per_weight >= cap
        n_capped, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = max(
            size_per_weight, (total - (capped_size or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
