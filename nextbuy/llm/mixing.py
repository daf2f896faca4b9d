"""Mix sources to target weights by allocating a token budget hierarchically.

The hierarchy is domain, language, source. A node's capacity is the number of tokens its sources can
supply within the allowed epochs. Each node splits its budget among its children by weight. A
child's shortfall is redistributed to its siblings, and spills over to the parent's siblings only
when all children are at capacity. Each source then fills its budget with a prefix of its infinite
token stream, which consists of one seeded shuffle of its documents per epoch.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    floor,
    isnull,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from nextbuy.llm.expressions import WORD_PATTERN, text_or_empty
from nextbuy.operators.ordered import add_running_total
from nextbuy.operators.skew import skew_join
from nextbuy.sources.scratch import materialize, materialize_and_measure, release

LEVELS = ("domain", "lang", "source")
OTHER_DOMAIN = "other"


@dataclass(frozen=True)
class Recipe:
    """Token budget and sampling weights for a data mixture.

    Weights are relative to a node's siblings. They default to 1, and a weight of 0 excludes the
    branch. The budget is `tokens` if set, otherwise `corpus_share` of the corpus's tokens.
    Sources not listed in `domains` belong to `OTHER_DOMAIN`.
    """

    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight for level in LEVELS for weight in self.weights(level).values()
        ]
        values = [*weights, self.tokens or 0, self.corpus_share, self.max_epochs]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "weights, budgets and epochs must be finite and not negative"
            )

    def weights(self, level: str) -> Mapping[str, float]:
        """Return the weights for one of the `LEVELS`."""
        return (self.domain_weights, self.lang_weights, self.source_weights)[
            LEVELS.index(level)
        ]


def sample_mixture(
    docs: DataFrame, config: Recipe, tokens: Column | None = None
) -> DataFrame:
    """Sample the mixture, returning one row per document and epoch in which it is sampled.

    Adds `domain`, a zero-based `epoch`, `n_tokens` and `n_taken`, overwriting existing columns.
    `n_taken` is less than `n_tokens` only for the document that exhausts a source's budget, so it
    sums exactly to the budgets; texts are never truncated. `tokens` is a document's token count and
    defaults to its word count. A budget above the total capacity yields the total capacity.

    A null language or source is treated as "". Documents with no tokens, such as null texts, are
    never sampled. Rows of a source with the same token count and id (including null) are sampled or
    skipped together. If they exhaust the budget, its remainder is split evenly, rounded up.
    """
    if tokens is None:
        tokens = regexp_count(text_or_empty(), lit(WORD_PATTERN))
    source_to_domain = {
        source: domain
        for domain, sources in config.domains.items()
        for source in sources
    }
    candidates = docs.select(
        struct("*").alias("document"),
        "doc_id",
        _lookup_or_default(
            source_to_domain, text_or_empty("source"), OTHER_DOMAIN
        ).alias("domain"),
        text_or_empty("lang").alias("lang"),
        text_or_empty("source").alias("source"),
        # The generator blocks predicate pushdown, so the filter does not recompute the token count.
        explode(array(tokens.cast("long"))).alias("n_tokens"),
    ).filter("n_tokens > 0")
    cutoffs = _compute_epoch_cutoffs(candidates.drop("document"), config)

    candidates = skew_join(candidates, cutoffs, LEVELS).withColumn(
        "draw", _shuffle_key(config.seed)
    )
    in_partial_epoch = coalesce(col("draw") <= col("last_draw"), lit(False))
    num_epochs = col("full_epochs") + in_partial_epoch.cast("long")
    sampled = candidates.filter(num_epochs > 0).withColumn(
        "epoch", explode(sequence(lit(0), num_epochs - 1))
    )
    is_at_cutoff = (col("epoch") == col("full_epochs")) & (
        col("draw") == col("last_draw")
    )
    document = (
        col("document")
        .withField("domain", col("domain"))
        .withField("epoch", col("epoch").cast("int"))
        .withField("n_tokens", col("n_tokens"))
        .withField("n_taken", least("n_tokens", when(is_at_cutoff, col("last_taken"))))
    )
    return sampled.select(document.alias("document")).select("document.*")


def allocate_budgets(
    source_totals: DataFrame, config: Recipe, budget: int
) -> DataFrame:
    """Allocate a `budget` to each leaf `(domain, lang, source, supply)` with a positive weight."""
    weights = {
        level: _lookup_or_default(config.weights(level), col(level), 1.0)
        for level in LEVELS
    }
    leaves = source_totals.filter(least(*weights.values()) > 0)
    allocations = None
    for depth, level in enumerate(LEVELS):
        parent_keys = list(LEVELS[:depth])
        children = leaves.groupBy(*parent_keys, level).agg(
            F.sum("supply").alias("supply")
        )
        if parent_keys:
            children = children.join(
                allocations.select(*parent_keys, "budget"), parent_keys
            )
        else:
            children = children.withColumn("budget", lit(budget).cast("long"))
        children = children.withColumns(
            {"weight": weights[level], "capacity": col("supply") * config.max_epochs}
        )
        allocations = _split_parent_budget(children, parent_keys, level)
    return allocations.select(*LEVELS, "supply", "budget")


def _split_parent_budget(
    children: DataFrame, parent_keys: Sequence[str], child_key: str
) -> DataFrame:
    """Split the parent's `budget` among its children by water-filling and largest-remainder rounding."""
    sibling_window = Window.partitionBy(*parent_keys)
    ascending_window = sibling_window.orderBy(
        col("capacity") / col("weight"), child_key
    )
    preceding_window = ascending_window.rowsBetween(Window.unboundedPreceding, -1)
    descending_window = sibling_window.orderBy(
        (col("capacity") / col("weight")).desc(), desc(child_key)
    )
    remaining_budget = col("budget") - zeroifnull(
        F.sum("capacity").over(preceding_window)
    )
    # Tokens per unit of weight if all preceding siblings are at capacity. The maximum rate applies.
    with_rates = children.withColumn(
        "rate", remaining_budget / F.sum("weight").over(descending_window)
    )
    exact_share = least("capacity", F.max("rate").over(sibling_window) * col("weight"))
    shares = with_rates.withColumn("exact", exact_share).withColumn(
        "whole", floor("exact")
    )

    has_capacity = col("whole") < col("capacity")
    remainder_window = sibling_window.orderBy(
        has_capacity.desc(), (col("exact") - col("whole")).desc(), child_key
    )
    unallocated = col("budget") - F.sum("whole").over(sibling_window)
    should_round_up = has_capacity & (
        row_number().over(remainder_window) <= unallocated
    )
    return shares.withColumn("budget", col("whole") + should_round_up.cast("long"))


def _compute_epoch_cutoffs(token_counts: DataFrame, config: Recipe) -> DataFrame:
    """Compute each leaf's `full_epochs` and the cutoff in its final, partial epoch."""
    token_counts, metrics = materialize_and_measure(
        token_counts, tokens=zeroifnull(F.sum("n_tokens"))
    )
    budget = (
        int(config.corpus_share * metrics["tokens"])
        if config.tokens is None
        else config.tokens
    )
    source_totals = materialize(
        token_counts.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("supply"))
    )
    leaves = materialize(
        allocate_budgets(source_totals, config, budget).selectExpr(
            *LEVELS, "budget div supply as full_epochs", "budget % supply as rest"
        )
    )
    partial_epoch = skew_join(token_counts, leaves.filter("rest > 0"), LEVELS)
    partial_epoch = partial_epoch.groupBy(
        *LEVELS, "rest", _shuffle_key(config.seed).alias("draw")
    ).agg(F.sum("n_tokens").alias("n_tokens"), count("*").alias("copies"))
    running_totals = add_running_total(
        partial_epoch, LEVELS, ["draw"], col("n_tokens"), "reached"
    )
    remaining_tokens = col("rest") - (col("reached") - col("n_tokens"))
    cutoff_rows = running_totals.filter(
        (remaining_tokens > 0) & (col("reached") >= col("rest"))
    ).select(
        *LEVELS,
        col("draw").alias("last_draw"),
        ceil(remaining_tokens / col("copies")).alias("last_taken"),
    )
    cutoffs = materialize(leaves.join(cutoff_rows, list(LEVELS), "left"))
    release(token_counts, source_totals, leaves)
    return cutoffs


def _shuffle_key(seed: int) -> Column:
    """Return a document's sort key in the seeded shuffle of its leaf's final, partial epoch.

    The token count distinguishes rows with duplicate or null ids without reading their texts.
    """
    fallback_id = when(isnull("doc_id"), col("n_tokens"))
    sort_hash = xxhash64(lit(seed), "full_epochs", "doc_id", fallback_id)
    return struct(sort_hash.alias("place"), "n_tokens")


def _lookup_or_default(mapping: Mapping, key: Column, default: object) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return coalesce(try_element_at(lookup_map, key), lit(default))
