"""Temperature-based source mixing, using only built-in Spark operators.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1 keeps
the original proportions and 0 makes them uniform; bisection finds the one that meets the targets.

Each source gets a quota of the token budget proportional to its weight. Its documents are hashed
into blocks, which are sampled in a new permutation each epoch until the quota is reached. Each
document therefore only joins to one plan row for its source, and text is never sorted or grouped.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import WORD_PATTERN, text_bytes
from tillhouse.relational.frames import materialize_as_parquet
from tillhouse.relational.ordered import RunningSum, apply_window_ops
from tillhouse.relational.skew import find_hot_keys_from_counts, salted_join

_BISECTION_STEPS = 50

# The sampling plan has eight numbers per source, so this limit keeps the broadcast under 25 MB.
MAX_BROADCAST_SOURCES = 250_000


@dataclass(frozen=True)
class MixTargets:
    """Targets and limits for rebalancing sources.

    `entropy` is the target entropy of the weights, as a fraction of the entropy of uniform weights.
    `max_epochs` caps the passes over any source and takes precedence over `entropy`. `budget` is
    the number of tokens to sample, and defaults to the corpus total.
    """

    entropy: float = 0.999
    max_epochs: float = 1.25
    budget: int | None = None
    block_tokens: int = 2**16
    seed: int = 0


def word_token_count() -> Column:
    """Estimate a text's token count as its word count plus one end-of-document token."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)) + 1


def mix_sources(
    docs: DataFrame,
    targets: MixTargets = MixTargets(),
    token_count: Column | None = None,
    keep: Sequence[str] = ("doc_id", "source"),
) -> DataFrame:
    """Sample documents by source weight, returning one row each time a document is sampled.

    The output has the `keep` columns, then `n_tokens`, `epoch` (zero-based), the source's `weight`
    and `position`. Sorting by `position` interleaves all sources' blocks in proportion to weight.

    `token_count` is the document length, clamped to at least 1, and defaults to `word_token_count`.
    Null is treated as a separate source. No source exceeds its quota, and any shortfall is less
    than one document. Rows with the same id and text all count, and are sampled together as one
    document. Sampling depends on the seed and the data, not on row order or partitioning.

    Null or empty texts count as one token, and long texts are never split. Generated columns
    replace `keep` columns of the same name. Empty input returns no rows.
    """
    n_tokens = greatest(
        (word_token_count() if token_count is None else token_count).cast("long"),
        lit(1),
    )
    added_cols = ("n_tokens", "epoch", "weight", "position")
    rows = docs.select(
        struct(
            *(docs[f"`{name}`"] for name in keep if name.lower() not in added_cols)
        ).alias("row"),
        xxhash64("source").alias("source_key"),
        xxhash64(lit(targets.seed), "doc_id", text_bytes()).alias("draw"),
        n_tokens.alias("n_tokens"),
    )
    doc_sizes = materialize_as_parquet(rows.drop("row"))
    plan = _with_cutoffs(doc_sizes, _compute_quotas(doc_sizes, targets), targets.seed)

    sort_key = struct(
        _block_position(col("epochs"), targets.seed).alias("slot"), "draw"
    )
    num_copies = col("epochs") + (sort_key < col("cut")).cast("long")
    progress = col("epoch") + (_block_position(col("epoch"), targets.seed) + 0.5) / col(
        "blocks"
    )
    return (
        _join_on_source(rows, plan)
        .withColumn(
            "epoch", explode(when(num_copies > 0, sequence(lit(0), num_copies - 1)))
        )
        .withColumn("position", progress * col("tokens") / col("quota"))
        .select("row.*", *added_cols)
    )


def choose_exponent(size_counts: Mapping[int, int], targets: MixTargets) -> float:
    """Return the largest exponent in [0, 1] that meets the entropy target.

    The exponent is increased if needed to respect `max_epochs`. `size_counts` maps each source
    size, in tokens, to the number of sources of that size.
    """
    total = _normalizing_constant(size_counts, 1)
    budget = total if targets.budget is None else targets.budget
    if budget > targets.max_epochs * total:
        raise ValueError(
            f"{targets.max_epochs} epochs of {total} tokens cannot fill {budget}"
        )
    target_entropy = targets.entropy * math.log(sum(size_counts.values()))

    def is_below_target_entropy(exponent: float) -> bool:
        scale = _normalizing_constant(size_counts, exponent)
        weights = (
            (size**exponent / scale, count) for size, count in size_counts.items()
        )
        return (
            -sum(count * weight * math.log(weight) for weight, count in weights)
            < target_entropy
        )

    def is_within_max_epochs(exponent: float) -> bool:
        epochs = (
            budget
            * min(size_counts) ** (exponent - 1)
            / _normalizing_constant(size_counts, exponent)
        )
        return epochs <= targets.max_epochs

    return max(
        _bisect_exponent(is_below_target_entropy),
        _bisect_exponent(is_within_max_epochs),
    )


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent that satisfies `predicate`. Return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _normalizing_constant(size_counts: Mapping[int, int], exponent: float) -> float:
    return sum(count * size**exponent for size, count in size_counts.items())


def _compute_quotas(doc_sizes: DataFrame, targets: MixTargets) -> DataFrame:
    """Compute each source's `tokens`, `weight`, `quota`, full `epochs` and number of `blocks`."""
    source_totals = materialize_as_parquet(
        doc_sizes.groupBy("source_key").agg(F.sum("n_tokens").alias("tokens"))
    )
    # Safe to collect for any number of sources: T tokens allow at most sqrt(2T) distinct sizes.
    size_counts = dict(source_totals.groupBy("tokens").count().collect())
    exponent = choose_exponent(size_counts, targets) if size_counts else 1.0
    budget = (
        _normalizing_constant(size_counts, 1)
        if targets.budget is None
        else targets.budget
    )
    weight = F.pow("tokens", exponent) / (
        _normalizing_constant(size_counts, exponent) or 1
    )
    quota = least(F.round(weight * budget), floor(col("tokens") * targets.max_epochs))
    block_bits = greatest(ceil(log2(col("tokens") / targets.block_tokens)), lit(0))
    return source_totals.withColumns(
        {
            "weight": weight,
            "quota": quota.cast("long"),
            "blocks": F.pow(2, block_bits).cast("long"),
        }
    ).withColumn("epochs", expr("quota DIV tokens"))


def _with_cutoffs(doc_sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Add each source's `cut`: the (`slot`, `draw`) of the first document to exceed its quota.

    A running sum over blocks locates the cutoff block, so only that block's documents are sorted.
    """
    doc_slots = _join_on_source(doc_sizes, quotas).select(
        "source_key",
        _block_position(col("epochs"), seed).alias("slot"),
        "draw",
        "n_tokens",
        (col("quota") % col("tokens")).alias("room"),
    )
    block_sizes = doc_slots.groupBy("source_key", "slot", "room").agg(
        F.sum("n_tokens").alias("size")
    )
    hot_keys = find_hot_keys_from_counts(quotas, ["source_key"], "blocks")
    running_totals = apply_window_ops(
        block_sizes, ["source_key"], ["slot"], {"end": RunningSum("size")}, hot_keys
    )
    remaining_quota = col("room") - (col("end") - col("size"))
    cutoff_blocks = running_totals.where(
        remaining_quota.between(0, col("size") - 1)
    ).select(
        "source_key", col("slot").alias("last_slot"), remaining_quota.alias("room")
    )
    cutoffs = (
        _join_on_source(doc_slots.drop("room"), materialize_as_parquet(cutoff_blocks))
        .where(col("slot") == col("last_slot"))
        .groupBy("source_key", "slot", "draw", "room")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn(
            "end", F.sum("size").over(Window.partitionBy("source_key").orderBy("draw"))
        )
        .where(col("end") > col("room"))
        .groupBy("source_key")
        .agg(F.min(struct("slot", "draw")).alias("cut"))
    )
    return materialize_as_parquet(quotas.join(cutoffs, "source_key"))


def _block_position(epoch: Column, seed: int) -> Column:
    """Return the position of a document's block in the epoch's permutation.

    The affine map is a permutation because its multiplier is odd and `blocks` is a power of two.
    """
    num_blocks = col("blocks")
    step, shift = (
        pmod(xxhash64(lit(seed), lit(salt), "source_key", epoch), num_blocks)
        for salt in ("step", "shift")
    )
    return (pmod("draw", num_blocks) * (2 * step + 1) + shift) % num_blocks


def _join_on_source(rows: DataFrame, source_lookup: DataFrame) -> DataFrame:
    if source_lookup.count() <= MAX_BROADCAST_SOURCES:
        return rows.join(broadcast(source_lookup), "source_key")
    return salted_join(rows, source_lookup, ["source_key"])
