"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), with built-ins only.

Each source's target is first filled with as many full copies of the source as fit. For the
remainder, each document gets an inclusion probability proportional to its preference. Documents
whose probability would reach 1 are always included, and the other probabilities are scaled up until
the expected word count equals the remainder. Their sum is the sample size. The sample consists of
the lowest Pareto ranks: the odds of a uniform draw divided by the odds of inclusion.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    nanvl,
    rint,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from halfwave.llm.columns import (
    unused_column_name,
    row_key,
    uniform_draw,
    text_or_empty,
    word_count,
)
from halfwave.llm.lookups import lookup
from halfwave.llm.numbering import add_group_row_number, store_sorted
from halfwave.sinks.publish import materialize

# The log rank has a density of at most 1/4, so a bin holds at most 1/16,384 of a source on
# average, regardless of the preferences.
_BINS_PER_UNIT = 4096
# Preferences are rounded to this many bits to bound their cardinality.
_PREFERENCE_BITS = 13


def rotating_weights(weights: Sequence[float]) -> Column:
    """Build a ``plan_mix`` weight that cycles ``weights`` over the sorted sources, nulls last."""
    return lit([float(weight) for weight in weights])[
        col("source_number") % len(weights)
    ]


def plan_mix(
    documents: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_copies: int = 2,
    preference: Column | str = "size",
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (word count), the per-source ``source_size`` and ``target``, and ``copies``.

    ``budget`` times the total word count is allocated to sources by ``weight``, an expression over
    ``source``, ``source_size`` and ``source_number``, such as ``F.sqrt("source_size")``. Targets
    are capped at ``max_copies`` times the source size; the excess goes to the other sources.
    ``preference`` is an expression over the documents and their ``size``. Also adds ``chance``, the
    probability that a document gets one copy beyond the full copies of its source. The selected
    word count meets the target in expectation, and varies only as far as the sampled documents
    differ in size.

    No source is fully sorted, and the documents are not shuffled: a histogram of the ranks locates
    the bin containing each sample's cutoff, and only that bin is sorted.

    Null is treated as a regular source. Null and negative weights and preferences count as zero.
    Null or empty texts are never selected. Texts are never truncated, even if they are longer than
    the remainder. Duplicate rows tie in rank and are selected together if that gets closer to the
    sample size.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError("the budget must not be negative, and max_copies at least 1")
    pref_col, params_col = (
        unused_column_name(documents, name) for name in ("liking", "terms")
    )
    sized_df = documents.withColumn("size", word_count(text_or_empty()))
    sized_df = sized_df.withColumn(
        pref_col, _round_preference(nanvl(preference, lit(0.0)))
    )
    draw = uniform_draw(lit(seed), row_key())
    source_key = xxhash64("source")
    draws_df = sized_df.select("source", source_key, "size", pref_col, draw)
    draws_df = materialize(
        draws_df.toDF("source", "key", "size", "liking", "draw"), "tickets"
    )

    targets_df = _compute_source_targets(draws_df, weight, budget, max_copies)
    quotas_df = materialize(
        targets_df.join(
            _compute_sampling_designs(draws_df, targets_df, seed), "key", "left"
        ),
        "quotas",
    )
    params_df = quotas_df.join(
        _compute_sample_cutoffs(draws_df, quotas_df), "key", "left"
    )
    lookup_df = params_df.select(
        "key", struct(*params_df.drop("key").columns).alias("value")
    )

    params = col(params_col)
    chance = least(coalesce(col(pref_col) * params["scale"], lit(0.0)), lit(1.0))
    rank = _log_rank(draw, chance)
    is_sampled = (
        (chance == 1)
        | (_rank_bin(rank) < params["last_bin"])
        | (rank <= params["last_rank"])
    )
    copies = params["whole_copies"] + when(is_sampled, 1).otherwise(0)
    return (
        lookup(sized_df, params_col, source_key, lookup_df, spread=row_key())
        .withColumns(
            {
                "source_size": params["source_size"],
                "target": params["target"],
                "chance": chance,
                "copies": when(col("size") > 0, copies).otherwise(0).cast("int"),
            }
        )
        .drop(pref_col, params_col)
    )


def repeat_copies(plan_df: DataFrame) -> DataFrame:
    """Explode each ``plan_mix`` row into ``copies`` rows, with a zero-based ``copy`` index."""
    selected_df = plan_df.filter(col("copies") > 0)
    return selected_df.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def _round_preference(preference: Column) -> Column:
    """Cap and round a preference. Return null if it is not positive or the document is empty."""
    capped = when((preference > 0) & (col("size") > 0), least(preference, lit(1e100)))
    unit = F.pow(2, floor(log2(capped)) - _PREFERENCE_BITS)
    return rint(try_divide(capped, unit)) * unit


def _compute_source_targets(
    draws_df: DataFrame, weight: Column, budget: float, max_copies: int
) -> DataFrame:
    """Return one row per source with its target, split into whole copies and a remainder."""
    sizes_df = draws_df.groupBy("source", "key").agg(F.sum("size").alias("source_size"))
    numbered_df = add_group_row_number(
        store_sorted(sizes_df, asc_nulls_last("source")), "source_number"
    )
    weighted_df = numbered_df.withColumn(
        "weight", greatest(weight.cast("double"), lit(0.0))
    )
    sources_df = materialize(
        weighted_df.select("key", "source_size", "weight"), "sources"
    )

    # Water-filling: words per unit of weight rise as the excess of capped sources is redistributed.
    size, level = col("source_size"), 0.0
    cap = size * float(max_copies)
    while True:
        is_capped = cap <= level * col("weight")
        remaining_budget = F.sum(size) * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_level = sources_df.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_level is None or not next_level > level:
            break
        level = next_level

    target = least(cap, level * col("weight"))
    whole_copies = coalesce(floor(try_divide(target, size)), lit(0))
    breakdown = {
        "whole_copies": whole_copies,
        "remainder": target - whole_copies * size,
    }
    return sources_df.withColumns({"target": target, **breakdown}).drop("weight")


def _compute_sampling_designs(
    draws_df: DataFrame, targets_df: DataFrame, seed: int
) -> DataFrame:
    """Compute each source's ``scale`` (probability per unit of preference) and sample size.

    Assuming that the top few documents by preference are always included gives a candidate scale
    for the rest. Iteratively allocating such documents converges to the largest candidate. The
    sample size uses stochastic rounding, since rounding to the nearest integer would bias every
    inclusion probability of a small source.
    """
    preference, size = col("liking"), col("size")
    source_window = Window.partitionBy("key")
    running_window = source_window.orderBy(preference)
    guaranteed_words = F.sum(size).over(source_window) - F.sum(size).over(
        running_window
    )
    candidate_scale = (col("remainder") - guaranteed_words) / F.sum(
        size * preference
    ).over(running_window)
    chance = preference * col("scale")
    expected_count = F.sum(when(chance < 1, col("n") * chance))
    n_sampled = floor(expected_count + uniform_draw(lit(seed), "key"))
    return (
        draws_df.filter(preference.isNotNull())
        .groupBy("key", preference)
        .agg(F.sum(size).alias("size"), count("*").alias("n"))
        .join(targets_df.select("key", "remainder"), "key")
        .withColumn("supposed", candidate_scale)
        .withColumn("scale", F.max("supposed").over(source_window))
        .groupBy("key")
        .agg(F.max("scale").alias("scale"), n_sampled.alias("n_sampled"))
    )


def _compute_sample_cutoffs(draws_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    """Find each sample's cutoff: all bins below ``last_bin``, and that bin up to ``last_rank``."""
    key, draw = col("key"), col("draw")
    designs_df = quotas_df.select(key, struct("scale", "n_sampled").alias("value"))
    ranked_df = (
        lookup(draws_df.drop("source", "size"), "design", key, designs_df, spread=draw)
        .withColumn("rank", _log_rank(draw, col("liking") * col("design.scale")))
        .filter(col("rank").isNotNull())
        .withColumn("bin", _rank_bin(col("rank")))
    )

    bins_df = _remaining_quota(ranked_df, "bin", col("design.n_sampled")).filter(
        col("wanted") > 0
    )
    last_bins_df = bins_df.groupBy(key).agg(
        F.max(struct("bin", "wanted")).alias("value")
    )
    boundary_df = lookup(ranked_df, "end", key, last_bins_df, spread=draw).filter(
        "bin = end.bin"
    )
    is_closer_to_quota = col("wanted") > col("n") / 2
    return (
        _remaining_quota(boundary_df, "rank", col("end.wanted"))
        .groupBy(key)
        .agg(
            F.max(_rank_bin(col("rank"))).alias("last_bin"),
            F.max(when(is_closer_to_quota, col("rank"))).alias("last_rank"),
        )
    )


def _remaining_quota(ranked_df: DataFrame, order_col: str, quota: Column) -> DataFrame:
    """Count rows (``n``) per source and ``order_col``, with the quota ``wanted`` before each."""
    counts_df = ranked_df.groupBy("key", order_col).agg(
        count("*").alias("n"), F.max(quota).alias("all")
    )
    n_preceding = F.sum("n").over(Window.partitionBy("key").orderBy(order_col)) - col(
        "n"
    )
    return counts_df.withColumn("wanted", col("all") - n_preceding)


def _log_rank(draw: Column, chance: Column) -> Column:
    """Return the log Pareto rank, or null for a document that is always or never included."""
    odds_ratio = (draw / (1 - draw)) / (chance / (1 - chance))
    return when((chance > 0) & (chance < 1), log(odds_ratio))


def _rank_bin(log_rank: Column) -> Column:
    return floor(log_rank * _BINS_PER_UNIT)
