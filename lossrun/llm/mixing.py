"""Mix sources to target weights using capped water-filling.

A word budget is allocated to the sources by weight. A source that would need more than
``max_epochs`` repetitions is capped, and its excess is redistributed among the others. Each source
then contributes its full epochs, plus a seeded sample of whole documents for the fractional epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrun.functions.numbers import zero_if_null
from lossrun.llm.common.joins import materialize, unique_column_name
from lossrun.llm.common.words import doc_id, sanitize_text, word_count
from lossrun.operators.joins import join_lookup
from lossrun.operators.ordering import slice_by_range

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Split each source's seeded order into 2**12 range buckets so that no task sorts a whole source.
RANGE_BUCKET_BITS = 12

_SOURCE_KEY = "source_key"


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name. ``None`` matches the null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a function that repeats ``cycle`` over the sources in code point order, null last."""
    if not cycle or min(cycle) < 0:
        raise ValueError("expected one or more weights that are not negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = slice_by_range(sources, [], [F.isnull("source"), "source"]).numbered(
            "number"
        )
        index = ((F.col("number") - 1) % len(cycle)).cast("int")
        return numbered.withColumn("weight", F.lit([*map(float, cycle)])[index]).drop(
            "number"
        )

    return assign_weights


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column computed from each source's ``source_size`` and ``weight``.

    ``budget`` is a multiple of the total size. If the sources with positive weight cannot meet
    it, each of their targets is set to its cap.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    sources = materialize(sources)
    cap = float(max_epochs) * F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining = float(budget) * F.sum("source_size") - zero_if_null(
            F.sum(F.when(is_capped, cap))
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document the mix contains.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (per source, in
    words) and ``copies``, which never exceeds ``max_epochs`` rounded up. A source misses its
    target by at most half of its longest document, and usually by only a few words.

    The null source is treated like any other, and null text has size 0. Duplicate rows are
    deduplicated, and rows with a null ID are dropped. The result depends only on the rows and the
    seed. Other columns are ignored, and an empty input returns no rows.
    """
    source = F.col("source").cast("string").alias("source")
    doc_sizes = docs.select(doc_id(), source, word_count(sanitize_text()).alias("size"))
    join_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    doc_sizes = materialize(
        doc_sizes.dropna(subset="doc_id").distinct().withColumn(_SOURCE_KEY, join_key)
    )
    sources = doc_sizes.groupBy(_SOURCE_KEY, "source").agg(
        F.sum("size").alias("source_size")
    )
    epochs = F.floor(zero_if_null(F.try_divide("target", "source_size")))
    targets = water_fill(weights(sources), budget, max_epochs).select(
        _SOURCE_KEY, "source_size", "target", epochs.alias("epochs")
    )
    plan = join_lookup(doc_sizes, targets, [_SOURCE_KEY], ["doc_id"]).withColumn(
        "drawn", F.lit(False)
    )
    sort_key = F.xxhash64("doc_id", F.lit(seed))
    # A long document can end a sampling pass early, so a second pass continues without it. Any
    # remaining gap is closed by overshooting with one document and deselecting others.
    for step in (
        _sample_to_quota,
        _sample_to_quota,
        partial(_toggle_closest_document, overshoot=True),
        _sample_to_quota,
        _toggle_closest_document,
    ):
        plan = step(_with_remaining_quota(plan), sort_key)
    copies = (F.col("epochs") + F.col("drawn").cast("int")).cast("int").alias("copies")
    return plan.select("doc_id", "source", "size", "source_size", "target", copies)


def mix_sources(
    docs: DataFrame,
    weights: WeightFunction,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each row of ``docs`` repeated as specified by ``plan_mix``."""
    id_col = unique_column_name(docs, "planned_id")
    copies_col = unique_column_name(docs, "copies")
    plan = plan_mix(docs, weights, budget, max_epochs, seed).filter(F.col("copies") > 0)
    selected = plan.select(
        F.col("doc_id").alias(id_col), F.col("copies").alias(copies_col)
    )
    return (
        docs.join(
            materialize(selected).hint("shuffle_hash"), F.col("doc_id") == F.col(id_col)
        )
        .withColumn(copies_col, F.explode(F.sequence(F.lit(1), copies_col)))
        .drop(id_col, copies_col)
    )


def _with_remaining_quota(plan: DataFrame) -> DataFrame:
    """Add ``room``: the source's fractional-epoch quota minus the words sampled so far."""
    plan = materialize(plan.drop("room"))
    quota = F.max(F.col("target") - F.col("epochs") * F.col("source_size"))
    remaining = quota - zero_if_null(F.sum(F.when(F.col("drawn"), F.col("size"))))
    remaining_by_source = plan.groupBy(_SOURCE_KEY).agg(remaining.alias("room"))
    return join_lookup(plan, remaining_by_source, [_SOURCE_KEY], ["doc_id"])


def _sample_to_quota(plan: DataFrame, lot: Column) -> DataFrame:
    """Select documents up to the quota, or deselect any excess, ordered by the hash ``lot``."""
    size, gap = F.col("size"), F.abs("room")
    is_eligible = _can_toggle() & (size <= gap)
    rows = plan.withColumn("offered", zero_if_null(F.when(is_eligible, size)))
    rows = rows.withColumn("stretch", F.shiftright(lot, 64 - RANGE_BUCKET_BITS))

    bucket_keys = [_SOURCE_KEY, "stretch"]
    source_window = Window.partitionBy(_SOURCE_KEY).orderBy("stretch")
    bucket_offsets = (
        rows.filter(is_eligible)
        .groupBy(bucket_keys)
        .agg(F.sum("offered").alias("offered"))
        .select(
            *bucket_keys,
            (F.sum("offered").over(source_window) - F.col("offered")).alias("start"),
        )
    )
    bucket_window = Window.partitionBy(bucket_keys).orderBy(lot, "doc_id", "size")
    preceding_size = (
        F.col("start") + F.sum("offered").over(bucket_window) - F.col("offered")
    )
    return (
        rows.join(bucket_offsets.hint("shuffle_hash"), bucket_keys, "left")
        .withColumn(
            "drawn", F.col("drawn") != (is_eligible & (preceding_size + size <= gap))
        )
        .select(plan.columns)
    )


def _toggle_closest_document(
    plan: DataFrame, lot: Column, overshoot: bool = False
) -> DataFrame:
    """Select or deselect the document closest in size to its source's gap, if the gap shrinks.

    With ``overshoot``, toggle it whenever the gap is at least one word, even if the gap grows.
    """
    gap = F.abs("room")
    residual = F.abs(gap - F.col("size"))
    closest = (
        plan.filter(_can_toggle() & (gap >= 1 if overshoot else residual < gap))
        .groupBy(_SOURCE_KEY)
        .agg(F.min_by("doc_id", F.struct(residual, lot)).alias("closest"))
    )
    is_selected = F.col("drawn") != F.col("doc_id").eqNullSafe(F.col("closest"))
    joined = join_lookup(plan, closest, [_SOURCE_KEY], ["doc_id"])
    return joined.withColumn("drawn", is_selected).select(plan.columns)


def _can_toggle() -> Column:
    return (F.col("size") > 0) & (F.col("drawn") == (F.col("room") < 0))
