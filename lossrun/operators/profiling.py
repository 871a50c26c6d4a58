"""Descriptive statistics for exploring a portfolio."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossrun.functions.bins import Bands, equal_count_bin
from lossrun.functions.features import categoricals_as_strings
from lossrun.functions.numbers import ColumnLike, column, finite, zero_if_null, percent
from lossrun.operators import quantiles
from lossrun.operators.ordering import slice_by_range
from lossrun.operators.reshape import unpivot_columns, alias_columns, reindex_by_labels
from lossrun.runtime import create_local_df, materialise

# HyperLogLog sketches use 2**14 registers, giving a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14
WHISKER_IQR_MULTIPLIER = 1.5


def compute_portfolio_kpis(policies_df: DataFrame) -> DataFrame:
    """Return one row with the portfolio size, claim rate, exposure, severity and class balance."""
    n_policies = F.count("*")
    n_claimants = F.count_if(F.col("has_claim") == 1)
    return policies_df.agg(
        n_policies.alias("n_policies"),
        n_claimants.alias("n_claimants"),
        zero_if_null(F.sum("claim_nb")).alias("total_claims"),
        F.avg("has_claim").alias("claim_rate"),
        zero_if_null(F.sum("exposure")).alias("total_exposure"),
        F.avg("exposure").alias("mean_exposure"),
        F.avg("avg_severity").alias("mean_severity"),
        ((n_policies - n_claimants) / F.greatest(n_claimants, F.lit(1))).alias(
            "pos_weight"
        ),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    count = quantiles.count_non_null()
    stats_df = (
        quantiles.compute_column_distributions(df, {name: name for name in columns})
        .groupBy("column_name")
        .agg(
            count.alias("n_values"),
            quantiles.mean().alias("mean_value"),
            F.sqrt(F.try_divide(quantiles.sum_squared_deviations(), count - 1)).alias(
                "sd"
            ),
            F.min("value").alias("min_value"),
            *(
                quantiles.quantile(level).alias(name)
                for name, level in quantiles.QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )
    return reindex_by_labels(stats_df, "column_name", columns).fillna(0, ["n_values"])


def approx_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarise each column with fixed-size sketches, in one pass and without shuffling values."""
    levels = quantiles.QUARTILES
    hll_sketch = F.hll_sketch_agg(F.xxhash64("value"), DISTINCT_SKETCH_BITS)
    quartiles = F.percentile_approx(
        "value", list(levels.values()), quantiles.SKETCH_ACCURACY
    )
    stats_df = (
        unpivot_columns(df, {name: finite(name).cast("double") for name in columns})
        .filter(F.isnotnull("value"))
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_values"),
            F.hll_sketch_estimate(hll_sketch).alias("n_distinct"),
            F.min("value").alias("min_value"),
            *(quartiles[i].alias(name) for i, name in enumerate(levels)),
            F.max("value").alias("max_value"),
        )
    )
    return reindex_by_labels(stats_df, "column_name", columns).fillna(
        0, ["n_values", "n_distinct"]
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null values with their frequency, lexical rank and a mode flag."""
    counts_df = (
        unpivot_columns(df, categoricals_as_strings(columns), value="category")
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n_policies"))
    )
    is_not_null = F.isnotnull("category")
    mode_sort_key = F.struct((-F.col("n_policies")).alias("fewer"), "category")
    ranked_df = slice_by_range(counts_df, ["column_name"], ["category"]).cumulate(
        running={"option_no": (F.sum, is_not_null.cast("int"))},
        totals={
            "n_distinct": (F.sum, is_not_null.cast("int")),
            "n_rows": (F.sum, "n_policies"),
            "top": (F.min, F.when(is_not_null, mode_sort_key)),
        },
    )
    return ranked_df.filter(is_not_null).select(
        "column_name",
        "category",
        "n_policies",
        percent("n_policies", "n_rows").alias("pct"),
        "n_distinct",
        "option_no",
        (F.col("category") == F.col("top.category")).alias("is_top"),
    )


def histograms(
    df: DataFrame, series: Mapping[str, tuple[ColumnLike, int]]
) -> DataFrame:
    """Compute an equal-width histogram per named ``(value, n_bins)`` series, keeping empty bins."""
    values = {
        name: finite(column(value).cast("double"))
        for name, (value, _) in series.items()
    }
    values_df = unpivot_columns(df, values, name="series_name").filter(
        F.isnotnull("value")
    )
    bounds = (
        values_df.groupBy("series_name").agg(F.min("value"), F.max("value")).collect()
    )
    bin_specs_df = create_local_df(
        df.sparkSession,
        [(name, low, high - low, series[name][1]) for name, low, high in bounds],
        "series_name string, low double, span double, n_bins int",
    )
    n_bins = F.col("n_bins")
    low = F.col("low")
    width = F.col("span") / F.col("n_bins")
    bin_index = zero_if_null(
        F.floor(F.try_divide(n_bins * (F.col("value") - low), "span"))
    )
    counts_df = (
        values_df.join(F.broadcast(bin_specs_df), "series_name")
        .groupBy(
            "series_name", F.least(bin_index, n_bins - 1).cast("int").alias("bin_no")
        )
        .count()
    )
    series_total = F.sum("count").over(Window.partitionBy("series_name"))
    return (
        bin_specs_df.withColumn("bin_no", F.explode(F.sequence(F.lit(0), n_bins - 1)))
        .join(counts_df, ["series_name", "bin_no"], "left")
        .select(
            "series_name",
            "bin_no",
            (low + F.col("bin_no") * width).alias("lower_edge"),
            width.alias("width"),
            zero_if_null("count").alias("n_values"),
            F.try_divide(zero_if_null("count"), series_total * width).alias(
                "prob_density"
            ),
        )
    )


def get_top_categories(df: DataFrame, category_col: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent values of a string column with their ``volume_rank``."""
    counts_df = df.filter(F.isnotnull(category_col)).groupBy(category_col).count()
    top_rows = counts_df.orderBy(F.desc("count"), category_col).take(top_n)
    ranked = [(row[category_col], rank) for rank, row in enumerate(top_rows, start=1)]
    return create_local_df(
        df.sparkSession, ranked, f"{category_col} string, volume_rank int"
    )


def compute_box_plot_stats(
    df: DataFrame, category_col: str, value: ColumnLike, top_n: int
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the ``top_n`` most frequent categories."""
    group_cols = [category_col, "volume_rank"]
    top_categories_df = F.broadcast(get_top_categories(df, category_col, top_n))
    filtered_df = df.filter(F.isnotnull(value)).join(top_categories_df, category_col)
    distribution_df = materialise(
        quantiles.compute_distribution(filtered_df, group_cols, value)
    )
    quartiles_df = distribution_df.groupBy(category_col).agg(
        *(
            quantiles.quantile(level).alias(name)
            for name, level in quantiles.QUARTILES.items()
        )
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (F.col("q75") - F.col("q25"))
    is_inlier = F.col("value").between(
        F.col("q25") - fence_offset, F.col("q75") + fence_offset
    )
    return (
        distribution_df.join(F.broadcast(quartiles_df), category_col)
        .groupBy(*group_cols, F.col("n_total").alias("n_values"), *quantiles.QUARTILES)
        .agg(
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
    )


def claim_rate_by_category(policies_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank each column's categories by claim rate and add the portfolio rate for comparison."""
    segments_df = (
        unpivot_columns(
            policies_df,
            categoricals_as_strings(columns),
            value="category",
            keep=["has_claim"],
        )
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n_policies"), F.sum("has_claim").alias("claimants"))
        .withColumn("claim_rate", F.col("claimants") / F.col("n_policies"))
    )
    is_not_null = F.isnotnull("category")
    ranked_df = slice_by_range(
        segments_df, ["column_name"], [-F.col("claim_rate"), "category"]
    ).cumulate(
        running={"rate_rank": (F.sum, is_not_null.cast("int"))},
        totals={
            "all_policies": (F.sum, "n_policies"),
            "all_claimants": (F.sum, "claimants"),
        },
    )
    return ranked_df.filter(is_not_null).select(
        "column_name",
        "category",
        "n_policies",
        "claim_rate",
        (F.col("all_claimants") / F.col("all_policies")).alias("portfolio_rate"),
        F.col("rate_rank").cast("int"),
    )


def claim_rate_by_band(
    policies_df: DataFrame, value_col: str, bands: Bands, output_col: str
) -> DataFrame:
    """Return the policy count, policy share and claim rate per band, including empty bands."""
    band_stats_df = policies_df.groupBy(bands.label(value_col).alias(output_col)).agg(
        F.count("*").alias("n_policies"), F.avg("has_claim").alias("claim_rate")
    )
    band_stats_df = materialise(band_stats_df)
    total_policies = band_stats_df.agg(F.sum("n_policies")).scalar()
    return reindex_by_labels(band_stats_df, output_col, bands.labels).select(
        output_col,
        zero_if_null("n_policies").alias("n_policies"),
        F.try_divide(zero_if_null("n_policies"), total_policies).alias("policy_share"),
        "claim_rate",
    )


def claim_rate_by_id_range(
    policies_df: DataFrame, n_ranges: int, output_col: str
) -> DataFrame:
    """Return the claim rate per equal-count range of policy IDs, along with the portfolio rate."""
    range_slices = slice_by_range(
        policies_df.select("id_pol", "has_claim"), [], ["id_pol"]
    )
    global_window = Window.partitionBy()
    n_policies = F.count("*")
    n_claimants = F.sum("has_claim")
    portfolio_rate = F.sum(n_claimants).over(global_window) / F.sum(n_policies).over(
        global_window
    )
    return (
        range_slices.binned(output_col, partial(equal_count_bin, n_bins=n_ranges))
        .groupBy(output_col)
        .agg(
            n_policies.alias("n_policies"),
            F.min("id_pol").alias("first_id"),
            F.max("id_pol").alias("last_id"),
            (n_claimants / n_policies).alias("claim_rate"),
            portfolio_rate.alias("portfolio_rate"),
        )
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, excluding nulls pairwise."""
    pairs = list(combinations_with_replacement(columns, 2))

    def build_pair_stats(pair_index: int, names: tuple[str, str]) -> Column:
        both_not_null = F.isnotnull(names[0]) & F.isnotnull(names[1])
        a, b = (F.when(both_not_null, F.col(name).cast("double")) for name in names)
        # Rounding error gives a constant column a tiny variance, so compare min and max instead.
        both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        stats = {"n_pairs": F.count(a), "pearson": F.when(both_vary, pearson)}
        return F.struct(F.lit(pair_index).alias("pair"), *alias_columns(stats))

    pair_stats = F.array(*(build_pair_stats(*pair) for pair in enumerate(pairs)))
    stats_df = df.agg(pair_stats.alias("pairs")).select(F.inline("pairs"))
    ordered_pairs = {
        (i, *names) for i, pair in enumerate(pairs) for names in (pair, pair[::-1])
    }
    pairs_df = create_local_df(
        df.sparkSession,
        sorted(ordered_pairs),
        "pair int, column_a string, column_b string",
    )
    is_perfect = (F.col("column_a") == F.col("column_b")) | (F.abs("pearson") > 1)
    return pairs_df.join(stats_df, "pair", "left").select(
        "column_a",
        "column_b",
        zero_if_null("n_pairs").alias("n_pairs"),
        F.when(is_perfect, F.signum("pearson"))
        .otherwise(F.col("pearson"))
        .alias("correlation"),
    )
