"""Feature preprocessing that is fitted on one DataFrame and can be applied to any other."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lossrun.functions.features import categoricals_as_strings, feature, features
from lossrun.functions.numbers import finite
from lossrun.operators import quantiles
from lossrun.operators.joins import join_lookup
from lossrun.operators.ordering import slice_by_range
from lossrun.operators.reshape import unpivot_columns
from lossrun.runtime import (
    run_in_parallel,
    create_local_df,
    materialise,
    get_size_limit,
)
from lossrun.sources.store import Store

UNSEEN_CODE = -1

_SCALER_SCHEMA = (
    "position int, feature string, logged boolean, fill double, mean double, sd double"
)


@dataclass(frozen=True)
class Scaler:
    """Imputes missing values, optionally applies ``ln(1 + x)``, and standardises the result."""

    feature: str
    logged: bool
    fill: float | None
    mean: float
    sd: float

    @property
    def output(self) -> str:
        return f"z_{self.feature}_logged" if self.logged else f"z_{self.feature}"

    def column(self) -> Column:
        if self.sd == 0:
            return F.lit(0.0)
        imputed = F.coalesce(
            _null_if_invalid(self.feature, self.logged), F.lit(self.fill)
        )
        return ((F.log1p(imputed) if self.logged else imputed) - self.mean) / self.sd


def fit_scalers(
    df: DataFrame, unlogged: Sequence[str], logged: Sequence[str] = ()
) -> list[Scaler]:
    """Fit one scaler per feature in a single pass.

    Computes exact medians, and the mean and population standard deviation after imputation.
    """
    exprs = {name: _null_if_invalid(name, False) for name in unlogged}
    for name in logged:
        exprs[f"{name}:fill"] = _null_if_invalid(name, True)
        exprs[f"{name}:log"] = F.log1p(feature(name))
    stats_df = (
        quantiles.compute_column_distributions(df, exprs)
        .groupBy("column_name")
        .agg(
            quantiles.quantile(0.5).alias("median"),
            quantiles.mean().alias("mean"),
            quantiles.sum_squared_deviations().alias("squares"),
            quantiles.count_non_null().alias("present"),
            F.sum("n_rows").alias("rows"),
        )
    )
    stats_by_column = {
        row.column_name: row for row in stats_df.collect() if row.present
    }

    def build_scaler(name: str, is_logged: bool) -> Scaler:
        stats = stats_by_column.get(f"{name}:log" if is_logged else name)
        if stats is None:
            return Scaler(name, is_logged, None, 0.0, 0.0)
        fill = stats_by_column[f"{name}:fill"].median if is_logged else stats.median
        if stats.squares == 0:
            return Scaler(name, is_logged, fill, stats.median, 0.0)
        # Treat the imputed rows as a zero-variance group and combine it with the observed rows.
        delta = (math.log1p(fill) if is_logged else fill) - stats.mean
        null_rate = 1 - stats.present / stats.rows
        variance = (
            stats.squares / stats.rows + null_rate * (1 - null_rate) * delta * delta
        )
        return Scaler(
            name, is_logged, fill, stats.mean + null_rate * delta, math.sqrt(variance)
        )

    return [build_scaler(name, False) for name in unlogged] + [
        build_scaler(name, True) for name in logged
    ]


class CategoryEncoder:
    """Ordinal encoder that indexes each column's sorted categories from 0 and stores its mode."""

    def __init__(self, table: DataFrame, columns: Sequence[str]) -> None:
        self.table = table
        self.columns = list(columns)

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
        """Learn each column's category codes and mode.

        Numeric columns sort numerically and strings by code point. Ties for the mode go to the
        first category in that order.
        """
        numeric_cols = [
            name
            for name in columns
            if isinstance(df.schema[name].dataType, NumericType)
        ]
        numeric_value = F.when(
            F.col("column_name").isin(numeric_cols),
            F.col("category").try_cast("double"),
        )
        counts_df = (
            unpivot_columns(df, categoricals_as_strings(columns), value="category")
            .filter(F.isnotnull("category"))
            .groupBy("column_name", "category")
            .agg((-F.count("*")).alias("rarity"))
            .withColumn("number", numeric_value)
        )
        ranked_df = slice_by_range(
            counts_df, ["column_name"], ["number", "category"]
        ).cumulate(
            running={"place": (F.sum, F.lit(1))},
            totals={"mode": (F.min, F.struct("rarity", "number", "category"))},
        )
        codes_df = ranked_df.select(
            "column_name",
            "category",
            (F.col("place") - 1).cast("int").alias("code"),
            (F.col("category") == F.col("mode.category")).alias("is_mode"),
        )
        return cls(materialise(codes_df), columns)

    def filled(self) -> dict[str, Column]:
        """Return each column as a string expression with nulls replaced by the mode."""
        return {
            name: F.coalesce(expr, F.lit(self._modes.get(name)))
            for name, expr in categoricals_as_strings(self.columns).items()
        }

    def encode(self, df: DataFrame, key: str, impute: bool = True) -> DataFrame:
        """Add a ``code_`` column per feature. Unseen categories and unimputed nulls get -1.

        A small vocabulary is inlined as array literals; a large one is joined as a lookup table.
        """
        category_exprs = (
            self.filled() if impute else categoricals_as_strings(self.columns)
        )
        if self._short_lists is not None:
            return df.withColumns(
                {
                    f"code_{name}": _encode_category(self._short_lists[name], expr)
                    for name, expr in category_exprs.items()
                }
            )
        for name, expr in category_exprs.items():
            codes_df = self.table.filter(F.col("column_name") == name).select(
                F.col("category").alias("_category"),
                F.col("code").alias(f"code_{name}"),
            )
            joined_df = join_lookup(
                df.withColumn("_category", expr), codes_df, ["_category"], [key]
            )
            df = joined_df.drop("_category").fillna(UNSEEN_CODE, [f"code_{name}"])
        return df

    @cached_property
    def _modes(self) -> dict[str, str]:
        return dict(
            self.table.filter("is_mode").select("column_name", "category").collect()
        )

    @cached_property
    def _short_lists(self) -> dict[str, list[str]] | None:
        limit = get_size_limit(self.table.sparkSession, "inlineCategories")
        rows = sorted(self.table.take(limit + 1), key=lambda row: row.code)
        if len(rows) > limit:
            return None
        return {
            name: [row.category for row in rows if row.column_name == name]
            for name in self.columns
        }


@dataclass(frozen=True)
class Preprocessor:
    """Standardises numeric features and encodes categorical ones for linear models and forests."""

    scalers: Sequence[Scaler]
    codes: CategoryEncoder

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        logged: Sequence[str] = (),
    ) -> Preprocessor:
        """Fit the scalers and encoder. ``logged`` features are transformed with ``ln(1 + x)``."""
        fit_tasks = [
            lambda: fit_scalers(df, numeric_cols, logged),
            lambda: CategoryEncoder.fit(df, categorical_cols),
        ]
        return cls(*run_in_parallel(df.sparkSession, fit_tasks))

    @property
    def outputs(self) -> list[str]:
        """The output column names, in the order the models expect."""
        encoded_cols = [f"code_{name}" for name in self.codes.columns]
        return [scaler.output for scaler in self.scalers] + encoded_cols

    def transform(self, df: DataFrame, key: str) -> DataFrame:
        """Add the ``outputs`` columns. ``key`` is used to salt joins to large vocabularies."""
        return self.codes.encode(df.withColumns(build_scaling_exprs(self.scalers)), key)

    def save(self, store: Store) -> None:
        """Write the statistics in feature order (null for categoricals) and the category codes."""
        feature_stats = [astuple(scaler) for scaler in self.scalers]
        feature_stats += [(name, None, None, None, None) for name in self.codes.columns]
        rows = [(position, *stats) for position, stats in enumerate(feature_stats)]
        store.write_all(
            {
                "features": lambda: create_local_df(
                    store.spark, rows, _SCALER_SCHEMA
                ).coalesce(1),
                "categories": lambda: self.codes.table,
            }
        )

    @classmethod
    def load(cls, store: Store) -> Preprocessor:
        feature_stats = sorted(store.read("features").collect())
        scalers = [Scaler(*row[1:]) for row in feature_stats if row.sd is not None]
        categorical_cols = [row.feature for row in feature_stats if row.sd is None]
        return cls(scalers, CategoryEncoder(store.read("categories"), categorical_cols))


def build_scaling_exprs(scalers: Sequence[Scaler]) -> dict[str, Column]:
    """Return the scaling expressions keyed by output column name, for ``withColumns``."""
    return {scaler.output: scaler.column() for scaler in scalers}


def build_imputation_exprs(
    fill_values: Mapping[str, float | None],
) -> dict[str, Column]:
    """Return expressions that cast numeric features to double and impute the given values."""
    return {
        name: F.coalesce(feature(name).cast("double"), F.lit(fill))
        for name, fill in fill_values.items()
    }


def impute_missing(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Impute numeric columns with their median and categorical columns with their mode."""
    fit_tasks = [
        lambda: build_imputation_exprs(
            quantiles.compute_medians(df, features(numeric_cols))
        ),
        lambda: CategoryEncoder.fit(df, categorical_cols).filled(),
    ]
    numeric_exprs, categorical_exprs = run_in_parallel(df.sparkSession, fit_tasks)
    return df.withColumns(numeric_exprs | categorical_exprs)


def _null_if_invalid(name: str, logged: bool) -> Column:
    value = finite(feature(name).cast("double"))
    return F.when(value > -1, value) if logged else value


def _encode_category(categories: Sequence[str], value: Column) -> Column:
    position = F.array_position(F.lit(categories).cast("array<string>"), value)
    return F.coalesce(position - 1, F.lit(UNSEEN_CODE)).cast("int")
