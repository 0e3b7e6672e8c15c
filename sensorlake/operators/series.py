"""Skew-resistant window computations over series of any length.

A window partitioned by channel processes each channel in a single task, and one channel may hold a third of the
table. Instead, rows are range-partitioned, numbered globally and split into slices of `sliceRows` rows. Windows run
per slice, and state is carried across slice boundaries separately. Results are independent of the slice size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    some,
    when,
)

from sensorlake.session import checkpointed, get_rows_per_slice

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class SlicedSeries:
    """A sliced DataFrame with one series per value of the non-null `keys`, ordered by `order`.

    `_slice` holds each row's slice index, and `_at_cut` flags the last row of every full slice.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> SlicedSeries:
        """Split `df` into slices. The input is read twice because range partitioning samples it first."""
        slice_size = get_rows_per_slice(df.sparkSession)
        slice_cols = {
            "_slice": F.expr(f"(_place - 1) div {slice_size}"),
            "_at_cut": col("_place") % slice_size == 0,
        }
        sliced_df = (
            _number_by_range_partition(df, [*keys, *order_by], "_place")
            .withColumns(slice_cols)
            .drop("_place")
        )
        return cls(sliced_df, tuple(keys), tuple(order_by))

    @property
    def rows(self) -> DataFrame:
        """The rows with any added columns, excluding the internal slice columns."""
        return self.sliced.drop("_slice", "_at_cut")

    def with_previous(self) -> SlicedSeries:
        """Add the lag of each order column as `previous_<column>`, which is null in the first row of a series."""
        slice_offset = explode(when(col("_at_cut"), lit([0, 1])).otherwise(lit([0])))
        window = Window.partitionBy(*self.keys, "_slice").orderBy(
            desc("_lent"), *self.order
        )
        lagged_df = (
            # Copy each boundary row into the next slice so that lag works across slices.
            self.sliced.withColumn("_lent", slice_offset)
            .withColumn("_slice", col("_slice") + col("_lent"))
            .withColumns(
                {f"previous_{name}": lag(name).over(window) for name in self.order}
            )
        )
        return replace(self, sliced=lagged_df.filter(col("_lent") == 0).drop("_lent"))

    def with_running_sums(self, **exprs: Column) -> SlicedSeries:
        """Add a per-series running sum for each named expression. The expressions must be non-null."""
        return self._with_running(
            F.sum,
            lambda local_sum, carryover: local_sum + coalesce(carryover, lit(0)),
            exprs,
        )

    def with_running_maxima(self, **exprs: Column) -> SlicedSeries:
        """Add a per-series running maximum for each named expression, ignoring nulls."""
        return self._with_running(F.max, greatest, exprs)

    def runs(
        self, value_col: str, min_length: int = 1, **max_exprs: Column
    ) -> DataFrame:
        """Return one row per maximal run of at least `min_length` consecutive rows with the same non-null value.

        The output has the keys, `value_col`, `length`, `first_<column>` and `last_<column>` for every order column,
        and the maximum of each expression in `max_exprs`.
        """
        partial_runs = self._run_pieces(value_col, min_length, max_exprs)
        # Only partial runs at a slice boundary are shuffled to one task. A series has at most two per slice.
        merge_partition = when(
            col("_opens_slice") | col("_closes_slice"), -1
        ).otherwise(col("_slice"))
        window = Window.partitionBy(*self.keys, "_zone").orderBy("_slice", "_piece")
        continues_run = (
            col("_opens_slice")
            & lag("_closes_slice").over(window)
            & (lag("_slice").over(window) == col("_slice") - 1)
            & (lag(value_col).over(window) == col(value_col))
        )
        return (
            partial_runs.withColumn("_zone", merge_partition)
            .withColumn("_starts", ~coalesce(continues_run, lit(False)))
            .withColumn("_run", count_if("_starts").over(_cumulative_window(window)))
            .groupBy(*self.keys, "_zone", "_run", value_col)
            .agg(
                F.sum("length").alias("length"),
                *(
                    min_by(f"first_{name}", "_slice").alias(f"first_{name}")
                    for name in self.order
                ),
                *(
                    max_by(f"last_{name}", "_slice").alias(f"last_{name}")
                    for name in self.order
                ),
                *(F.max(name).alias(name) for name in max_exprs),
            )
            .filter(col("length") >= min_length)
            .drop("_zone", "_run")
        )

    def _run_pieces(
        self, value_col: str, min_length: int, max_exprs: dict[str, Column]
    ) -> DataFrame:
        """Find the runs within each slice that reach `min_length` or may continue in an adjacent slice."""
        flagged_df = self.sliced.withColumns(
            {
                "_opens_slice": F.row_number().over(self._window) == 1,
                "_closes_slice": lead("_slice").over(self._window).isNull(),
                "_starts": ~lag(value_col)
                .over(self._window)
                .eqNullSafe(col(value_col)),
                "_ends": ~lead(value_col).over(self._window).eqNullSafe(col(value_col)),
            }
        ).filter(col(value_col).isNotNull())
        is_boundary = col("_opens_slice") | col("_closes_slice")
        if min_length > 1:
            flagged_df = flagged_df.filter(
                is_boundary | ~(col("_starts") & col("_ends"))
            )
        return (
            flagged_df.withColumn(
                "_piece", count_if("_starts").over(_cumulative_window(self._window))
            )
            .groupBy(*self.keys, "_slice", "_piece", value_col)
            .agg(
                count("*").alias("length"),
                F.max("_opens_slice").alias("_opens_slice"),
                F.max("_closes_slice").alias("_closes_slice"),
                *(
                    F.max(when(col("_starts"), col(name))).alias(f"first_{name}")
                    for name in self.order
                ),
                *(
                    F.max(when(col("_ends"), col(name))).alias(f"last_{name}")
                    for name in self.order
                ),
                *(F.max(expr).alias(name) for name, expr in max_exprs.items()),
            )
            .filter(is_boundary | (col("length") >= min_length))
        )

    def _with_running(
        self,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        exprs: dict[str, Column],
    ) -> SlicedSeries:
        per_slice_df = self.sliced.withColumns(
            {
                name: aggregate(expr).over(_cumulative_window(self._window))
                for name, expr in exprs.items()
            }
        )
        series_window = _cumulative_window(
            Window.partitionBy(*self.keys).orderBy("_slice")
        )
        # One row per slice boundary, holding the running aggregates its series carries into the next slice.
        carryover_df = (
            self.sliced.groupBy(*self.keys, "_slice")
            .agg(
                some("_at_cut").alias("_at_cut"),
                *(aggregate(expr).alias(name) for name, expr in exprs.items()),
            )
            .filter("_at_cut")
            .select(
                *self.keys,
                "_slice",
                *(
                    aggregate(col(name)).over(series_window).alias(f"_{name}")
                    for name in exprs
                ),
            )
            .withColumn("_slice", col("_slice") + 1)
        )
        joined_df = per_slice_df.join(carryover_df, [*self.keys, "_slice"], "left")
        combined_df = joined_df.withColumns(
            {name: combine(col(name), col(f"_{name}")) for name in exprs}
        )
        return replace(self, sliced=combined_df.select(*per_slice_df.columns))

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)


def with_row_number(
    df: DataFrame, *order_by: Column, output_col: str = "place"
) -> DataFrame:
    """Add a global 1-based row number in ascending `order_by` order, without a window over the whole table."""
    sort_keys = {f"_order{index}": column for index, column in enumerate(order_by)}
    return _number_by_range_partition(
        checkpointed(df.withColumns(sort_keys)), list(sort_keys), output_col
    ).drop(*sort_keys)


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta = timedelta(0),
    **agg_exprs: Column,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap` apart, aggregating them with `agg_exprs`.

    Each key is processed in a single task, so callers must pre-aggregate to a row count bounded by the date range.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_apart", col(start_col) - previous_max_end > lit(max_gap))
        .withColumn("_merged", count_if("_apart").over(window))
        .groupBy(*keys, "_merged")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .drop("_merged")
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _number_by_range_partition(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number by sorting into range partitions and broadcasting each partition's start offset."""
    sorted_df = checkpointed(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", shiftright("_id", _ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    partition_offsets = checkpointed(
        sorted_df.groupBy("_range").count().select("_range", offset.alias("_before"))
    )
    row_number = col("_before") + col("_id") % 2**_ROW_BITS + 1
    return sorted_df.join(broadcast(partition_offsets), "_range").select(
        *df.columns, row_number.alias(output_col)
    )
