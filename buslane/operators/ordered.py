"""Skew-tolerant window functions over the ordered rows of each key.

``Window.partitionBy(key)`` sorts all rows of a key in one task. ``KeyOrder`` samples the input and
uses that plain window if no key exceeds half an average partition. Otherwise it splits heavy keys
into contiguous slices at sampled quantiles of the sort order. Each slice gets its own window, and
cross-slice values (a neighbouring row, a subtotal) are joined from a table with one row per slice.
Sampling affects only the partitioning, never the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from buslane.functions.arrays import with_insertion_point
from buslane.runtime import create_local_df, materialize

# Keys with fewer rows than this are not worth splitting.
HEAVY_KEY_ROWS_SETTING = "spark.buslane.heavyKeyRows"
HEAVY_KEY_ROWS = 20_000

# These limit the size of the sample and the two broadcast tables regardless of input size.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 8

# A heavy key gets at least this many slices, so that they spread evenly across tasks.
_MIN_SLICES_PER_KEY = 8
_SAMPLES_PER_HEAVY_KEY = 200
_SEED = 7


def heavy_key_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HEAVY_KEY_ROWS_SETTING, str(HEAVY_KEY_ROWS)))


class _SlicedWindowFunction(NamedTuple):
    """A window function split into a per-slice window, slice aggregate and cross-slice window."""

    within: Column
    summary: Column
    across: Callable[[str], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


class KeyOrder:
    """Row ordering within keys. Key and sort columns must be non-null and jointly unique.

    The constructor only samples ``df``. The methods accept any DataFrame with those columns, so a
    cheap source table can be sampled in place of an expensive one derived from it.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._order = list(order_by)
        self._slice = "_".join(["_slice", *keys])
        self._heavy = "_".join(["_heavy", *keys])
        self._cuts = _find_slice_boundaries(df.select(*keys, *order_by), self._keys)
        self._group = [*keys, self._slice] if self._cuts else self._keys

    @property
    def heavy_keys(self) -> list[tuple]:
        return list(self._cuts)

    def with_neighbours(
        self, df: DataFrame, previous: Sequence[str] = (), following: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``previous`` (lag) and ``following`` (lead) structs, null at key boundaries."""
        window_funcs = {}
        if previous:
            window_funcs["previous"] = self._neighbour(
                F.struct(*previous), F.lag, F.max_by
            )
        if following:
            window_funcs["following"] = self._neighbour(
                F.struct(*following), F.lead, F.min_by
            )
        return self._apply(df, window_funcs)

    def with_running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running sum of a non-null value within each key, including the current row."""
        window_func = _SlicedWindowFunction(
            F.sum(value).over(_cumulative_frame(self._rows(), 0)),
            F.sum(value),
            lambda summary: F.sum(summary).over(_cumulative_frame(self._slices(), -1)),
            lambda slice_sum, preceding_sum: slice_sum
            + F.coalesce(preceding_sum, F.lit(0)),
        )
        return self._apply(df, {name: window_func})

    def with_total(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the sum of a non-null value over all rows of the key."""
        window_func = _SlicedWindowFunction(
            F.sum(value).over(Window.partitionBy(*self._group)),
            F.sum(value),
            lambda summary: F.sum(summary).over(Window.partitionBy(*self._keys)),
            lambda slice_total, key_total: F.coalesce(key_total, slice_total),
        )
        return self._apply(df, {name: window_func})

    def with_first(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the value from each key's first row. The value must be non-null."""
        window_func = _SlicedWindowFunction(
            F.first(value).over(_cumulative_frame(self._rows(), 0)),
            F.min_by(value, F.struct(*self._order)),
            lambda summary: F.first(summary).over(_cumulative_frame(self._slices(), 0)),
            lambda slice_first, key_first: F.coalesce(key_first, slice_first),
        )
        return self._apply(df, {name: window_func})

    def with_filled(
        self, df: DataFrame, name: str, value: Column, backwards: bool = False
    ) -> DataFrame:
        """Add ``value`` forward-filled within each key, or backward-filled if ``backwards``."""
        boundary_agg = F.min_by if backwards else F.max_by
        window_func = _SlicedWindowFunction(
            F.last(value, True).over(_cumulative_frame(self._rows(backwards), 0)),
            boundary_agg(value, F.when(value.isNotNull(), F.struct(*self._order))),
            lambda summary: F.last(summary, True).over(
                _cumulative_frame(self._slices(backwards), -1)
            ),
        )
        return self._apply(df, {name: window_func})

    def _rows(self, backwards: bool = False) -> WindowSpec:
        direction = F.desc if backwards else F.asc
        return Window.partitionBy(*self._group).orderBy(*map(direction, self._order))

    def _slices(self, backwards: bool = False) -> WindowSpec:
        direction = F.desc if backwards else F.asc
        return Window.partitionBy(*self._keys).orderBy(direction(self._slice))

    def _neighbour(
        self, row: Column, shift: Callable, boundary_agg: Callable
    ) -> _SlicedWindowFunction:
        return _SlicedWindowFunction(
            shift(row).over(self._rows()),
            boundary_agg(row, F.struct(*self._order)),
            lambda summary: shift(summary).over(self._slices()),
        )

    def _apply(
        self, df: DataFrame, window_funcs: dict[str, _SlicedWindowFunction]
    ) -> DataFrame:
        window_columns = {name: func.within for name, func in window_funcs.items()}
        if not self._cuts:
            return df.withColumns(window_columns)
        # Both branches below read these rows. Materialize them so the plan doesn't double per call.
        sliced = materialize(self._sliced(df))
        carry_names = {name: f"_carry_{name}" for name in window_funcs}
        slice_summaries = (
            sliced.where(self._heavy)
            .groupBy(*self._group)
            .agg(
                *[
                    func.summary.alias(carry_names[name])
                    for name, func in window_funcs.items()
                ]
            )
            .withColumns(
                {
                    carry_names[name]: func.across(carry_names[name])
                    for name, func in window_funcs.items()
                }
            )
        )
        combined_columns = {
            name: func.combine(F.col(name), F.col(carry_names[name]))
            for name, func in window_funcs.items()
        }
        joined = sliced.withColumns(window_columns).join(
            F.broadcast(slice_summaries), self._group, "left"
        )
        return joined.withColumns(combined_columns).drop(*carry_names.values())

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add a slice index for heavy keys. The column is kept so later calls skip the search."""
        if not self._cuts or self._slice in df.columns:
            return df
        sort_key = f"struct({', '.join(self._order)})"
        schema = df.selectExpr(*self._keys, f"array({sort_key}) AS _cuts").schema
        boundaries = create_local_df(
            df.sparkSession, [(*k, c) for k, c in self._cuts.items()], schema
        )
        joined = df.join(F.broadcast(boundaries), self._keys, "left")
        max_boundaries = max(map(len, self._cuts.values()))
        return (
            with_insertion_point(joined, self._slice, "_cuts", sort_key, max_boundaries)
            .withColumn(self._heavy, F.col("_cuts").isNotNull())
            .drop("_cuts")
        )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _find_slice_boundaries(df: DataFrame, keys: list[str]) -> dict[tuple, list[tuple]]:
    """Map each heavy key to the ascending sort key values after which a new slice starts."""
    min_heavy_rows = heavy_key_rows(df.sparkSession)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    # The two largest rollup counts are the grand total and the count of the heaviest key.
    probe_fraction = min(1.0, _SAMPLES_PER_HEAVY_KEY / min_heavy_rows)
    key_sample = df.select(F.struct(*keys).alias("key")).sample(probe_fraction, _SEED)
    top_counts = key_sample.rollup("key").count().orderBy(F.desc("count")).take(2)
    if len(top_counts) < 2:
        return {}
    total_rows, max_key_rows = (row["count"] / probe_fraction for row in top_counts)
    heavy_threshold = max(min_heavy_rows, total_rows / num_partitions / 2)
    if max_key_rows <= heavy_threshold:
        return {}

    rows_per_slice = max(heavy_threshold / _MIN_SLICES_PER_KEY, total_rows / MAX_SLICES)
    sample_fraction = min(1.0, SAMPLES_PER_SLICE / rows_per_slice)
    stride = max(1, round(rows_per_slice * sample_fraction))
    samples_by_key = defaultdict(list)
    for row in df.sample(sample_fraction, _SEED).collect():
        samples_by_key[row[: len(keys)]].append(row[len(keys) :])
    return {
        key: sorted(samples)[stride::stride]
        for key, samples in samples_by_key.items()
        if len(samples) > max(stride, heavy_threshold * sample_fraction)
    }
