"""Skew-resistant window functions over groups of any size.

``Window.partitionBy(key)`` sorts a whole group in one task, which fails when a long-lived thread or a busy work center
holds a third of the data. ``OrderedGroups`` range-partitions such groups into slices of about equal size at sampled
cut points, runs the window per slice, and corrects the results across slice boundaries. Cut points use the full sort
order, so even rows that share a timestamp are distributed. Other groups are not split and cost one ordinary window.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopgraph.operators.skew import HOT_SAMPLE_COUNT, sample_size
from shopgraph.sources.scratch import save

# Order-preserving SQL conversions to a number, for the types that JSON cannot represent exactly.
_TO_NUMERIC_SQL = {
    "timestamp": "unix_micros({})",
    "timestamp_ntz": "bigint(CAST({} - TIMESTAMP_NTZ '1970-01-01' AS decimal(20, 6)) * 1000000)",
    "date": "unix_date({})",
}


class OrderedGroups:
    """Rows grouped by ``key`` and sorted by ``order`` within each group.

    The key and order columns must be non-null and together uniquely identify a row. ``df`` is evaluated more than
    once, so it must be deterministic. Cut points are sampled with a filter on the last order column, which Spark
    pushes down as far as it can. ``row_count`` may be an estimate; it is only used to size that sample.
    """

    def __init__(self, df: DataFrame, key: str, order: Sequence[str], row_count: int):
        self._rows = df
        self._key = key
        self._order = list(order)
        dtypes = dict(df.dtypes)
        fields = [
            f"{_TO_NUMERIC_SQL.get(dtypes[name], '{}').format(name)} AS {name}"
            for name in (key, *order)
        ]
        self._place = F.expr(f"struct({', '.join(fields)})")
        self._cuts = self._sample_cuts(row_count)

    def with_next(self, **names: str) -> DataFrame:
        """Add ``lead`` columns from the group's next row, null for the last row: ``with_next(next_id="id")``."""
        df = self._sliced()
        if self._cuts:
            # Each cut point is the first row of its slice. Copy it into the previous slice so that lead() sees it.
            is_cut = F.get(self._cut_array(), F.col("_slice") - 1) == self._place
            copy_offsets = F.when(
                (F.col("_slice") > 0) & is_cut, F.lit([0, 1])
            ).otherwise(F.lit([0]))
            df = df.withColumn("_copy", F.explode(copy_offsets)).withColumn(
                "_slice", F.expr("_slice - _copy")
            )
        df = df.withColumns(
            {
                name: F.lead(source).over(self._window())
                for name, source in names.items()
            }
        )
        return (df.filter("_copy = 0") if self._cuts else df).drop("_slice", "_copy")

    def with_position(self, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        counted_df = self.with_sums_before(**{name: F.lit(1)})
        return counted_df.withColumn(name, F.col(name) + 1)

    def with_sums_before(self, **values: Column) -> DataFrame:
        """Add the running sum of each value over the group's preceding rows, 0 for the first row."""
        return self._with_totals_before(
            values,
            F.sum,
            lambda local, carry: F.coalesce(local, F.lit(0))
            + F.coalesce(carry, F.lit(0)),
        )

    def with_maxima_before(self, **values: Column) -> DataFrame:
        """Add the running maximum of each value over the group's preceding rows, null for the first row."""
        return self._with_totals_before(values, F.max, F.greatest)

    def _with_totals_before(
        self,
        values: Mapping[str, Column],
        agg_fn: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Combine a running aggregate within the slice with the aggregate of the group's preceding slices."""
        df = self._sliced()
        carry_cols = {name: f"_carried_{name}" for name in values}
        if self._cuts:
            slices = (
                df.filter(self._is_hot())
                .groupBy(self._key, "_slice")
                .agg(
                    *[
                        agg_fn(value).alias(carry_cols[name])
                        for name, value in values.items()
                    ]
                )
            )
            slice_window = (
                Window.partitionBy(self._key)
                .orderBy("_slice")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            slices = slices.withColumns(
                {
                    column: agg_fn(column).over(slice_window)
                    for column in carry_cols.values()
                }
            )
            # Safe to broadcast: there are at most two slices per cut point, and those come from a bounded sample.
            df = df.join(F.broadcast(slices), [self._key, "_slice"], "left")
        else:
            df = df.withColumns({column: F.lit(None) for column in carry_cols.values()})
        window = self._window().rowsBetween(Window.unboundedPreceding, -1)
        running_aggs = [
            combine(agg_fn(value).over(window), F.col(carry_cols[name])).alias(name)
            for name, value in values.items()
        ]
        return df.select(*self._rows.columns, *running_aggs)

    def _sample_cuts(self, row_count: int) -> list[tuple]:
        """Return the sorted cut points: the sort keys of sampled rows whose group key is hot in the sample."""
        size = sample_size(self._rows.sparkSession, row_count)
        if not size:
            return []
        sample_hash = F.shiftrightunsigned(F.xxhash64(self._order[-1]), 1)
        sample = self._rows.filter(
            sample_hash <= min(2**63 * size // row_count, 2**63 - 1)
        )
        sample = (
            sample.select(self._place.alias("place"))
            .orderBy(F.xxhash64("place"))
            .limit(4 * size)
        )
        sort_keys = [tuple(row.place) for row in sample.collect()]
        counts = Counter(sort_key[0] for sort_key in sort_keys)
        return sorted(
            sort_key
            for sort_key in sort_keys
            if counts[sort_key[0]] >= HOT_SAMPLE_COUNT
        )

    def _cut_array(self) -> Column:
        sort_key_type = self._rows.select(self._place).schema[0].dataType
        cuts = [dict(zip(sort_key_type.names, cut)) for cut in self._cuts]
        return F.from_json(
            F.lit(json.dumps(cuts)), f"array<{sort_key_type.simpleString()}>"
        )

    def _is_hot(self) -> Column:
        return F.col(self._key).isin(sorted({cut[0] for cut in self._cuts}))

    def _sliced(self) -> DataFrame:
        """Add ``_slice``: the number of cut points at or before the row for a hot key, otherwise 0."""
        if not self._cuts:
            return self._rows.withColumn("_slice", F.lit(0))
        cuts = self._cut_array()
        steps = [2**power for power in reversed(range(len(self._cuts).bit_length()))]
        binary_search = F.aggregate(
            F.lit(steps),
            F.lit(0),
            lambda index, step: F.when(
                F.get(cuts, index + step - 1) <= self._place, index + step
            ).otherwise(index),
        )
        return self._rows.withColumn(
            "_slice", F.when(self._is_hot(), binary_search).otherwise(0)
        )

    def _window(self) -> WindowSpec:
        # The leading hash does not affect grouping. It lets the sort skip most comparisons of long keys.
        return Window.partitionBy(
            F.xxhash64(self._key, "_slice"), self._key, "_slice"
        ).orderBy(*self._order)


def with_rank(df: DataFrame, name: str, score: Column, tie_breaker: str) -> DataFrame:
    """Add a global 1-based rank by descending non-null score, without moving all rows into a single partition."""
    materialized = save(
        df.withColumns({"_everything": F.lit(0), "_negated_score": -score})
    )
    groups = OrderedGroups(
        materialized.rows,
        "_everything",
        ["_negated_score", tie_breaker],
        materialized.row_count,
    )
    return groups.with_position(name).drop("_everything", "_negated_score")
