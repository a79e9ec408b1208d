"""Window computations that stay parallel on skewed data.

``Window.partitionBy(key)`` sorts each key in a single task. ``OrderedGroups`` gives the same
results, but splits each hot key into consecutive blocks at sampled boundaries and runs the
window per block. Dependencies on preceding blocks are handled in one of two ways:

* a look-back window gets a copy of the rows just before the block boundary;
* a running sum or maximum gets one carry-over value, computed from per-block aggregates.

Without hot keys, the plan is a regular window with a single shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidecast.operators.skew import (
    SAMPLE_ROWS_PER_BLOCK,
    PARTITION_INDEX,
    HotKeys,
    repartition_blocks_round_robin,
)

_BLOCK = "_block"


class OrderedGroups:
    """Skew-aware window operations on ``rows``, partitioned by ``keys``.

    Rows are sorted by ``order_cols``, which must be unique within a group.

    Block boundaries are sampled from ``like``, which defaults to ``rows``. If ``rows`` is expensive
    to compute, pass its source scan instead. For ``look_back``, every key and order value in
    ``like`` must also occur in ``rows``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        like: DataFrame | None = None,
    ):
        self._rows = rows
        self._keys = list(keys)
        self._order = list(order_cols)
        self._like = (rows if like is None else like).select(*keys, *order_cols)

    def look_back(
        self, max_lag: int, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> DataFrame:
        """Add window columns that read at most ``max_lag`` preceding rows."""
        boundaries = self._cut(overlap=max_lag)
        if boundaries is None:
            return self._rows.withColumns(dict(build_columns(self._window())))
        return (
            repartition_blocks_round_robin(
                boundaries.assign_with_overlap(self._rows), self._keys, _BLOCK
            )
            .withColumns(dict(build_columns(self._window(_BLOCK, PARTITION_INDEX))))
            .filter("_is_copy = 0")
            .drop(_BLOCK, PARTITION_INDEX, "_is_copy")
        )

    def running_sum(self, **values: Column) -> DataFrame:
        """Add each value's cumulative sum as ``<name>`` and its group total as ``<name>_total``."""
        boundaries = self._cut()
        window = (
            self._window()
            if boundaries is None
            else self._window(_BLOCK, PARTITION_INDEX)
        )
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sum_cols = {}
        for name, value in values.items():
            running = F.sum(value).over(running_frame)
            total = F.sum(value).over(full_frame)
            if boundaries is not None:
                running += F.zeroifnull(f"_before.{name}")
                total = F.coalesce(f"_overall.{name}", total)
            sum_cols |= {name: running, f"{name}_total": total}
        return self._accumulate(boundaries, F.sum, values, sum_cols)

    def running_max(
        self, name: str, value: Column, include_current: bool = True
    ) -> DataFrame:
        """Add the running maximum of non-null ``value``, optionally excluding the current row."""
        boundaries = self._cut()
        window = (
            self._window()
            if boundaries is None
            else self._window(_BLOCK, PARTITION_INDEX)
        )
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )
        max_value = F.max(value).over(frame)
        if boundaries is not None:
            max_value = F.greatest(max_value, f"_before.{name}")
        return self._accumulate(boundaries, F.max, {name: value}, {name: max_value})

    def numbered(self) -> DataFrame:
        """Add the 1-based row numbers ``position`` and ``from_end``, and ``group_size``."""
        return (
            self.running_sum(position=F.lit(1))
            .withColumnRenamed("position_total", "group_size")
            .withColumn("from_end", F.expr("group_size - position + 1"))
        )

    def last(self, n: int) -> DataFrame:
        """Return the last ``n`` rows of each group, with the 1-based row number ``from_end``."""
        conf = self._rows.sparkSession.conf
        if n < int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
            # Spark applies the window group limit before the shuffle, so hot keys need no split.
            desc_window = Window.partitionBy(*self._keys).orderBy(
                *map(F.desc, self._order)
            )
            ranked = self._rows.withColumn("from_end", F.row_number().over(desc_window))
        else:
            ranked = self.numbered().drop("position", "group_size")
        return ranked.filter(F.col("from_end") <= n)

    def _window(self, *block_cols: str) -> WindowSpec:
        return Window.partitionBy(*self._keys, *block_cols).orderBy(*self._order)

    def _cut(self, overlap: int = 0) -> _BlockBoundaries | None:
        hot_keys = HotKeys(self._like, self._keys)
        if not hot_keys:
            return None
        return _BlockBoundaries(
            self._like, self._keys, self._order, hot_keys.block_rows, overlap
        )

    def _accumulate(
        self,
        boundaries: _BlockBoundaries | None,
        agg_func: Callable[[Column | str], Column],
        values: Mapping[str, Column],
        output_cols: dict[str, Column],
    ) -> DataFrame:
        if boundaries is None:
            return self._rows.withColumns(output_cols)
        carry_over = boundaries.carried_values(self._rows, agg_func, values)
        return (
            repartition_blocks_round_robin(
                boundaries.assign(self._rows), self._keys, _BLOCK
            )
            .join(F.broadcast(carry_over), [*self._keys, _BLOCK], "left")
            .withColumns(output_cols)
            .select(*self._rows.columns, *output_cols)
        )


class _BlockBoundaries:
    """Range boundaries that split hot keys into blocks.

    The block limit in ``HotKeys`` bounds their number, and therefore the size of the sample and of
    every table broadcast here. They are collected once so all branches of a plan use the same ones.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: list[str],
        order_cols: list[str],
        block_rows: int,
        overlap: int,
    ):
        self._keys = keys
        self._place = F.struct(*order_cols)
        stride = max(min(block_rows, SAMPLE_ROWS_PER_BLOCK), overlap + 1)
        window = Window.partitionBy(*keys).orderBy(*order_cols)
        # The sample is a subset of the input, so a lag of ``overlap`` sampled rows covers at
        # least that many input rows. It never crosses the previous boundary.
        boundary = F.struct(
            self._place.alias("start"),
            F.lag(self._place, overlap).over(window).alias("overlap"),
        )
        boundaries = (
            rows.sample(min(1.0, stride / block_rows), seed=0)
            .distinct()
            .select(
                *keys,
                boundary.alias("cut"),
                F.row_number().over(window).alias("number"),
            )
            .filter(F.col("number") % stride == 0)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list("cut")).alias("cuts"))
            .selectExpr(*keys, "cuts.start AS _starts", "cuts.overlap AS _overlaps")
        )
        collected = boundaries.toArrow()
        self._most_cuts = (
            pc.max(pc.list_value_length(collected["_starts"])).as_py() or 0
        )
        self._cuts = rows.sparkSession.createDataFrame(collected, boundaries.schema)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's block index. Keys that are not split get block 0."""
        return self._search(rows, "left").drop("_starts", "_overlaps", "_place")

    def assign_with_overlap(self, rows: DataFrame) -> DataFrame:
        """Add each row's block index and copy each block's trailing rows into the next block."""
        block = F.col(_BLOCK)
        in_overlap = F.get("_overlaps", block) <= F.col("_place")
        target_blocks = F.when(in_overlap, F.array(block, block + 1)).otherwise(
            F.array(block)
        )
        return self._search(rows, "left").select(
            *rows.columns, F.posexplode(target_blocks).alias("_is_copy", _BLOCK)
        )

    def carried_values(
        self,
        rows: DataFrame,
        agg_func: Callable[[Column | str], Column],
        values: Mapping[str, Column],
    ) -> DataFrame:
        """For each block of a split key, aggregate ``values`` over the preceding and all blocks."""
        block_aggs = (
            self._search(rows, "inner")
            .groupBy(*self._keys, _BLOCK)
            .agg(*[agg_func(value).alias(name) for name, value in values.items()])
        )
        window = Window.partitionBy(*self._keys).orderBy(_BLOCK)

        def aggregate_up_to(frame_end: int) -> Column:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return F.struct(
                *[agg_func(name).over(frame).alias(name) for name in values]
            )

        return block_aggs.select(
            *self._keys,
            _BLOCK,
            aggregate_up_to(-1).alias("_before"),
            aggregate_up_to(Window.unboundedFollowing).alias("_overall"),
        )

    def _search(self, rows: DataFrame, how: str) -> DataFrame:
        """Count the boundaries at or before each row by binary search, one projection per step."""
        df = rows.join(F.broadcast(self._cuts), self._keys, how).withColumns(
            {"_place": self._place, _BLOCK: F.lit(0)}
        )
        for bit in reversed(range(self._most_cuts.bit_length())):
            probe = f"{_BLOCK} + {2**bit}"
            df = df.withColumn(
                _BLOCK,
                F.expr(f"if(get(_starts, {probe} - 1) <= _place, {probe}, {_BLOCK})"),
            )
        return df


def max_as_of(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    row_id: str,
) -> DataFrame:
    """As-of join: add the maximum ``value_col`` in ``lookup`` up to each row's time, per key.

    ``lookup`` must have the columns ``keys``, ``time_col`` and ``value_col``. The inputs are
    unioned into one timeline per key, which avoids join fan-out. ``row_id`` is a tiebreaker that
    lets many rows with the same timestamp be split across tasks.
    """
    timeline = lookup.select(
        *keys, time_col, value_col, F.lit(False).alias("_is_row")
    ).unionByName(rows.withColumn("_is_row", F.lit(True)), allowMissingColumns=True)
    return (
        OrderedGroups(timeline, keys, [time_col, "_is_row", row_id])
        .running_max("_as_of", F.col(value_col))
        .filter("_is_row")
        .select(*rows.columns, F.col("_as_of").alias(value_col))
    )
