"""Gradient-boosted trees for large collections of time series.

Boosting is sequential, so one global model would need thousands of passes over the data. Instead,
series are hash-partitioned into a fixed number of cohorts, each cohort's rows are shuffled once to
a single task, and all cohorts train in parallel. A series only affects its own cohort. Cohorts too
large for one task are split, so more series increase the task count rather than the task size.

A long series is first range-partitioned by recent level into equal-sized slices, like the top
splits of a tree, and each slice is assigned to a separate cohort. Every row is therefore used for
training, and every prediction comes from a single forest, regardless of series length.

So that series of any magnitude can share a forest, values are normalized: centered on the row's
recent level and divided by the series' mean absolute deviation from that level. This also lets the
trees extrapolate a trend beyond the training range.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidecast.functions.numbers import finite_or_null
from tidecast.models.forests import (
    NODES_TYPE,
    ForestBatch,
    apply_forests,
    to_float_array,
    input_array,
)
from tidecast.models.recursion import forecast_recursive, tree_sums
from tidecast.models.tree_growth import fit_boosted_trees
from tidecast.operators.features import (
    CALENDAR_FEATURES,
    FEATURES,
    feature_names,
    latest_history,
)
from tidecast.operators.ordering import OrderedGroups, max_as_of
from tidecast.operators.skew import HotKeys, lookup_join, get_shuffle_partitions
from tidecast.session import as_table, broadcast_if_small, materialize
from tidecast.settings import BoostingSettings
from tidecast.sources.workspace import Workspace

_FOREST_SCHEMA = (
    f"forest_id bigint, base_score double, nodes {NODES_TYPE}, clipped array<bigint>"
)
_LEVEL_FEATURE = "roll_mean_7"
# Clip scaled values to this bound so that an overflow in one series cannot corrupt its cohort.
_MAX_SCALED_VALUE = 1e12
# Maximum size of a series slice, as a fraction of the per-task row limit.
_MAX_SLICE_FRACTION = 0.25


@dataclass(frozen=True)
class BoostedTrees:
    """Fitted forests, plus a ``members`` table mapping each series and level range to a forest.

    ``members`` also stores each series' scaling parameters. ``frequency`` is the period the series
    were resampled to for training, if any.
    """

    members: DataFrame
    forests: DataFrame
    feature_cols: tuple[str, ...]
    settings: BoostingSettings | None = None
    frequency: str | None = None

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        settings: BoostingSettings,
        regressors: Sequence[str] = (),
        generations: DataFrame | None = None,
    ) -> BoostedTrees:
        """Partition the feature rows into ``Cohorts`` and fit a model that predicts ``y``."""
        return Cohorts(rows, settings, regressors, generations).train([settings])[0]

    def clipped_series(self) -> DataFrame:
        """Return the series that had a NaN or out-of-range scaled value during training."""
        return self.forests.select(F.explode("clipped").alias("series_id")).distinct()

    def forecast(self, points: DataFrame, horizon: int) -> DataFrame:
        """Forecast ``horizon`` periods per known series, using the forest for its latest level."""
        level = (
            F.aggregate(
                F.slice("latest_values", -7, 7), F.lit(0.0), lambda acc, x: acc + x
            )
            / 7
        )
        series = latest_history(points).withColumn("recent_mean", level)
        eligible_slices = series.join(self.members, "series_id").where(
            "from_level <= recent_mean"
        )
        series = OrderedGroups(eligible_slices, ["series_id"], ["piece"]).last(1)
        frequency = self.frequency or "day"
        return forecast_recursive(
            series, self.forests, "forest_id", horizon, frequency, _predict_step
        )

    def predict(self, rows: DataFrame, key: str = "series_id") -> DataFrame:
        """Replace the features with a ``prediction``, dropping rows with an unknown ``key``."""
        missing = [name for name in self.feature_cols if name not in rows.columns]
        if missing:
            raise ValueError(f"Cannot score without the features {missing}")
        member = F.struct(
            "piece", *self.members.drop(key, "piece", "from_level").columns
        )
        level_ranges = self.members.select(
            key, F.col("from_level").alias(_LEVEL_FEATURE), member.alias("member")
        )
        hashed_rows = rows.withColumn("_row", F.xxhash64(*rows.columns))
        assigned_rows = materialize(
            max_as_of(
                hashed_rows,
                level_ranges,
                [key],
                _LEVEL_FEATURE,
                "member",
                row_id="_row",
            )
            .where(F.col("member").isNotNull())
            .select("*", "member.*")
            .withColumn("inputs", _scaled_inputs(self.feature_cols))
            .select(
                *rows.drop(*FEATURES).columns,
                "_row",
                "forest_id",
                "scale",
                _LEVEL_FEATURE,
                "inputs",
            )
        )
        forests = self._forests_of(assigned_rows).withColumn(
            "input_names", F.lit(list(self.feature_cols))
        )
        hot_keys = HotKeys(assigned_rows, ["forest_id"])
        return (
            apply_forests(
                assigned_rows, forests, "forest_id", hot=hot_keys, spread_by=["_row"]
            )
            .withColumn(
                "prediction",
                F.col(_LEVEL_FEATURE) + F.col("scale") * F.col("prediction"),
            )
            .drop("_row", "forest_id", "scale", _LEVEL_FEATURE)
        )

    def save(self, workspace: Workspace, series: DataFrame | None = None) -> None:
        """Save the model, or the subset needed for ``series``, with feature names and settings."""
        members, forests = self.members, self.forests
        if series is not None:
            members = members.join(series, "series_id", "left_semi")
            forests = self._forests_of(members)
        workspace.table("members").overwrite(members)
        workspace.table("forests").overwrite(forests)
        metadata = {"feature_cols": self.feature_cols, "frequency": self.frequency}
        workspace.write_json(
            "model.json", metadata | {"settings": asdict(self.settings)}
        )

    @classmethod
    def load(cls, workspace: Workspace) -> BoostedTrees:
        """Load a saved model; raises ``FileNotFoundError`` if it is missing or incomplete."""
        metadata = workspace.read_json("model.json")
        return cls(
            workspace.table("members").read(),
            workspace.table("forests", _FOREST_SCHEMA).read(),
            tuple(metadata["feature_cols"]),
            BoostingSettings(**metadata["settings"]),
            metadata["frequency"],
        )

    def _forests_of(self, rows: DataFrame) -> DataFrame:
        """Select the forests ``rows`` reference, avoiding a shuffle since each takes megabytes."""
        forest_ids = broadcast_if_small(rows.select("forest_id").distinct())
        return self.forests.join(forest_ids, "forest_id", "left_semi")


class Cohorts:
    """Feature rows scaled and partitioned into cohorts, shared by models with the same ``layout``.

    ``rows`` is scanned several times and should be cheap to compute. ``generations`` has two
    columns, ``series_id`` and its generation. Series from different generations never share a
    forest, which prevents data leakage from a later snapshot into an earlier one.
    """

    def __init__(
        self,
        rows: DataFrame,
        settings: BoostingSettings,
        regressors: Sequence[str] = (),
        generations: DataFrame | None = None,
    ):
        series = _compute_series_stats(rows, regressors).withColumn(
            "first_forest", F.lit(0).cast("long")
        )
        if generations is not None:
            first_forest_id = F.shiftright(F.xxhash64("generation"), 1)
            series = series.join(
                generations.toDF("series_id", "generation"), "series_id"
            )
            series = series.withColumn("first_forest", first_forest_id).drop(
                "generation"
            )
        self._names = feature_names(regressors)
        self._placed, self._members = _assign_cohorts(rows, as_table(series), settings)
        self._n_tasks = _count_tasks(self._members, settings)

    @staticmethod
    def layout(settings: BoostingSettings) -> tuple[int, ...]:
        """Return the settings that determine cohort assignment."""
        return settings.n_cohorts, settings.piece_rows, settings.max_cohort_rows

    def train(self, candidates: Sequence[BoostingSettings]) -> list[BoostedTrees]:
        """Train one forest per candidate and cohort (or sub-cohort), using a single shuffle."""
        names = self._names
        schema = StructType.fromDDL(f"candidate int, {_FOREST_SCHEMA}")
        # Scale after the shuffle: raw lag values repeat across rows, so they compress better.
        forests = (
            self._placed.withColumn(
                "task", F.pmod("turn", F.lit(self._n_tasks)).cast("int")
            )
            .repartitionById(self._n_tasks, "task")
            .select(
                "task",
                "forest_id",
                "series_id",
                "row_id",
                _scaled_inputs(names).alias("inputs"),
                _divide_by_scale(F.col("y") - F.col(_LEVEL_FEATURE)).alias("target"),
            )
            .groupBy("task", "forest_id")
            .applyInArrow(
                _make_cohort_trainer(names, candidates, to_arrow_schema(schema)), schema
            )
        )
        members, forests = self._members.drop("n_rows", "turn"), materialize(forests)

        def build_model(index: int) -> BoostedTrees:
            candidate_forests = forests.where(F.col("candidate") == index).drop(
                "candidate"
            )
            return BoostedTrees(
                members, candidate_forests, tuple(names), candidates[index]
            )

        return [build_model(index) for index in range(len(candidates))]


def _compute_series_stats(rows: DataFrame, regressors: Sequence[str]) -> DataFrame:
    """Compute each series' row count and scaling parameters.

    The parameters are rounded so that Spark's summation order cannot change the trees.
    """
    mean_abs_deviation = F.avg(F.abs(F.col("y") - F.col(_LEVEL_FEATURE)))
    means = {
        name: F.zeroifnull(F.round(F.avg(finite_or_null(name)), 6))
        for name in regressors
    }
    return rows.groupBy("series_id").agg(
        F.count("*").alias("n_rows"),
        F.zeroifnull(F.exp(F.round(F.log(mean_abs_deviation), 2))).alias("scale"),
        *[mean.alias(f"mean_{name}") for name, mean in means.items()],
    )


def _assign_cohorts(
    rows: DataFrame, series: DataFrame, settings: BoostingSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with scaling, ``forest_id`` and ``turn``, and one member per series slice."""
    n_cohorts = F.lit(settings.n_cohorts)
    n_slices = F.greatest(
        F.least(F.ceil(F.col("n_rows") / settings.piece_rows), n_cohorts),
        F.ceil(F.col("n_rows") / _max_slice_rows(settings)),
    )
    series = series.withColumns({"n_pieces": n_slices, "piece": F.lit(0)})
    is_long = F.col("n_pieces") > 1
    rows_with_stats = lookup_join(
        rows, series.where(is_long), ["series_id"], ["row_id"]
    )
    sliced_rows = as_table(
        OrderedGroups(
            rows_with_stats, ["series_id"], [_LEVEL_FEATURE, "row_id"], like=rows
        )
        .running_sum(position=F.lit(1))
        .withColumn(
            "piece",
            F.floor((F.col("position") - 1) / F.col("n_rows") * F.col("n_pieces")),
        )
    )
    cohort = (F.pmod(F.xxhash64("series_id"), n_cohorts) + F.col("piece")) % n_cohorts
    from_level = F.when(F.col("piece") > 0, F.min(_LEVEL_FEATURE))
    members = as_table(
        sliced_rows.groupBy(*series.drop("n_rows").columns)
        .agg(from_level.alias("from_level"), F.count("*").alias("n_rows"))
        .unionByName(series.where(~is_long), allowMissingColumns=True)
        .fillna({"from_level": -math.inf})
        .withColumn("forest_id", F.col("first_forest") + cohort)
        .drop("first_forest")
    )
    members = as_table(
        _rank_forests_by_size(_split_oversized_cohorts(members, settings))
    )
    join_keys = ["series_id", "piece"]
    long_series_rows = sliced_rows.join(
        members.where(is_long).select(*join_keys, "forest_id", "turn"), join_keys
    )
    short_series_rows = lookup_join(
        rows, members.where(~is_long), ["series_id"], ["row_id"]
    )
    return long_series_rows.unionByName(
        short_series_rows, allowMissingColumns=True
    ), members.drop("n_pieces")


def _max_slice_rows(settings: BoostingSettings) -> int:
    return math.ceil(_MAX_SLICE_FRACTION * settings.max_cohort_rows)


def _split_oversized_cohorts(
    members: DataFrame, settings: BoostingSettings
) -> DataFrame:
    """Split each oversized cohort into balanced sub-cohorts, each with its own ``forest_id``.

    Members are assigned by the offset of their first row, so each sub-cohort reserves headroom for
    one slice to cross its boundary.
    """
    target_rows = max(settings.max_cohort_rows - _max_slice_rows(settings), 1)
    with_running_totals = OrderedGroups(
        members.withColumn("draw", F.xxhash64("series_id", "piece")),
        ["forest_id"],
        ["draw", "series_id", "piece"],
    ).running_sum(filled=F.col("n_rows"))
    sub_cohort = F.expr(
        f"(filled - n_rows) * ceil(filled_total / {target_rows}) div filled_total"
    )
    sub_cohort = F.when(
        F.col("filled_total") > settings.max_cohort_rows, sub_cohort
    ).otherwise(0)
    forest_id = F.col("forest_id") + settings.n_cohorts * sub_cohort
    return with_running_totals.withColumn("forest_id", forest_id).select(
        *members.columns
    )


def _rank_forests_by_size(members: DataFrame) -> DataFrame:
    """Add ``turn``, each forest's zero-based rank by descending size, to balance task load."""
    sizes = members.groupBy("forest_id").agg(F.sum("n_rows").alias("size"))
    rank = F.row_number().over(Window.orderBy(F.desc("size"), "forest_id")) - 1
    ranks = sizes.select("forest_id", rank.alias("turn"))
    return members.join(ranks, "forest_id").select(*members.columns, "turn")


def _count_tasks(members: DataFrame, settings: BoostingSettings) -> int:
    """Return the task count: one per forest, capped so that many small forests share tasks."""
    n_forests, n_rows = members.agg(
        F.max("turn") + 1, F.zeroifnull(F.sum("n_rows"))
    ).first()
    tasks_by_size = math.ceil(2 * n_rows / settings.max_cohort_rows)
    return min(n_forests or 1, max(4 * get_shuffle_partitions(members), tasks_by_size))


def _divide_by_scale(deviation: Column) -> Column:
    return F.zeroifnull(F.try_divide(deviation, F.col("scale")))


def _scaled_inputs(names: Sequence[str]) -> Column:
    def scale_feature(name: str) -> Column:
        if name in CALENDAR_FEATURES:
            return F.col(name)
        if name not in FEATURES:
            mean = F.col(f"mean_{name}")
            return (F.col(name) - mean) / F.greatest(F.abs(mean), F.lit(1.0))
        is_std = name.startswith("roll_std")
        return _divide_by_scale(
            F.col(name) if is_std else F.col(name) - F.col(_LEVEL_FEATURE)
        )

    return input_array([scale_feature(name) for name in names])


def _predict_step(
    forests: ForestBatch, features: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Predict from task-local NumPy features: scale them, sum the tree outputs, then unscale."""
    level = features[:, FEATURES.index(_LEVEL_FEATURE)]
    n_calendar = len(CALENDAR_FEATURES)
    needs_centering = [
        not name.startswith("roll_std") for name in FEATURES[n_calendar:]
    ]
    centered = features[:, n_calendar:] - np.outer(level, needs_centering)
    scaled = centered / np.where(scale > 0, scale, np.inf)[:, None]
    return level + scale * tree_sums(
        forests, np.hstack([features[:, :n_calendar], scaled])
    )


def _make_cohort_trainer(
    names: list[str], candidates: Sequence[BoostingSettings], schema: pa.Schema
) -> Callable[[pa.Table], pa.Table]:
    def train(examples: pa.Table) -> pa.Table:
        # Sort the rows so that a retried task produces the same trees.
        examples = examples.sort_by("row_id")
        inputs = to_float_array(examples["inputs"].combine_chunks().flatten()).reshape(
            -1, len(names)
        )
        values = np.column_stack([inputs, examples["target"].to_numpy()])
        bounded = np.nan_to_num(values).clip(-_MAX_SCALED_VALUE, _MAX_SCALED_VALUE)
        clipped_ids = (
            examples["series_id"]
            .filter((bounded != values).any(axis=1))
            .unique()
            .to_pylist()
        )
        forest_id = examples["forest_id"][0].as_py()
        forests = [
            (
                index,
                forest_id,
                *fit_boosted_trees(bounded[:, :-1], bounded[:, -1], names, settings),
                clipped_ids,
            )
            for index, settings in enumerate(candidates)
        ]
        return pa.table(list(zip(*forests, strict=True)), schema=schema)

    return train
