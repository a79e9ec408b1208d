"""Jobs that write feature tables and keep them in sync with the series store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators.features import WARM_UP, build_features, feature_names
from tidecast.operators.points import order_by_series_time, filter_valid_points
from tidecast.operators.skew import lookup_join
from tidecast.session import as_table
from tidecast.sources.series_store import SeriesStore
from tidecast.sources.workspace import Workspace


def write_features(
    workspace: Workspace, df: DataFrame, regressors: Sequence[str] = ()
) -> DataFrame:
    """Write the ``features`` table and its ordered feature list, and return the table."""
    workspace.write_json(
        "feature_list.json", {"feature_cols": feature_names(regressors)}
    )
    features = build_features(filter_valid_points(df, *regressors), regressors)
    return workspace.table("features").overwrite(features)


class IncrementalFeatureTable:
    """Feature table for a series store that recomputes only the rows a change can affect."""

    def __init__(self, workspace: Workspace, store: SeriesStore):
        self._store = store
        self._table = workspace.keyed_table("store_features", ["series_id", "ds"])

    def create(self) -> IncrementalFeatureTable:
        """Build the full table from the store if it does not exist."""
        if not self._table.exists():
            self._table.upsert(build_features(self._points()).drop("row_id"))
        return self

    def read(self) -> DataFrame:
        """Return all current feature rows."""
        return self._table.read()

    def refresh(self, changes: DataFrame) -> DataFrame:
        """Recompute each series from its earliest inserted or updated point; return the new rows."""
        cutoffs = as_table(
            changes.filter(F.col("change_kind").isin("inserted", "updated"))
            .groupBy("series_id")
            .agg(F.min("ds").alias("cut"))
        )
        since_cutoff = F.col("ds") >= F.col("cut")
        points = lookup_join(
            as_table(self._points(cutoffs)), cutoffs, ["series_id"], ["ds"]
        )
        # Keep exactly WARM_UP earlier points so the first feature row falls on the cutoff.
        warm_up = (
            order_by_series_time(points.filter(~since_cutoff))
            .last(WARM_UP)
            .drop("from_end")
        )
        input_points = as_table(warm_up.unionByName(points.filter(since_cutoff)))
        new_rows = as_table(build_features(input_points).drop("row_id"))
        stale_rows = lookup_join(
            self._table.read(), cutoffs, ["series_id"], ["ds"]
        ).filter(since_cutoff)
        self._table.upsert(
            new_rows,
            deleted=stale_rows.join(new_rows, ["series_id", "ds"], "left_anti"),
        )
        return new_rows

    def _points(self, series: DataFrame | None = None) -> DataFrame:
        # Stored timestamps are unique within a series, so the row_id tiebreaker can be constant.
        return filter_valid_points(
            self._store.read(series).withColumn("row_id", F.lit(0))
        )
