"""Job settings. All defaults match the platform's production values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

HORIZON = 14
ERROR_METRICS = ("mae", "rmse", "mape")
# Node IDs double with each tree level and must fit in 32 bits.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class SourceSettings:
    """Location and column mapping of an ingestion source.

    ``source_type`` is ``csv``, ``http`` (fetched JSON payloads), ``postgres``, ``postgresql`` or
    ``table`` (a table or view in the Spark catalog). ``uri`` is a path or a JDBC URL. A non-blank
    ``query`` is run instead of reading ``table`` directly. Set ``series_id`` for a single-series
    source; otherwise IDs come from ``series_field``. ``order_field`` breaks ties between table
    rows with the same timestamp. ``options`` are passed to the JDBC reader.
    Each CSV file is read by a single task because quoted fields may contain newlines. If there are
    no multiline fields, set ``split_lines`` to split the file across tasks.
    """

    source_type: str = "csv"
    uri: str = ""
    table: str = ""
    query: str = ""
    ts_field: str = "ds"
    y_field: str = "y"
    series_field: str = "series_id"
    series_id: int | None = None
    order_field: str | None = None
    split_lines: bool = False
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class DriftSettings:
    """Compare the last ``window`` values to the prior window; flag scores above ``threshold``."""

    window: int = 90
    threshold: float = 0.15

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError(f"The drift window must be positive, not {self.window}")


@dataclass(frozen=True)
class CanarySettings:
    """Canary gate thresholds, traffic weight and deployment namespace."""

    min_requests: int = 100
    max_error_delta: float = 0.1
    max_latency_delta: float = 0.2
    weight_percent: float = 10.0
    namespace: str = "default"


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for boosted regression trees. Depth never exceeds ``MAX_TREE_DEPTH``.

    Series are hash-partitioned into ``n_cohorts`` cohorts, each with one shared ensemble. A series
    is split into one chunk per ``piece_rows`` rows, and its chunks go to different cohorts. Each
    ensemble is trained in a single task, so a cohort larger than ``max_cohort_rows`` is split into
    shards within that limit, each with its own ensemble. Splitting never drops training rows.
    """

    n_trees: int
    learning_rate: float = 0.05
    max_depth: int | None = None
    max_leaves: int | None = None
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 1
    l2_penalty: float = 0.0
    seed: int = 42
    n_cohorts: int = 8
    piece_rows: int = 20_000
    max_cohort_rows: int = 250_000

    def __post_init__(self) -> None:
        if self.max_depth is not None and not 1 <= self.max_depth <= MAX_TREE_DEPTH:
            raise ValueError(
                f"The depth must be from 1 to {MAX_TREE_DEPTH}, not {self.max_depth}"
            )
        if min(self.n_trees, self.n_cohorts, self.piece_rows, self.max_cohort_rows) < 1:
            raise ValueError(
                "Trees, cohorts and the rows of a piece or cohort must be positive"
            )


DEPTHWISE_TREES = BoostingSettings(
    n_trees=400, max_depth=6, row_share=0.9, feature_share=0.9, l2_penalty=1.0
)
LEAFWISE_TREES = BoostingSettings(n_trees=500, max_leaves=31, min_leaf_rows=20)


@dataclass(frozen=True)
class SeasonalSettings:
    """A piecewise linear trend with up to ``n_bends`` changepoints, plus seasonal ``cycles``.

    ``damped`` enables regularization, which shrinks changepoint and seasonal coefficients that have
    little support in the data. Without it, the fit is ordinary least squares.
    """

    cycles: tuple[str, ...] = ("daily", "weekly", "yearly")
    n_bends: int = 25
    damped: bool = True


SEASONAL = SeasonalSettings()
LEAST_SQUARES = SeasonalSettings(cycles=("weekly", "yearly"), n_bends=0, damped=False)

ModelSettings = BoostingSettings | SeasonalSettings
MODELS: Mapping[str, ModelSettings] = {
    "depthwise_trees": DEPTHWISE_TREES,
    "leafwise_trees": LEAFWISE_TREES,
    "seasonal": SEASONAL,
}


@dataclass(frozen=True)
class TrainingSettings:
    """Candidate models, holdout size and primary metric for model selection.

    Candidate and metric names are trimmed and lowercased. Unknown names are rejected on
    construction, before any cluster time is spent.
    """

    candidates: tuple[str, ...] = tuple(MODELS)
    horizon: int = HORIZON
    primary_metric: str = "rmse"
    regressors: tuple[str, ...] = ()
    models: Mapping[str, ModelSettings] = field(default_factory=lambda: dict(MODELS))

    def __post_init__(self) -> None:
        names = tuple(dict.fromkeys(name.strip().lower() for name in self.candidates))
        object.__setattr__(self, "candidates", names)
        object.__setattr__(self, "primary_metric", self.primary_metric.strip().lower())
        if not names or not set(names) <= set(self.models):
            raise ValueError(
                f"Candidates must be among {sorted(self.models)}, not {list(names)}"
            )
        if self.primary_metric not in ERROR_METRICS:
            raise ValueError(f"Unknown primary metric: {self.primary_metric}")
        if self.horizon < 1:
            raise ValueError(f"The horizon must be positive, not {self.horizon}")


@dataclass(frozen=True)
class RunSettings:
    """Settings for a retraining run. By default, only the depth-wise tree model is trained."""

    training: TrainingSettings = TrainingSettings(candidates=("depthwise_trees",))
    drift: DriftSettings = DriftSettings()
    canary: CanarySettings = CanarySettings()
    retrain_every: timedelta = timedelta(days=1)
