"""Model registry that tracks each series' versions, their storage paths and the serving version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.functions.times import utc_now
from tidecast.operators.ordering import OrderedGroups
from tidecast.operators.skew import HotKeys
from tidecast.sources.runs import Run

# Imported versions keep their original bundle ID. Versions trained on this platform get a new ID
# and are saved at ``bundle_path``, where ``member_id`` identifies the series.
_VERSION_SCHEMA = """
    series_id bigint, version bigint, origin string, model_name string, bundle_id bigint,
    bundle_path string, member_id bigint, registered_at timestamp_ntz"""
_ALIAS_SCHEMA = "series_id bigint, alias string, version bigint"
_VERSION_DEDUP_KEYS = ["series_id", "origin"]
