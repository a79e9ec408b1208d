"""Data skew handling: hot key detection and salting."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Session setting: groups of up to this many rows are never split.
BLOCK_ROWS_SETTING = "spark.tidecast.minBlockRows"
DEFAULT_BLOCK_ROWS = 100_000

SALT = "_salt"
PARTITION_INDEX = "_slot"
SAMPLE_ROWS_PER_BLOCK = 256
_BLOCKS_PER_PARTITION = 8
_MAX_BLOCKS = 32_768
_MAX_LOOKUP_ROWS = 2_000_000


def repartition_blocks_round_robin(
    rows: DataFrame, keys: Sequence[str], block_col: str
) -> DataFrame:
    """Distribute each key's blocks round-robin across partitions, adding ``PARTITION_INDEX``.

    Hash partitioning on the block index could place several large blocks in the same task.
    """
    num_partitions = get_shuffle_partitions(rows)
    partition_id = (
        F.pmod(F.xxhash64(*keys), F.lit(num_partitions)) + F.col(block_col)
    ) % num_partitions
    return rows.withColumn(PARTITION_INDEX, partition_id.cast("int")).repartitionById(
        num_partitions, PARTITION_INDEX
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """Detect and salt the keys of ``rows`` whose row count exceeds the block size.

    The constructor runs one job over a small sample of the key columns. The block size scales with
    the input, so there are never more than ``_MAX_BLOCKS`` hot keys, which makes them safe to
    collect and broadcast. Sampling affects only partitioning, never results.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        spark = rows.sparkSession
        self.keys = list(keys)
        self.block_rows = int(
            spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
        )
        self._salt_counts: DataFrame | None = None

        max_blocks = min(
            _BLOCKS_PER_PARTITION * get_shuffle_partitions(rows), _MAX_BLOCKS
        )
        fraction = min(1.0, SAMPLE_ROWS_PER_BLOCK / self.block_rows)
        largest_groups = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupingSets([self.keys, []], *keys)
            .agg(
                (F.count("*") / fraction).alias("size"),
                (F.grouping_id() == 0).alias("is_key"),
            )
            .filter(F.col("size") > self.block_rows)
            .orderBy(F.desc("size"))
            .limit(max_blocks + 1)
        )
        group_sizes = largest_groups.toArrow()
        total_rows = pc.max(group_sizes["size"]).as_py() or 0
        self.block_rows = max(self.block_rows, math.ceil(total_rows / max_blocks))
        hot_keys = group_sizes.filter(
            pc.field("is_key") & (pc.field("size") > self.block_rows)
        )
        if hot_keys.num_rows:
            self._salt_counts = spark.createDataFrame(
                hot_keys, largest_groups.schema
            ).select(
                F.struct(*keys).alias("_hot"),
                F.ceil(F.col("size") / self.block_rows).alias("_n_salts"),
            )

    def __bool__(self) -> bool:
        return self._salt_counts is not None

    def salt(self, rows: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Add a salt column that splits each hot key into blocks by a hash of ``salt_cols``."""
        salt = F.pmod(F.xxhash64(*salt_cols), F.col("_n_salts"))
        return self._with_salt_count(rows).withColumn(SALT, salt).drop("_n_salts")

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key once per salt value."""
        salts = F.sequence(F.lit(0), F.col("_n_salts") - 1)
        return (
            self._with_salt_count(lookup)
            .withColumn(SALT, F.explode(salts))
            .drop("_n_salts")
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into hot-key rows and all other rows."""
        df = self._with_salt_count(rows)
        is_hot = F.col("_n_salts") > 1
        return df.filter(is_hot).drop("_n_salts"), df.filter(~is_hot).drop("_n_salts")

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        salt_cols: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``rows`` to a ``lookup`` table with few rows per key, salting the hot keys."""
        if not self:
            return rows.join(lookup, self.keys, how)
        salted = self.salt(rows, salt_cols)
        return salted.join(self.replicate(lookup), [*self.keys, SALT], how).drop(SALT)

    def _with_salt_count(self, rows: DataFrame) -> DataFrame:
        if not self:
            return rows.withColumn("_n_salts", F.lit(1).cast("bigint"))
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_hot.{key}")) for key in self.keys
        ]
        joined = rows.join(F.broadcast(self._salt_counts), join_condition, "left")
        return joined.drop("_hot").fillna({"_n_salts": 1})


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Detect and salt hot keys to join ``rows`` to a ``lookup`` table with few rows per key.

    ``rows`` should be cheap to scan. Adaptive query execution (AQE) splits a skewed join only if
    both sides come directly from a shuffle and the next step does not reuse the join's
    partitioning. It does not split a join against an aggregate.
    """
    return HotKeys(rows, keys).join(rows, lookup, salt_cols, how)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, and a salted join otherwise.

    ``lookup`` should be a materialized table with a few numeric values per key. Adaptive query
    execution would detect that it is small only after shuffling all of ``rows``.
    """
    if lookup.count() <= _MAX_LOOKUP_ROWS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, salt_cols, how)
