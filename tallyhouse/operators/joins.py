"""Many-to-one joins against lookup tables with unique keys.

None of these joins forces a broadcast of an unbounded table. Spark broadcasts a side that is under
its threshold; otherwise it uses a shuffle join, where adaptive query execution (AQE) handles skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    least,
    lit,
    pmod,
    shiftright,
    try_add,
    xxhash64,
)

from tallyhouse.scratch import materialize

# A materialized table of this many short keys stays well under Spark's default broadcast threshold.
MAX_BROADCAST_KEYS = 500_000

# Up to this many keys are pushed down to the scan as an IN filter, which avoids a join.
MAX_ISIN_KEYS = 256

# Maximum number of hot keys to broadcast from a table that is too large to broadcast in full.
COMMON_KEYS = 100_000

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys inserted.
SIEVE_WORDS = 2**18


def _require_same_types(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> None:
    if rows.select(*keys).dtypes != table.select(*keys).dtypes:
        raise TypeError(
            f"The keys {list(keys)} must have the same types on both sides."
        )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on ``keys`` with a plan that lets AQE split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and the next
    operator does not rely on the join's partitioning. An adjacent aggregation, or a join of
    another type, on the same keys prevents that. Adding a hash of the keys to the join condition
    leaves the result unchanged but gives the join its own partitioning.
    """
    _require_same_types(rows, table, keys)
    right_keys = [f"_their_{key}" for key in keys]
    conditions = [col(left) == col(right) for left, right in zip(keys, right_keys)]
    conditions.append(F.hash(lit(how), *keys) == F.hash(lit(how), *right_keys))
    return rows.join(
        table.withColumnsRenamed(dict(zip(keys, right_keys))), conditions, how
    ).drop(*right_keys)


def skew_aware_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner ``lookup`` against a large table. ``rows`` should be cheap to rescan.

    Rows with hot keys are broadcast-joined to the matching part of the table. Only the remaining
    rows are shuffled, using a shuffle hash join to avoid a sort.
    """
    key_hash = xxhash64(*keys)
    key_counts = materialize(
        rows.groupBy(key_hash.alias("_hash")).agg(count("*").alias("_uses"))
    )
    # Safe to collect: N rows have fewer than sqrt(2N) distinct key frequencies.
    histogram = sorted(key_counts.groupBy("_uses").count().collect(), reverse=True)
    cumulative = accumulate(size for _, size in histogram)
    cutoff = next(
        (n for (n, _), size in zip(histogram, cumulative) if size > COMMON_KEYS), 0
    )
    hot_hashes = broadcast(key_counts.filter(col("_uses") > cutoff))
    hot_table = broadcast(
        materialize(table.join(hot_hashes, key_hash == col("_hash"), "left_semi"))
    )
    cold_rows = rows.join(hot_table, list(keys), "left_anti")
    cold_joined = lookup(cold_rows, table.hint("shuffle_hash"), keys, "inner")
    return rows.join(hot_table, list(keys)).unionByName(cold_joined)


def lookup_with_key_counts(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    tasks: int,
    reread: bool = False,
) -> DataFrame:
    """Inner-join to a lookup table whose ``count`` column is an upper bound on the rows per key.

    Both sides should be cheap to rescan. A small table is broadcast in full. For a large one, only
    hot keys are broadcast, and the rest are repartitioned evenly for a shuffle hash join.

    Args:
        tasks: Number of partitions for the cold keys, regardless of how well their rows compress.
        reread: Materialize the shuffled rows so that the result is also cheap to rescan.
    """
    _require_same_types(rows, table, keys)
    right_keys = [f"_their_{key}" for key in keys]
    left_hash = xxhash64(*keys)
    right_hash = xxhash64(*right_keys)
    # Use BETWEEN, as equality on the keys would make Spark reshuffle with its own partition count.
    keys_equal = (
        col(key).between(col(right), col(right)) for key, right in zip(keys, right_keys)
    )
    conditions = [left_hash == right_hash, *keys_equal]
    renamed = table.withColumnsRenamed(dict(zip(keys, right_keys)))
    num_keys, total_count = renamed.agg(count("*"), F.sum("count")).first()
    if num_keys <= COMMON_KEYS:
        return rows.join(broadcast(renamed.drop("count")), conditions).drop(*right_keys)
    is_hot = col("count") > total_count / (COMMON_KEYS + 1)
    hot_table = broadcast(renamed.filter(is_hot).drop("count"))
    cold_table = renamed.filter(~is_hot).drop("count").repartition(tasks, right_hash)
    cold_rows = rows.join(hot_table, conditions, "left_anti").repartition(
        tasks, left_hash
    )
    cold_joined = cold_rows.join(cold_table.hint("shuffle_hash"), conditions).drop(
        *right_keys
    )
    hot_joined = rows.join(hot_table, conditions).drop(*right_keys)
    return hot_joined.unionByName(materialize(cold_joined) if reread else cold_joined)


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible key matches in ``other`` and non-matches.

    Uses a Bloom filter that sets two bits per key. The first DataFrame contains every match plus
    some false positives. Rows with equal keys always end up in the same DataFrame.
    """
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    word_idx = pmod(key_hash, lit(SIEVE_WORDS)).alias("_word")
    one = lit(1).cast("long")
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (52, 58)
    )
    first_bit, second_bit = (
        call_function("shiftleft", one, position) for position in positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = other.groupBy(word_idx).agg(bit_or(mask).alias("_marks"))
    joined = rows.select("*", word_idx, mask.alias("_bits")).join(
        broadcast(bloom_filter), "_word", "left"
    )
    may_match = col("_marks").bitwiseAND(col("_bits")).eqNullSafe(col("_bits"))
    return joined.filter(may_match).select(rows.columns), joined.filter(
        ~may_match
    ).select(rows.columns)


class KeySet:
    """The distinct non-null values of a column, materialized once for filtering other tables."""

    def __init__(
        self, rows: DataFrame, column: str, broadcast_limit: int = MAX_BROADCAST_KEYS
    ):
        self._keys = materialize(
            rows.select(col(column).alias("_key")).dropna().distinct()
        )
        length = least(F.length("_key"), lit(16))
        stats = (
            self._keys.groupBy(length)
            .agg(F.min("_key"), F.max("_key"), count("*"))
            .collect()
        )
        self._ranges = [(min_key, max_key) for _, min_key, max_key, _ in stats]
        self._size = sum(size for *_, size in stats)
        self._few = broadcast_limit
        use_isin = self._size <= min(broadcast_limit, MAX_ISIN_KEYS)
        self._listed = (
            sorted(key for (key,) in self._keys.collect()) if use_isin else None
        )

    def keep(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key is in the set.

        A small set uses an IN filter; larger sets first apply a min/max range per key length. If
        the key is a stored column, both predicates are pushed down so the scan can skip row groups.

        A set too large to broadcast usually matches nearly all rows. Scanning the key column then
        finds the few unmatched keys, and an anti-join on those avoids shuffling the wide rows.
        """
        if self._listed is not None:
            return rows.filter(key.isin(self._listed))
        in_range = reduce(or_, (key.between(*bounds) for bounds in self._ranges))
        keyed = rows.filter(in_range).withColumn("_key", key)
        if self._size > self._few:
            unmatched_keys = materialize(
                self.unknown(keyed.select("_key").distinct(), "_key")
            )
            if unmatched_keys.count() < self._size:
                return lookup(keyed, unmatched_keys, ["_key"], "left_anti").drop("_key")
        return lookup(keyed, self._keys, ["_key"], "left_semi").drop("_key")

    def unknown(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return lookup(rows, self._keys.toDF(column), [column], "left_anti")

    def mark(self, rows: DataFrame, column: str, flag_column: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key is in the set."""
        flagged_keys = self._keys.toDF(column).withColumn(flag_column, lit(True))
        return lookup(rows, flagged_keys, [column]).fillna({flag_column: False})


def join_lagged(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], year: str, lag: int
) -> DataFrame:
    """Left-join data from exactly ``lag`` years earlier. Missing years are not forward-filled."""
    return lookup(rows, table.withColumn(year, try_add(year, lit(lag))), [*keys, year])
