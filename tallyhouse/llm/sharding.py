"""Sharding with Maglev consistent hashing (Eisenbud et al. 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim
their next free slot in round-robin order. Slot counts differ by at most one between shards, and
adding or removing a shard reassigns few of the other shards' rows. A row is assigned by hashing
its key to a slot and joining to the broadcast lookup table, which avoids a shuffle.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, xxhash64

from tallyhouse.llm.expressions import collection_literal

# Enough slots per shard to keep the imbalance between shards within 1%.
SLOTS_PER_SHARD = 100

# Cap the table size because it is broadcast. The size depends only on the number of shards.
MAX_SLOTS = 2**24


def next_prime(minimum: int) -> int:
    """Return the smallest prime greater than or equal to ``minimum``."""
    candidates = count(max(minimum, 2))
    return next(
        n for n in candidates if all(n % d for d in range(2, math.isqrt(n) + 1))
    )


def slot_preferences(shard: int, num_slots: int) -> Iterator[int]:
    """Yield a shard's slot permutation. With a prime ``num_slots``, any stride covers all slots."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    start = int.from_bytes(digest[:8]) % num_slots
    stride = int.from_bytes(digest[8:16]) % (num_slots - 1) + 1
    return ((start + step * stride) % num_slots for step in range(num_slots))


@dataclass(frozen=True)
class ShardTable:
    """Slot-to-shard lookup table, derived from the shard ids and independent of the data."""

    owners: tuple[int, ...]

    @classmethod
    def fill(cls, shards: Iterable[int], num_slots: int | None = None) -> ShardTable:
        """Build a table that distributes a prime number of slots across the given shard ids.

        Keep ``num_slots`` fixed when adding or removing shards, or most rows will be reassigned.
        """
        shards = sorted(set(shards))
        num_slots = num_slots or next_prime(SLOTS_PER_SHARD * len(shards))
        if (
            not 0 < len(shards) <= num_slots <= MAX_SLOTS
            or next_prime(num_slots) != num_slots
        ):
            raise ValueError(
                f"slots must be a prime from the number of shards to {MAX_SLOTS}."
            )
        owners: list[int | None] = [None] * num_slots
        round_robin = cycle(
            (shard, slot_preferences(shard, num_slots)) for shard in shards
        )
        for shard, preferences in islice(round_robin, num_slots):
            owners[next(slot for slot in preferences if owners[slot] is None)] = shard
        return cls(tuple(owners))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the table as a DataFrame with ``slot`` and ``shard`` columns."""
        entries = posexplode(collection_literal(self.owners, "array<int>")).alias(
            "slot", "shard"
        )
        return spark.range(1, numPartitions=1).select(entries)

    def assign(self, df: DataFrame, key: Column | str = "doc_id") -> DataFrame:
        """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

        All rows are preserved, and assignment depends only on the key. Rows with equal keys share
        a shard, as do all rows with a null key, so choose a nearly unique key to avoid skew.
        """
        slot = pmod(xxhash64(key), lit(len(self.owners))).cast("int").alias("slot")
        lookup_df = broadcast(self.to_frame(df.sparkSession))
        slotted_df = df.withColumn("slot", slot).drop("shard")
        return slotted_df.join(lookup_df, slotted_df["slot"] == lookup_df["slot"]).drop(
            lookup_df["slot"]
        )

    def write(self, df: DataFrame, path: str, key: Column | str = "doc_id") -> None:
        """Write a new Parquet dataset partitioned by shard, splitting large shards across tasks."""
        sharded_df = self.assign(df, key).drop("slot")
        sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
