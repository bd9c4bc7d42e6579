"""Build a corpus vocabulary with IDs in descending frequency order, and encode documents as IDs.

Words are ASCII-lowercased and identified by their 64-bit hash. An end token is appended to every
document and is counted and indexed like a word. The most frequent words are broadcast, and the IDs
of any rarer words are attached to each document by a join, so the vocabulary is never truncated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.llm.batches import split_batches
from tallyhouse.llm.expressions import ascii_lower, null_as_empty, words
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import with_position
from tallyhouse.scratch import materialize

# At 12 bytes per word, this caps the broadcast at 48 MiB.
MAX_BROADCAST_WORDS = 2**22

# The end token cannot occur in lowercased text. The seed matches Spark's xxhash64.
END = "END"
HASH_SEED = 42

# Additive smoothing constant, so that out-of-vocabulary words have non-zero probability.
PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class Unigrams:
    """Unigram counts by word ID, with one extra ID for all out-of-vocabulary words.

    IDs are ordered by count, so counts are run-length encoded: ``counts[i]`` starts at ID
    ``firsts[i]``. A corpus of N tokens has fewer than sqrt(2N) distinct counts.
    """

    firsts: np.ndarray
    counts: np.ndarray

    @property
    def distinct(self) -> int:
        """The vocabulary size, which is also the out-of-vocabulary ID."""
        return int(self.firsts[-1])

    @property
    def total(self) -> int:
        """The total number of tokens in the corpus."""
        return int(np.diff(self.firsts) @ self.counts[:-1])

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return the count for each ID. Low IDs cover most tokens, so they use a dense array."""
        dense = np.repeat(
            self.counts, np.diff(np.minimum(self.firsts, 2**17), append=2**17)
        )
        counts = dense.take(ids, mode="clip")
        rare = np.flatnonzero(ids >= len(dense))
        counts[rare] = self.counts[np.searchsorted(self.firsts, ids[rare], "right") - 1]
        return counts

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probability for each count."""
        return (counts + PSEUDO_COUNT) / (
            self.total + PSEUDO_COUNT * (self.distinct + 1)
        )


def _lookup_ids(
    hashes: np.ndarray, ids: np.ndarray, queries: np.ndarray, default: int
) -> np.ndarray:
    """Look up the ID of each query hash in the sorted ``hashes``, or ``default`` if not found."""
    if not len(hashes):
        return np.full(len(queries), default, np.int32)
    # Search in ascending order for CPU cache locality.
    order = np.argsort(queries)
    positions = np.empty(len(queries), np.int64)
    positions[order] = np.minimum(
        np.searchsorted(hashes, queries[order]), len(hashes) - 1
    )
    return np.where(hashes[positions] == queries, ids[positions], default).astype(
        np.int32
    )


def _sort_by_hash(hashes: pa.Array, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(hashes := hashes.to_numpy())
    return hashes[order], ids.to_numpy()[order]


def _tokenize_and_hash(texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Return each text's tokens, their dictionary codes, and the hash of each dictionary entry."""
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), END, " ")
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, distinct, repeat(HASH_SEED)), np.uint64
    )
    return tokens, encoded.indices.to_numpy(), hashes.view(np.int64)


@dataclass(frozen=True)
class TokenIndexer:
    """The executor-side part of a vocabulary, which maps tokens to IDs."""

    frequent: Broadcast
    unigrams: Unigrams

    def __call__(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch of prepared documents with its token IDs and document start offsets."""
        return (
            (batch, *self._number(batch)) for batch in split_batches(batches, "text")
        )

    def misses(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the ``hash`` of each word missing from the broadcast, deduplicated per document."""
        for batch in split_batches(batches, "text"):
            tokens, codes, hashes = _tokenize_and_hash(batch["text"])
            is_missing = (_lookup_ids(*self.frequent.value, hashes, -1) < 0)[codes]
            pairs = [
                tokens.value_parent_indices().to_numpy()[is_missing],
                hashes[codes[is_missing]],
            ]
            doc_indices, rare_hashes = np.unique(pairs, axis=1)
            yield batch.select(["key", "variant"]).take(doc_indices).append_column(
                "hash", pa.array(rare_hashes)
            )

    def _number(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens, codes, hashes = _tokenize_and_hash(batch["text"])
        tables = (
            self.frequent.value,
            _sort_by_hash(*batch["rare"].flatten().flatten()),
        )
        ids = np.minimum(
            *(_lookup_ids(*table, hashes, self.unigrams.distinct) for table in tables)
        )
        return ids[codes], tokens.offsets.to_numpy()[:-1]


@dataclass(frozen=True)
class Vocabulary:
    """A table of each word's ``hash``, ``count`` and ``id``, with its executor-side indexer."""

    words: DataFrame
    numberer: TokenIndexer
    broadcast_words: int

    @staticmethod
    def count(docs: DataFrame) -> DataFrame:
        """Build the vocabulary table from the ``text`` column, using map-side aggregation."""
        tokens = explode(concat(words(ascii_lower("text")), array(lit(END)))).alias(
            "word"
        )
        counts = docs.select(tokens).groupBy(xxhash64("word").alias("hash")).count()
        indexed, _ = with_position(counts, [desc("count"), "hash"], "id")
        return indexed.withColumn("id", col("id").cast("int"))

    @classmethod
    def of(
        cls, table: DataFrame, broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> Vocabulary:
        """Load a vocabulary from a materialized table and broadcast its most frequent words."""
        runs = table.groupBy("count").agg(F.count("*").alias("size")).toArrow()
        runs = runs.sort_by([("count", "descending")])
        run_lengths, counts = (runs[name].to_numpy() for name in ("size", "count"))
        unigrams = Unigrams(np.append(0, np.cumsum(run_lengths)), np.append(counts, 0))
        frequent = (
            table.filter(col("id") < broadcast_words).select("hash", "id").toArrow()
        )
        broadcast = table.sparkSession.sparkContext.broadcast(
            _sort_by_hash(*frequent.columns)
        )
        return cls(table, TokenIndexer(broadcast, unigrams), broadcast_words)

    def prepare(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``text``, ``rare`` words, ``key`` and ``variant``.

        The last two identify a row by its content, so they are stable across task retries.
        """
        texts = docs.select(
            col("doc_id").cast("long"),
            null_as_empty("text").alias("text"),
            coalesce("doc_id", lit(0)).cast("long").alias("key"),
            F.hash(isnull("doc_id"), null_as_empty("text")).alias("variant"),
        )
        if self.numberer.unigrams.distinct <= self.broadcast_words:
            return texts.withColumn(
                "rare", lit(None).cast("array<struct<hash:bigint,id:int>>")
            )
        join_keys = ["key", "variant"]
        misses = texts.mapInArrow(
            self.numberer.misses, "key bigint, variant int, hash bigint"
        )
        rare_words = self.words.filter(col("id") >= self.broadcast_words)
        matched = lookup(misses, rare_words, ["hash"], "inner")
        rare_by_doc = matched.groupBy(join_keys).agg(
            collect_set(struct("hash", "id")).alias("rare")
        )
        return lookup(texts, materialize(rare_by_doc), join_keys)
