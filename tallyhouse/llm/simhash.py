"""Near-duplicate detection with SimHash (Charikar 2002) and Golay-code blocking keys.

A 64-bit fingerprint is split into three segments. By the pigeonhole principle, two fingerprints
within Hamming distance 2 match on a whole segment; within distance 4, two of the segments differ
in at most two bits combined. Those two segments are Golay-decoded to a few pairs of codeword
indices, and such fingerprints always share at least one pair. Fingerprints are self-joined on
these blocking keys, filtered by exact Hamming distance, and grouped into connected components.

Candidates are never capped. Identical fingerprints are deduplicated before the search, and a hot
key, one shared by many fingerprints, is never expanded into pairs: see ``_edges_by_midpoint``.

Tables that grow with the corpus use sort-merge joins. Spark would otherwise broadcast them based
on their stored size, even though a few megabytes of fingerprints expand into a gigabyte of keys.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    bit_count,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    explode_outer,
    isnotnull,
    lit,
    reverse,
    row_number,
    shiftleft,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.expressions import (
    ascii_lower,
    collection_literal,
    shingle_hashes,
    words,
)
from tallyhouse.llm.golay import nearby_codewords
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merging import union_all
from tallyhouse.scratch import materialize

# Bit offset and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_DISTANCE = 4

# Keys with more fingerprints than this use the midpoint search. The result is the same.
HOT_KEY_THRESHOLD = 8

# Number of most frequent fingerprints whose component labels are broadcast.
HOT_FINGERPRINTS = 10_000


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute one ``fingerprint`` per ``doc_id`` by bitwise majority vote over its shingle hashes.

    ASCII letters are lowercased first. Ties resolve to 0, so text that is null or has no words
    yields 0. Rows with the same id are aggregated together, so duplicating a row does not change
    its fingerprint. Rows with a null id are dropped.
    """
    hashes = shingle_hashes(words(ascii_lower("text")), shingle_words)
    valid_docs = docs.filter(isnotnull("doc_id"))
    shingles = valid_docs.select("doc_id", explode_outer(hashes).alias("h")).groupBy(
        "doc_id"
    )
    # Pack the counts for bits n and n + 32 into the two halves of one sum, before the shuffle.
    votes = (F.sum(shiftright("h", bit).bitwiseAND(2**32 + 1)) for bit in range(32))
    bit_counts = shingles.agg(F.count("h").alias("n"), array(*votes).alias("votes"))

    def append_majority_bits(acc: Column, packed_counts: Column) -> Column:
        low, high = (
            (count * 2 > col("n")).cast("long")
            for count in (
                packed_counts.bitwiseAND(2**32 - 1),
                shiftright(packed_counts, 32),
            )
        )
        return shiftleft(acc, 1).bitwiseOR(shiftleft(high, 32) + low)

    zero = lit(0).cast("long")
    majority = aggregate(reverse("votes"), zero, append_majority_bits)
    return bit_counts.select("doc_id", coalesce(majority, zero).alias("fingerprint"))


def _segment(number: int) -> Column:
    offset, width = SEGMENTS[number]
    return shiftright("fingerprint", offset).bitwiseAND(2**width - 1)


def _keys_excluding_segment(number: int, max_distance: int) -> Column:
    """Build blocking keys for the case where the other two segments differ in at most two bits."""
    left, right = (col(f"indices_{n}") for n in range(len(SEGMENTS)) if n != number)
    exact_segment = _segment(number) if max_distance <= 2 else lit(0).cast("long")

    def pack_key(left_index: Column, right_index: Column) -> Column:
        return (
            shiftleft(exact_segment * 4 + number, 24)
            + shiftleft(left_index, 12)
            + right_index
        )

    # The midpoint of two such fingerprints is one bit from each, so only one index varies.
    return array_union(
        transform(left, lambda index: pack_key(index, right[0])),
        transform(right, lambda index: pack_key(left[0], index)),
    )


def _with_blocking_keys(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one row per blocking ``key`` (3 to 33 rows)."""
    segment_ids = range(len(SEGMENTS))
    decoded = nodes.withColumns(
        {f"indices_{n}": nearby_codewords(_segment(n)) for n in segment_ids}
    )
    keys = concat(
        *(_keys_excluding_segment(number, max_distance) for number in segment_ids)
    )
    return decoded.select("node", "fingerprint", explode(keys).alias("key"))


def _within_hamming_distance(
    left_col: str, right_col: str, max_distance: int
) -> Column:
    return bit_count(col(left_col).bitwiseXOR(col(right_col))) <= max_distance


def _edges_by_blocking_key(keyed_nodes: DataFrame, max_distance: int) -> DataFrame:
    """Self-join fingerprints on the blocking key and keep the pairs within ``max_distance``."""
    candidates = keyed_nodes.select(
        "key", col("node").alias("other"), col("fingerprint").alias("theirs")
    )
    is_match = (col("node") > col("other")) & _within_hamming_distance(
        "fingerprint", "theirs", max_distance
    )
    return (
        keyed_nodes.join(candidates.hint("merge"), "key")
        .filter(is_match)
        .select("node", "other")
    )


def _edges_by_midpoint(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build edges for a dense cluster of fingerprints, with cost linear in its size.

    Each fingerprint is expanded to all values within half of ``max_distance``, rounded up. Any
    matching pair shares one of these midpoints, and both are within ``max_distance`` of the
    fingerprint closest to it, so edges to that fingerprint are enough to connect them. A midpoint
    has at most 65 fingerprints, or 2,081 for distances above two.
    """
    weights = range((max_distance + 1) // 2 + 1)
    bits = [1 << bit for bit in range(63)] + [-(1 << 63)]
    masks = [sum(subset) for weight in weights for subset in combinations(bits, weight)]
    probes = nodes.select(
        "*", explode(collection_literal(masks, "array<bigint>")).alias("flip")
    )
    midpoint_window = Window.partitionBy(col("fingerprint").bitwiseXOR(col("flip")))
    closest = F.min(struct(bit_count("flip"), "node", "fingerprint")).over(
        midpoint_window
    )
    return (
        probes.withColumn("closest", closest)
        .filter(
            _within_hamming_distance("fingerprint", "closest.fingerprint", max_distance)
        )
        .select("node", col("closest.node").alias("other"))
    )


def _join_component_labels(fingerprints: DataFrame, labels: DataFrame) -> DataFrame:
    """Join component labels on fingerprint, broadcasting hot keys to avoid a skewed shuffle."""
    most_frequent = (
        labels.filter("copies > 1").orderBy(desc("copies")).limit(HOT_FINGERPRINTS)
    )
    hot_labels = broadcast(materialize(most_frequent))
    cold_rows = fingerprints.join(hot_labels, "fingerprint", "left_anti")
    cold_labelled = lookup(cold_rows, labels.hint("merge"), ["fingerprint"])
    labelled = fingerprints.join(hot_labels, "fingerprint").unionByName(cold_labelled)
    return labelled.select(*fingerprints.columns, "component_id")


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 2,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Two rows are adjacent if their ``fingerprint`` values differ in at most ``max_distance`` bits.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}.")
    copy_count = F.count("*").alias("copies")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), copy_count
        )
    )
    keyed_nodes = _with_blocking_keys(nodes, max_distance)
    block_sizes = (
        keyed_nodes.groupBy("key")
        .agg(F.count("*").alias("size"))
        .filter(col("size") > 1)
    )
    candidates = materialize(
        lookup(keyed_nodes, block_sizes.hint("merge"), ["key"], "inner")
    )
    is_hot = col("size") > hot_key_threshold
    hot_nodes = candidates.filter(is_hot).select("node", "fingerprint").distinct()
    edges = (
        _edges_by_blocking_key(candidates.filter(~is_hot), max_distance),
        _edges_by_midpoint(hot_nodes, max_distance),
    )
    labelled = lookup(
        nodes, connected_components(union_all(edges)).hint("merge"), ["node"]
    )
    component = coalesce("component", "node").alias("component_id")
    return _join_component_labels(
        fingerprints, materialize(labelled.select("fingerprint", "copies", component))
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``fingerprint`` and ``component_id``.

    Texts that are null or have no words form one group. See ``compute_fingerprints`` for how null
    and duplicate ids are handled.
    """
    return group_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words)), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows sharing that id are deduplicated deterministically. Rows with a null id are dropped.
    """
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    canonical_docs = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(
        xxhash64(col("row").cast("string"))
    )
    return (
        canonical_docs.withColumn("n", row_number().over(dedup_window))
        .filter("n = 1")
        .select("row.*")
    )
