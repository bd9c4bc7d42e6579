"""Score texts with a trigram language model stored in sharded Elias-Fano tries.

The model holds every n-gram of its corpus, so it is never collected on one machine. Tasks convert a
block of texts to token ids and send each shard its n-grams as one compressed row. In training, the
rows hold trigram counts, which are merged into the shard's trie. In scoring, they hold lookup
requests, and the shard returns one partial sum per text. A shard skewed by a very frequent bigram
is salted across several partitions (the ``lane`` column). With many shards the rows would be tiny,
so they are first shuffled to shard ranges, where they are merged and repartitioned.

If the shared scratch directory is on a mounted file system, tries are written there as files that
tasks memory-map. On other stores they are kept in a binary column and read in place from the rows.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallyhouse.llm.batches import release_memory
from tallyhouse.llm.elias_fano import Trie
from tallyhouse.llm.trigram_shards import (
    QUANTISATION_STEP,
    Smoothing,
    split_int64,
    deal_questions,
    deal_tally,
    combine_int64,
    iter_chunks,
    merge_trigram_counts,
    open_questions,
    open_tally,
    tally,
    score_tokens,
    build_trie_levels,
    trigrams,
)
from tallyhouse.llm.vocabulary import (
    MAX_BROADCAST_WORDS,
    END,
    TokenIndexer,
    Unigrams,
    Vocabulary,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize, scratch_path, shuffles_released
from tallyhouse.sources import files

SHARD_TOKENS = 2_000_000
MIN_SHARDS = 64

# Maximum number of shard ranges that a task partitions its n-grams into.
FAN_OUT = 256

Batches = Iterator[pa.RecordBatch]


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 32):
            yield from batch.slice(start, 32).to_pylist()


def _shuffle_to_shards(
    texts: DataFrame,
    shards: int,
    schema: str,
    extract: Callable,
    merge: Callable,
    partition: Callable,
) -> DataFrame:
    """Partition n-grams into packed single-``shard`` rows, using as many shuffle stages as needed.

    Args:
        extract: Converts a task's texts into chunks of n-grams.
        merge: Merges the rows received from the previous stage back into chunks.
        partition: Splits a chunk into one row per shard range.
    """

    def partition_chunks(
        batches: Batches, read_chunks: Callable, range_size: int
    ) -> Batches:
        for chunk in read_chunks(batches):
            yield pa.RecordBatch.from_pylist(partition(*chunk, shards, range_size))

    range_size = 1
    while range_size * FAN_OUT < shards:
        range_size *= FAN_OUT
    packed_df = texts.mapInArrow(
        partial(partition_chunks, read_chunks=extract, range_size=range_size), schema
    )
    while range_size > 1:
        # Block boundaries may change when a task is retried, but its n-grams stay the same.
        packed_df = packed_df.withColumn(
            "task", (col("shard") + spark_partition_id() % range_size).cast("int")
        )
        range_size //= FAN_OUT
        next_stage = partial(
            partition_chunks,
            read_chunks=lambda batches: merge(_rows(batches)),
            range_size=range_size,
        )
        packed_df = packed_df.repartitionById(shards, "task").mapInArrow(
            next_stage, schema
        )
    return packed_df


def _count_trigrams(texts: DataFrame, numberer: TokenIndexer, shards: int) -> DataFrame:
    """Count trigrams per shard, pre-aggregating within each block and at each shuffle stage."""

    def count_blocks(batches: Batches) -> Iterator[tuple]:
        for _, tokens, starts in numberer(batches):
            yield tally(trigrams(tokens, starts), np.ones_like(tokens))

    def merge_counts(rows: Iterator[dict]) -> Iterator[tuple]:
        return starmap(tally, iter_chunks(map(open_tally, rows)))

    return _shuffle_to_shards(
        texts,
        shards,
        "shard bigint, tally binary",
        count_blocks,
        merge_counts,
        deal_tally,
    )


def _build_lookup_requests(
    texts: DataFrame, numberer: TokenIndexer, shards: int
) -> DataFrame:
    """Return the trigrams to look up in each shard, with the keys of their source texts."""

    def extract_requests(batches: Batches) -> Iterator[tuple]:
        for block, tokens, starts in numberer(batches):
            key_parts = (
                *split_int64(block["key"].to_numpy()),
                block["variant"].to_numpy(),
            )
            text_metadata = np.array(
                [*key_parts, np.diff(starts, append=len(tokens))], np.int32
            )
            yield trigrams(tokens, starts), text_metadata

    def merge_requests(rows: Iterator[dict]) -> Iterator[tuple]:
        return iter_chunks(map(open_questions, rows))

    schema = "shard bigint, grams binary, owners binary"
    return _shuffle_to_shards(
        texts, shards, schema, extract_requests, merge_requests, deal_questions
    )


def _build_tries(
    batches: Batches,
    unigrams: Unigrams,
    end: int,
    smoothing: Smoothing,
    folder: str | None,
) -> Batches:
    """Build each shard's trie from its trigram counts."""
    for shard, rows in groupby(_rows(batches), lambda row: row["shard"]):
        ngrams, counts = merge_trigram_counts(rows)
        trie_bytes = Trie.encode(
            build_trie_levels(ngrams, counts, unigrams, end, smoothing)
        )
        path = None
        if folder:
            # Each task attempt writes a unique file, and only one attempt's output row is kept.
            Path(path := f"{folder}/{shard}-{uuid.uuid4().hex}.trie").write_bytes(
                trie_bytes
            )
        yield pa.record_batch(
            {
                "shard": [shard],
                "tokens": [counts.sum()],
                "path": pa.array([path], pa.string()),
                "image": pa.array([None if path else trie_bytes], pa.binary()),
            }
        )
        del ngrams, counts, trie_bytes
        release_memory()


def _score_lookup_requests(
    batches: Batches, unigrams: Unigrams, smoothing: Smoothing
) -> Batches:
    """Score lookup requests. Rows must be sorted by shard, with each trie before its requests."""
    trie_by_shard: dict[int, Trie] = {}
    groups = groupby(_rows(batches), lambda row: (row["shard"], bool(row["grams"])))
    for (shard, is_request), rows in groups:
        if not is_request:
            trie_row = next(rows)
            trie_by_shard = {
                shard: Trie(trie_row["image"] or np.memmap(trie_row["path"], mode="r"))
            }
            continue
        for ngrams, (key_high, key_low, variants, token_counts) in iter_chunks(
            map(open_questions, rows)
        ):
            token_scores = score_tokens(
                trie_by_shard.get(shard), ngrams, unigrams, smoothing
            )
            partial_sums = np.add.reduceat(
                token_scores, np.cumsum(token_counts) - token_counts, dtype=np.int64
            )
            keys = combine_int64(key_high, key_low)
            yield pa.record_batch(
                {"key": keys, "variant": variants, "quanta": partial_sums}
            )


def _unigram_scores(batches: Batches, numberer: TokenIndexer) -> Batches:
    for block, tokens, starts in numberer(batches):
        counts = numberer.unigrams.count(tokens)
        log_probs = np.log10(numberer.unigrams.probability(counts))
        yield pa.record_batch(
            {
                **{name: block[name] for name in ("key", "variant", "doc_id")},
                "n_tokens": np.diff(starts, append=len(tokens)),
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(log_probs, starts),
            }
        )


def _mounted_folder(spark: SparkSession) -> str | None:
    """Create a shared scratch subdirectory, or return None if tasks cannot open it as a local path."""
    scheme, _, folder = scratch_path(spark, "tries").partition(":")
    if scheme != "file":
        return None
    Path(folder).mkdir()
    return folder


@dataclass(frozen=True)
class LanguageModel:
    """A trigram language model made up of a vocabulary and sharded tries.

    Attributes:
        tries: One row per ``shard``, with its training token count (``tokens``) and its trie as a
            file ``path`` or serialised bytes (``image``).
    """

    vocabulary: Vocabulary
    tries: DataFrame
    shards: int
    smoothing: Smoothing

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        smoothing: Smoothing = Smoothing(),
        shard_tokens: int = SHARD_TOKENS,
        broadcast_words: int = MAX_BROADCAST_WORDS,
    ) -> LanguageModel:
        """Train on the full ``text`` of every row. Null text is treated as empty (one end token).

        ``shard_tokens`` and ``broadcast_words`` control task size and do not affect scores. A model
        fitted on an empty table assigns probability 1 to every text.
        """
        with shuffles_released(docs.sparkSession):
            word_counts = materialize(Vocabulary.count(docs))
        vocabulary = Vocabulary.of(word_counts, broadcast_words)
        unigrams = vocabulary.numberer.unigrams
        end_token_id = (
            word_counts.filter(col("hash") == xxhash64(lit(END)))
            .agg(F.min("id"))
            .first()[0]
        )
        shards = max(math.ceil(unigrams.total / shard_tokens), MIN_SHARDS)
        folder = _mounted_folder(docs.sparkSession)
        build_tries = partial(
            _build_tries,
            unigrams=unigrams,
            end=end_token_id,
            smoothing=smoothing,
            folder=folder,
        )
        tries = (
            _count_trigrams(vocabulary.prepare(docs), vocabulary.numberer, shards)
            .repartitionById(shards, col("shard").cast("int"))
            .mapInArrow(
                build_tries, "shard bigint, tokens bigint, path string, image binary"
            )
        )
        with shuffles_released(docs.sparkSession):
            return cls(vocabulary, materialize(tries), shards, smoothing)

    def save(self, path: str) -> None:
        """Save the model to a new directory. An unsaved model does not outlive its Spark session."""

        @arrow_udf("binary")
        def read_trie_files(paths: pa.Array) -> pa.Array:
            return pa.array(
                (p and Path(p).read_bytes() for p in paths.to_pylist()), pa.binary()
            )

        inline_columns = {
            "image": coalesce("image", read_trie_files("path")),
            "path": expr("string(NULL)"),
        }
        partitioned_tries = self.tries.repartition(self.shards, "shard")
        partitioned_tries.withColumns(inline_columns).write.parquet(
            files.join(path, "tries")
        )
        self.vocabulary.words.write.parquet(files.join(path, "words"))
        settings = json.dumps({"shards": self.shards, **asdict(self.smoothing)})
        files.write_new_text(
            partitioned_tries.sparkSession, files.join(path, "model.json"), settings
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by ``save``."""
        settings = json.loads(files.read_text(spark, files.join(path, "model.json")))
        words, tries = (
            spark.read.parquet(files.join(path, name)) for name in ("words", "tries")
        )
        return cls(
            Vocabulary.of(words), tries, settings.pop("shards"), Smoothing(**settings)
        )

    def _partial_sums(self, texts: DataFrame) -> DataFrame:
        """Compute each shard's quantised contribution (``quanta``) to each text's score."""
        indexer = self.vocabulary.numberer
        num_salts = ceil(
            col("tokens") / (2 * max(indexer.unigrams.total, 1) / self.shards)
        )
        tries = self.tries.withColumn("lanes", num_salts)
        requests = _build_lookup_requests(texts, indexer, self.shards)
        requests = requests.withColumn("lane", spark_partition_id())
        salt = pmod("lane", coalesce("lanes", lit(self.shards)))
        joined_requests = lookup(
            requests, materialize(tries.select("shard", "lanes")), ["shard"]
        )
        score_requests = partial(
            _score_lookup_requests, unigrams=indexer.unigrams, smoothing=self.smoothing
        )
        return (
            tries.withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
            .unionByName(
                joined_requests.withColumn("lane", salt), allowMissingColumns=True
            )
            .repartitionById(self.shards, (col("shard") + col("lane")).cast("int"))
            .sortWithinPartitions("shard", isnotnull("grams"))
            .mapInArrow(score_requests, "key bigint, variant int, quanta bigint")
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each full ``text``. Returns one row per distinct ``doc_id`` and text:

        - ``n_tokens``: word count plus the end token; ``n_known``: how many were seen in training;
        - ``base_score``: log10 probability from unigram counts only;
        - ``score``: log10 probability under the trigram model.

        Null text is scored as empty, null ids are preserved, and other columns are ignored.
        """
        texts = self.vocabulary.prepare(docs)
        join_keys = ["key", "variant"]
        unigram_df = texts.mapInArrow(
            partial(_unigram_scores, numberer=self.vocabulary.numberer),
            "key bigint, variant int, doc_id bigint, n_tokens bigint, n_known bigint, "
            "base_score double",
        )
        output_columns = unigram_df.drop(*join_keys).columns
        agg_exprs = (F.min(name).alias(name) for name in output_columns)
        deduplicated_df = unigram_df.groupBy(join_keys).agg(
            *agg_exprs, count("*").alias("copies")
        )
        score_sums = (
            self._partial_sums(texts)
            .groupBy(join_keys)
            .agg(F.sum("quanta").alias("quanta"))
        )
        # Clamp so that rounding error cannot push a near-certain text above probability 1.
        score = least(col("quanta") / col("copies") * QUANTISATION_STEP, lit(0.0))
        return deduplicated_df.join(score_sums, join_keys).select(
            *output_columns, score.alias("score")
        )
