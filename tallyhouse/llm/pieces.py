"""SentencePiece encoding with a prefix table (van Antwerpen and Neubeck 2024), and decoding.

A token sequence is the BPE encoding of a text if and only if all adjacent pairs are compatible:
encoding a pair's concatenation yields the same two tokens. Every prefix of a text therefore has a
unique last token. An Aho-Corasick automaton finds the pieces that end at each position, the one
compatible with the preceding token is stored in the table, and the ids are recovered by walking
the table backwards. Runtime is linear in the text length, regardless of word length.

The operators process Arrow batches row by row and never shuffle.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import deque
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tallyhouse.llm.batches import split_batches
from tallyhouse.llm.expressions import null_as_empty
from tallyhouse.llm.piece_model import BYTE, CONTROL, NORMAL, SPACE, UNKNOWN, PieceModel

# Maximum entry count and key length for each task's word and token-pair caches.
MEMO_ENTRIES = 400_000
MAX_CACHED_LENGTH = 64

NO_MERGE_SCORE = -math.inf


def _decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, with one replacement character for every invalid byte."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "\ufffd", raw.decode(errors="surrogateescape"))


class _MemoCache(dict):
    """Bounded memoization cache. Unlike ``lru_cache``, a hit is a plain dictionary lookup."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        value = self._function(key)
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(key) <= MAX_CACHED_LENGTH:
            self[key] = value
        return value


class _Automaton:
    """Aho-Corasick automaton.

    Each state has transitions (``moves``), a failure link (``fallback``) and the patterns that
    end there (``matches``), longest first.
    """

    def __init__(self, patterns: list[str]):
        self.moves: list[dict[str, int]] = [{}]
        self.matches: list[tuple[str, ...]] = [()]
        for pattern in patterns:
            state = 0
            for character in pattern:
                state = self.moves[state].setdefault(character, len(self.moves))
                if state == len(self.moves):
                    self.moves.append({})
                    self.matches.append(())
            self.matches[state] = (pattern,)
        self.fallback = [0] * len(self.moves)
        queue = deque(self.moves[0].values())
        while queue:
            state = queue.popleft()
            for character, child in self.moves[state].items():
                suffix_state = self.fallback[state]
                while suffix_state and character not in self.moves[suffix_state]:
                    suffix_state = self.fallback[suffix_state]
                self.fallback[child] = self.moves[suffix_state].get(character, 0)
                self.matches[child] += self.matches[self.fallback[child]]
                queue.append(child)


class Encoder:
    """Encode text as token ids, using lookup tables built once per task."""

    def __init__(self, model: PieceModel):
        vocab = list(enumerate(zip(model.pieces, model.kinds)))
        self._ids = {
            piece.replace(SPACE, " "): n for n, (piece, kind) in vocab if kind == NORMAL
        }
        self._bytes = {
            int(piece[1:-1], 16): n for n, (piece, kind) in vocab if kind == BYTE
        }
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in self._ids.items()
        }
        self._prefix = " " if model.dummy_prefix else ""
        self._histories = _MemoCache(self._history)
        self._compatible = _MemoCache(self._test_pair)
        self._words = _MemoCache(self._encode_word)
        multi_char = (piece for piece in self._ids if len(piece) > 1)
        self._automaton = _Automaton(
            [p for p in multi_char if self._histories[p][-1][1] == p]
        )
        # Two bytes that are never adjacent in any piece or character mark a word boundary, and
        # the words on either side can be encoded independently.
        self._apart = np.ones((256, 256), bool)
        self._apart[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._apart[pair] = False

    def _history(self, token: str) -> list[tuple[float, str, str]]:
        """Return a token's merge history: (next merge score, first part, last part) per step."""
        parts, steps = list(token), []
        while True:
            scores = [
                self._scores.get(a + b, NO_MERGE_SCORE) for a, b in pairwise(parts)
            ]
            steps.append(
                (best := max(scores, default=NO_MERGE_SCORE), parts[0], parts[-1])
            )
            if best == NO_MERGE_SCORE:
                return steps
            index = scores.index(best)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _test_pair(self, pair: tuple[str, str]) -> bool:
        """Replay both tokens' merges and check that no cross-boundary merge takes priority."""
        left, right = (iter(self._histories[token]) for token in pair)
        (left_score, _, end), (right_score, start, _) = next(left), next(right)
        while True:
            boundary_score = self._scores.get(end + start, NO_MERGE_SCORE)
            # Ties are broken in favour of the leftmost merge.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                left_score, _, end = next(left)
            else:
                right_score, start, _ = next(right)

    def prefix_table(self, word: str) -> list[str]:
        """Return the last token of each prefix, indexed by prefix length."""
        automaton = self._automaton
        compatible = self._compatible
        transitions = automaton.moves
        last_tokens = [""]
        state = 0
        for character in word:
            while state and character not in transitions[state]:
                state = automaton.fallback[state]
            state = transitions[state].get(character, 0)
            for token in automaton.matches[state]:
                prev_token = last_tokens[-len(token)]
                if not prev_token or compatible[prev_token, token]:
                    break
            else:
                token = character
            last_tokens.append(token)
        return last_tokens

    def _encode_word(self, word: str) -> bytes:
        last_tokens = self.prefix_table(word)
        end = len(word)
        ids = array("i")
        while end:
            token = last_tokens[end]
            end -= len(token)
            if token in self._ids:
                ids.append(self._ids[token])
            else:
                ids.extend(self._bytes[byte] for byte in reversed(token.encode()))
        ids.reverse()
        return ids.tobytes()

    def _encode_block(self, texts: pa.Array) -> pa.Array:
        normalized = (
            _decode_utf8(raw).replace(SPACE, " ") for raw in texts.to_pylist()
        )
        encoded = [
            (self._prefix + text).encode() if text else b"" for text in normalized
        ]
        text_offsets = np.cumsum([0, *map(len, encoded)])
        data = np.frombuffer(b"".join(encoded), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1], is_boundary[text_offsets] = (
            self._apart[data[:-1], data[1:]],
            True,
        )
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, data))
        )
        words = words.dictionary_encode()

        encoded_words = list(
            map(self._words.__getitem__, words.dictionary.to_numpy(False))
        )
        id_offsets = np.cumsum([0, *map(len, encoded_words)]) // 4
        ids = pa.ListArray.from_arrays(
            id_offsets, np.frombuffer(b"".join(encoded_words), np.int32)
        )
        ids = ids.take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays(
            [self._encode_block(batch["text"]) for batch in batches]
        )


class Decoder:
    """Decode token ids to text, using lookup tables built once per task."""

    def __init__(self, model: PieceModel):
        def piece_to_bytes(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(piece[1:-1], 16)])
            special_surfaces = {CONTROL: "", UNKNOWN: model.unknown_surface}
            return special_surfaces.get(kind, piece.replace(SPACE, " ")).encode()

        self._model = model
        self._surfaces = pa.array(
            map(piece_to_bytes, model.pieces, model.kinds), pa.large_binary()
        )
        self._control = np.array(model.kinds) == CONTROL

    def _decode(self, id_array: pa.Array) -> str | None:
        ids = id_array.fill_null(-1).to_numpy()
        if ((ids < 0) | (ids >= len(self._surfaces))).any():
            return None
        is_control = self._control[ids]
        if is_control.all():
            return ""
        # Split at control ids so that bytes on either side cannot combine into one character.
        offsets = [0, *np.flatnonzero(is_control), len(ids)]
        runs = pa.ListArray.from_arrays(offsets, self._surfaces.take(id_array))
        joined = pc.binary_join(runs, pa.scalar(b"", pa.large_binary()))
        text = "".join(map(_decode_utf8, joined.to_pylist()))
        first_piece = self._model.pieces[ids[is_control.argmin()]]
        return (
            text[1:]
            if self._model.dummy_prefix and first_piece.startswith(SPACE)
            else text
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        texts = (self._decode(ids.values) if ids.is_valid else None for ids in id_lists)
        return pa.array(texts, pa.string())


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode text as token ids, without BOS or EOS. Null or empty text yields an empty array."""

    @arrow_udf("array<int>")
    def piece_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Encoder(model), batches)

    return piece_ids(null_as_empty(text).cast("binary"))


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text. A null array, null id or out-of-range id yields null."""

    @arrow_udf("string")
    def piece_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(model), batches)

    return piece_text(ids)


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode and decode each row's ``text``, returning ``doc_id``, ``ids`` and ``decoded``.

    Unlike ``decode(encode(...))``, this uses one Python worker per task and emits small batches.
    Null and duplicate document ids are preserved, null text is treated as empty, and other
    columns are ignored.
    """

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(model), Decoder(model)
        for batch in split_batches(batches, "text"):
            ids = encoder(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "decoded": decoder(ids)}
            )

    texts = docs.select(
        col("doc_id").cast("long"), null_as_empty("text").cast("binary").alias("text")
    )
    return texts.mapInArrow(
        encode_and_decode, "doc_id bigint, ids array<int>, decoded string"
    )
