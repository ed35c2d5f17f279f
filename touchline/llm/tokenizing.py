"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from touchline.llm.arrays import (
    Batches,
    sizes_to_bounds,
    pack_bytes,
    pack_lists,
    portions,
    unpack_bytes,
)
from touchline.llm.texts import slice_batches

BPE_VOCAB_FILE = "byte_bpe_50k.json"

# Each distinct word is encoded only once per _SHARED_BYTES of text. The first words seen, up to
# _REMEMBERED_BYTES in total, are cached for all later text.
_SHARED_BYTES, _REMEMBERED_BYTES = 2**25, 2**23

# Concatenate words into strings of this size to avoid one tokenizer call per word.
_CALL_BYTES = 2**12

# UTF-8 lead bytes of non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast the bytes of the vocabulary file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    vocab_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    return spark.sparkContext.broadcast(vocab_path.read_bytes())


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level tokenizer never merges across the start of a word or the end of its letters. For these
    vocabularies, text is split at those boundaries and each distinct word is encoded once, which is several
    times faster.
    """

    def __init__(self, vocabulary: bytes):
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(vocabulary)
        self._by_word = _preserves_word_boundaries(config)
        if self._by_word:
            added_tokens = {
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            }
            token_to_id = config["model"]["vocab"] | added_tokens
            self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
            self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
            self._starts_word, self._divides = _build_safe_split_tables(
                list(added_tokens)
            )
            self._known_words = pa.array([], pa.binary())
            self._known_ids = pa.array([], pa.list_(pa.uint32()))

    @classmethod
    def shared(cls, vocabulary: Broadcast) -> "Encoder":
        """Return the encoder shared by a job's tasks on this Python worker, cached for the broadcast's lifetime."""
        if not hasattr(vocabulary, "encoder"):
            vocabulary.encoder = cls(vocabulary.value)
        return vocabulary.encoder

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode the ``text`` column, yielding each batch slice with its ``uint32`` token ids and row bounds."""
        if self._by_word:
            for batch in slice_batches(batches, _SHARED_BYTES):
                yield from self._encode_by_word(batch)
        else:
            for batch in slice_batches(batches):
                yield batch, *self._encode_each(batch["text"].to_pylist())

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        bounds = sizes_to_bounds([len(ids) for ids in id_lists])
        return np.fromiter(chain.from_iterable(id_lists), np.uint32, bounds[-1]), bounds

    def _encode_by_word(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        slices = list(slice_batches([batch]))
        unique_words, word_indices, word_bounds = self._number_words(slices)
        # Arrow would otherwise retain its hash table allocation, which accounts for most of the worker's memory.
        pa.default_memory_pool().release_unused()
        new_ids = self._encode_words(unique_words[len(self._known_words) :])
        ids_by_word = pa.concat_arrays([self._known_ids, new_ids])
        num_cached = np.searchsorted(
            unpack_bytes(unique_words)[1][1:], _REMEMBERED_BYTES
        )
        self._known_words, self._known_ids = (
            unique_words[:num_cached],
            ids_by_word[:num_cached],
        )
        for batch_slice, indices, bounds in zip(
            slices, word_indices, word_bounds, strict=True
        ):
            ids = ids_by_word.take(indices)
            yield batch_slice, ids.values.to_numpy(), ids.offsets.to_numpy()[
                bounds
            ].astype(np.int64)

    def _number_words(
        self, slices: list[pa.RecordBatch]
    ) -> tuple[pa.Array, list[np.ndarray], tuple]:
        """Dictionary-encode words. Return the dictionary (cached words first) and each slice's indices and bounds."""
        words, bounds = zip(
            *(self._cut(batch_slice["text"]) for batch_slice in slices), strict=True
        )
        encoded = pa.chunked_array([self._known_words, *words]).dictionary_encode()
        indices = pa.chunked_array(
            [chunk.indices for chunk in encoded.chunks], pa.int32()
        )
        slice_bounds = len(self._known_words) + sizes_to_bounds(
            [len(slice_words) for slice_words in words]
        )
        unique_words = (
            encoded.chunk(0).dictionary if encoded.num_chunks else self._known_words
        )
        return (
            unique_words,
            [indices[start:stop].to_numpy() for start, stop in pairwise(slice_bounds)],
            bounds,
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, bounds = unpack_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._divides.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        return pack_bytes(data, split_offsets), np.searchsorted(split_offsets, bounds)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, batching words whose start is a safe split point in any context."""
        data, bounds = unpack_bytes(words)
        first_bytes = data[bounds[:-1]]
        second_bytes = data[np.minimum(bounds[:-1] + 1, bounds[1:] - 1)]
        can_concat = self._starts_word[first_bytes, second_bytes]
        data, bounds = unpack_bytes(words.filter(can_concat))
        chunks = (
            data[bounds[start] : bounds[stop]]
            for start, stop in portions(bounds, _CALL_BYTES)
        )
        encoded = (self._encode_each([chunk.tobytes().decode()])[0] for chunk in chunks)
        ids = np.concatenate([np.zeros(0, np.uint32), *encoded])
        id_lists = [
            pack_lists(
                ids, np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds)
            )
        ]
        for batch in slice_batches(
            [pa.record_batch({"text": words.filter(~can_concat).cast(pa.string())})]
        ):
            id_lists.append(pack_lists(*self._encode_each(batch["text"].to_pylist())))
        positions = (
            np.where(
                can_concat,
                np.cumsum(can_concat),
                can_concat.sum() + np.cumsum(~can_concat),
            )
            - 1
        )
        return pa.concat_arrays(id_lists).take(positions)


def append_end_token(
    ids: np.ndarray, bounds: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each document and return the updated ids and bounds."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


def _build_safe_split_tables(
    added_tokens: list[bytes],
) -> tuple[np.ndarray, np.ndarray]:
    """Build two byte-pair lookup tables: whether it is safe to split before a pair, and between its bytes."""
    byte_values = np.arange(256)
    is_visible = ((byte_values > 0x20) & (byte_values < 0x7F)) | (
        (byte_values >= 0xC2) & ~np.isin(byte_values, _SPACE_LEAD_BYTES)
    )
    is_letter = np.array([bytes([value]).isalpha() for value in range(256)])
    is_ascii = byte_values < 0x80
    is_whitespace = np.isin(byte_values, list(b" \n"))
    split_before = np.outer(is_whitespace, is_visible)
    split_between = np.outer(is_visible & is_ascii, is_whitespace) | np.outer(
        is_letter, is_ascii & ~is_letter
    )
    for token in added_tokens:
        split_before[:, token[0]] = split_before[list(token)] = False
        split_between[list(token[:-1]), list(token[1:])] = False
    return split_before, split_between
