"""Read and write a tokenized corpus as Arrow stream files of fixed-length sequences.

Documents are concatenated in id order and may span sequence boundaries. Each file has one row per sequence:

- ``input_ids``: a fixed-size list of ``uint16``, or ``uint32`` for larger vocabularies;
- ``attention_mask``: a fixed-size list of booleans, false for padding in the file's last sequence;
- ``documents``: the ``doc_id`` and ``n_tokens`` of each document that starts in the sequence.

Files are uncompressed and every batch except a file's last has the same size, so a trainer can memory-map
them for zero-copy random access. ``manifest.json`` lists the files and is published last.
"""

import json
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from touchline.llm.arrays import Batches, sizes_to_bounds, pack_bytes, pack_lists
from touchline.llm.files import OutputFolder, resolve_uri
from touchline.llm.texts import select_id_and_text
from touchline.llm.tokenizing import (
    BPE_VOCAB_FILE,
    Encoder,
    broadcast_vocabulary,
    append_end_token,
)

MANIFEST_FILE = "manifest.json"

_DOCUMENT_TYPE = pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


def write_token_files(
    documents: DataFrame,
    path: str,
    end_id: int,
    sequence_length: int = 2048,
    batch_sequences: int = 256,
    tokenizer_path: str | None = None,
) -> None:
    """Tokenize ``doc_id, text`` rows, append ``end_id`` to each document, and write one file per id range.

    ``path`` must be a new directory accessible to all executors. Null or empty text yields only the end token.
    Null ids sort first, and rows with the same id are ordered deterministically. Other columns are ignored.
    Empty input produces an empty manifest.
    """
    if sequence_length < 1 or batch_sequences < 1:
        raise ValueError("sequence_length and batch_sequences must be positive")
    vocabulary = broadcast_vocabulary(
        documents.sparkSession, tokenizer_path, BPE_VOCAB_FILE
    )
    max_token_id = max(
        end_id, *Tokenizer.from_buffer(vocabulary.value).get_vocab().values()
    )
    id_dtype = np.uint16 if max_token_id < 2**16 else np.uint32
    folder = OutputFolder(path)
    sort_keys = "doc_id", xxhash64("text")
    sorted_df = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    new_writer = partial(
        _SequenceBatchWriter, id_dtype, sequence_length, batch_sequences
    )
    write_partition = partial(_write_file, vocabulary, end_id, folder, new_writer)
    staged_files = sorted_df.mapInArrow(
        write_partition, "hidden string, tokens long, sequences long"
    ).collect()

    names = [f"part-{index:06d}.arrows" for index in range(len(staged_files))]
    starts = accumulate((file.tokens for file in staged_files), initial=0)
    entries = [
        {
            "name": name,
            "start": start,
            "tokens": file.tokens,
            "sequences": file.sequences,
        }
        for name, start, file in zip(names, starts, staged_files, strict=False)
    ]
    folder.publish([file.hidden for file in staged_files], names)
    temp_file, stream = folder.create_hidden()
    with stream:
        stream.write(json.dumps(entries).encode())
    folder.publish([temp_file], [MANIFEST_FILE])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read documents from token files, using one task per file.

    Returns ``doc_id``, ``start`` (global token offset), ``n_tokens`` (including the end token) and ``ids``
    (little-endian ``uint32``). Raises ``ValueError`` if a file has fewer tokens than the manifest lists.
    """
    files = spark.sparkContext.broadcast(_read_manifest(path))
    file_indices = spark.range(0, len(files.value), 1, max(len(files.value), 1))
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return file_indices.mapInArrow(
        partial(_read_files, *resolve_uri(path), files), schema
    )


class TokenSequences:
    """Random-access training dataset. ``sequences[i]`` returns token ids and attention mask as Arrow arrays.

    Local files are memory-mapped, and the arrays are zero-copy views. For remote files, only the most
    recently used one is cached in memory.
    """

    def __init__(self, path: str):
        self._system, self._folder = resolve_uri(path)
        self._files = _read_manifest(path)
        self._firsts = list(
            accumulate((entry["sequences"] for entry in self._files), initial=0)
        )
        self._batches: dict[int, list[pa.RecordBatch]] = {}

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        index = range(len(self))[index]
        file_index = bisect_right(self._firsts, index) - 1
        batches = self._batches.get(file_index) or self._open(file_index)
        batch_index, row = divmod(index - self._firsts[file_index], len(batches[0]))
        return (
            batches[batch_index]["input_ids"][row].values,
            batches[batch_index]["attention_mask"][row].values,
        )

    def _open(self, file_index: int) -> list[pa.RecordBatch]:
        path = f"{self._folder}/{self._files[file_index]['name']}"
        is_local = isinstance(self._system, fs.LocalFileSystem)
        if not is_local:
            self._batches.clear()
        with (
            pa.memory_map(path) if is_local else self._system.open_input_stream(path)
        ) as source:
            self._batches[file_index] = list(pa.ipc.open_stream(source))
        return self._batches[file_index]


class _SequenceBatchWriter:
    """Writes a stream of documents as batches of sequences, buffering tokens until a batch is full."""

    def __init__(
        self, id_dtype: type, length: int, batch_sequences: int, stream: pa.NativeFile
    ):
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "documents": pa.list_(_DOCUMENT_TYPE),
            }
        )
        self._writer = pa.ipc.new_stream(stream, self._schema)
        self._length = length
        self._batch_tokens = length * batch_sequences
        self._ids = np.zeros(0, id_dtype)
        self._documents = pa.array([], _DOCUMENT_TYPE)
        self._starts = np.zeros(0, np.int64)
        self.tokens = self.sequences = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        new_docs = pa.StructArray.from_arrays(
            [doc_ids, pa.array(np.diff(bounds))], fields=list(_DOCUMENT_TYPE)
        )
        self._documents = pa.concat_arrays([self._documents, new_docs])
        self._starts = np.append(self._starts, len(self._ids) + bounds[:-1])
        self._ids = np.append(self._ids, ids.astype(self._ids.dtype))
        while len(self._ids) >= self._batch_tokens:
            self._write(self._batch_tokens)

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._writer.close()

    def _write(self, num_tokens: int) -> None:
        padding = (0, -num_tokens % self._length)
        ids = np.pad(self._ids[:num_tokens], padding)
        mask = np.pad(np.ones(num_tokens, bool), padding)
        doc_bounds = np.searchsorted(
            self._starts, np.arange(0, len(ids) + 1, self._length)
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(values, self._length)
            for values in (ids, mask)
        ]
        self._writer.write(
            pa.record_batch(
                [*columns, pack_lists(self._documents, doc_bounds)], self._schema
            )
        )
        self._ids = self._ids[num_tokens:]
        self._documents, self._starts = (
            self._documents[doc_bounds[-1] :],
            self._starts[doc_bounds[-1] :] - num_tokens,
        )
        self.tokens += num_tokens
        self.sequences += len(doc_bounds) - 1


def _write_file(
    vocabulary: Broadcast,
    end_id: int,
    folder: OutputFolder,
    new_writer: partial,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    encoded = Encoder.shared(vocabulary).encode(batches)
    if (first := next(encoded, None)) is None:
        return
    temp_file, stream = folder.create_hidden()
    with stream:
        writer = new_writer(stream)
        for batch, ids, bounds in chain([first], encoded):
            writer.add(batch["doc_id"], *append_end_token(ids, bounds, end_id))
        writer.close()
    yield pa.record_batch(
        {
            "hidden": [temp_file],
            "tokens": [writer.tokens],
            "sequences": [writer.sequences],
        }
    )


def _read_manifest(path: str) -> list[dict]:
    filesystem, folder = resolve_uri(path)
    with filesystem.open_input_stream(f"{folder}/{MANIFEST_FILE}") as stream:
        return json.loads(stream.read())


def _read_files(
    system: fs.FileSystem, folder: str, files: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for file_index in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
        entry = files.value[file_index]
        with system.open_input_stream(f"{folder}/{entry['name']}") as stream:
            yield from _extract_documents(pa.ipc.open_stream(stream), entry)


def _extract_documents(batches: Batches, entry: dict) -> Iterator[pa.RecordBatch]:
    ids = np.zeros(0, "<u4")
    pending_docs = pa.array([], _DOCUMENT_TYPE)
    start = entry["start"]
    for batch in batches:
        num_tokens = batch["attention_mask"].flatten().true_count
        ids = np.concatenate(
            [ids, batch["input_ids"].flatten().to_numpy()[:num_tokens]], dtype="<u4"
        )
        pending_docs = pa.concat_arrays([pending_docs, batch["documents"].flatten()])
        bounds = sizes_to_bounds(pending_docs.field("n_tokens").to_numpy())
        bounds = bounds[bounds <= len(ids)]
        num_complete = len(bounds) - 1
        yield pa.record_batch(
            {
                "doc_id": pending_docs.field("doc_id")[:num_complete],
                "start": start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": pack_bytes(ids, bounds),
            }
        )
        ids = ids[bounds[-1] :]
        pending_docs = pending_docs[num_complete:]
        start = start + bounds[-1]
    if start != entry["start"] + entry["tokens"]:
        raise ValueError(
            f"{entry['name']} does not hold the {entry['tokens']} ids that the manifest lists"
        )
