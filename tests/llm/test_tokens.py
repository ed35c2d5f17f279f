"""Tests for tokenization, sequence packing and token files."""

import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_df,
    read_table_rows,
    encode_texts,
    unpack_token_ids,
    get_vocabulary_path,
)
from touchline.llm import queries
from touchline.llm.packing import OpenBins, assemble_sequences, pack_documents
from touchline.llm.token_files import (
    TokenSequences,
    read_token_files,
    write_token_files,
)
from touchline.llm.tokenizing import BPE_VOCAB_FILE, Encoder, Tokenizer


@cache
def encoders(name):
    return Encoder(get_vocabulary_path(name).read_bytes()), Tokenizer.from_file(
        str(get_vocabulary_path(name))
    )


def assert_matches_tokenizer(texts, name):
    encoder, tokenizer = encoders(name)
    batches = encoder.encode([pa.record_batch({"text": pa.array(texts, pa.string())})])
    ids = [
        row.tolist()
        for _, flat_ids, bounds in batches
        for row in np.split(flat_ids, bounds[1:-1])
    ]
    assert ids == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'.,<|>1é漢—_",
    "  ",
    "s",
    "re",
    "The",
    "<|endoftext|>",
    "\n\n",
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6)
)
def test_word_splitting_preserves_token_ids(texts):
    assert_matches_tokenizer(texts, BPE_VOCAB_FILE)


@pytest.mark.parametrize("name", [BPE_VOCAB_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_on_edge_cases(name):
    assert_matches_tokenizer([text or "" for text in EDGE_CASE_TEXTS], name)


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_best_fit_matches_linear_scan_of_open_bins(limit):
    rng, bins, loads = random.Random(limit), OpenBins(40, limit), []
    for length in (rng.randint(1, 40) for _ in range(2000)):
        offset = max((load for load in loads if load + length <= 40), default=0)
        assert bins.place(length)[1] == offset
        if offset:
            loads.remove(offset)
        if offset + length < 40:
            loads = [*sorted(loads)[: limit - 1], offset + length]


def assert_contiguous(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def expected_pieces(rows, capacity):
    for (doc_id, _), ids in zip(
        rows, encode_texts([text for _, text in rows]), strict=True
    ):
        ids, start = [*ids, 0], 0
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            yield doc_id, piece_index, start, end - start, checksum(ids[start:end])
            start = end


def test_packs_sample_data_losslessly_with_high_utilization(spark, sample_data):
    pieces = queries.packed_pieces(spark, sample_data).collect()
    expected = expected_pieces(
        read_table_rows(sample_data, "documents", "doc_id", "text"), 2048
    )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    sequence_lengths = assert_contiguous(pieces, 2048)
    assert sum(sequence_lengths.values()) > 0.97 * 2048 * len(sequence_lengths)


def test_packs_and_assembles_edge_case_rows(spark):
    packed_df = pack_documents(
        create_df(spark, EDGE_CASE_ROWS), end_id=0, capacity=151, open_bins=2
    )
    pieces = packed_df.collect()
    actual = [(*piece[:4], zlib.crc32(piece.ids)) for piece in pieces]
    assert sorted(actual, key=repr) == sorted(
        expected_pieces(EDGE_CASE_ROWS, 151), key=repr
    )
    assert_contiguous(pieces, 151)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert unpack_token_ids(sequence.ids)[piece.offset :][
            : piece.length
        ] == unpack_token_ids(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_token_files_store_sample_data_in_doc_id_order(spark, sample_data):
    doc_ids, texts = zip(
        *sorted(read_table_rows(sample_data, "documents", "doc_id", "text")),
        strict=True,
    )
    ids = [[*row, 2] for row in encode_texts(texts)]
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(doc_ids, starts, map(len, ids), map(checksum, ids), strict=False)
    assert_rows(queries.token_file_contents(spark, sample_data), expected)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path, end_id):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        create_df(session, EDGE_CASE_ROWS),
        str(tmp_path),
        end_id,
        sequence_length=100,
        batch_sequences=3,
    )
    rows = [EDGE_CASE_ROWS[-1], *EDGE_CASE_ROWS[:-1]]
    expected = [[*ids, end_id] for ids in encode_texts([text for _, text in rows])]
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [unpack_token_ids(row.ids) for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )

    allocated_before = pa.total_allocated_bytes()
    sequences = list(TokenSequences(str(tmp_path)))
    assert pa.total_allocated_bytes() <= allocated_before
    assert len(list(tmp_path.glob("*.arrows"))) > 3
    assert {(len(ids), len(mask)) for ids, mask in sequences} == {(100, 100)}
    unmasked = [
        token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
    ]
    assert unmasked == [token for ids in expected for token in ids]


def test_token_files_reject_overwrite_and_detect_truncation(spark, tmp_path):
    documents = create_df(spark, [(1, "one two three four five")])
    write_token_files(documents, str(tmp_path), 2, sequence_length=2, batch_sequences=1)
    with pytest.raises(FileExistsError):
        write_token_files(documents, str(tmp_path), 2)
    file = next(tmp_path.glob("*.arrows"))
    first_batch = pa.ipc.open_stream(file.read_bytes()).read_next_batch()
    with pa.ipc.new_stream(file, first_batch.schema) as writer:
        writer.write(first_batch)
    with pytest.raises(Exception, match="does not hold the 6 ids"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_pieces_or_token_files(spark, tmp_path):
    assert collect_rows(pack_documents(create_df(spark, []), end_id=0)) == []
    write_token_files(create_df(spark, []), str(tmp_path), 2)
    assert collect_rows(read_token_files(spark, str(tmp_path))) == []
    assert len(TokenSequences(str(tmp_path))) == 0
