"""Tests for chunking against the reference tokenizer, and for packing against its invariants and lower bound."""

from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset
from trafficlens.functions.columns import create_local_df
from trafficlens.llm import packing
from trafficlens.llm.packing_plan import ChunkInventory, best_fit, plan_sequences
from trafficlens.llm.queries import PACKING_TOKENIZER, packed_sequences
from trafficlens.llm.vocabulary import resolve_tokenizer_path


def build_reference_chunks(rows, tokenizer_name, chunk_size):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        token_ids = np.array([*encoding.ids, 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), chunk_size)):
            yield doc_id, chunk_index, start, len(
                token_ids[start : start + chunk_size]
            ), token_ids[start : start + chunk_size].tobytes()


def get_sequence_sizes(packed_rows):
    sizes = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    return list(sizes.values())


@settings(deadline=None)
@given(
    st.integers(1, 60).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
@pytest.mark.parametrize("planner", [plan_sequences, best_fit])
def test_plan_assigns_each_chunk_once_within_capacity(planner, case):
    capacity, lengths = case
    plan = planner(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    sequences = [
        list(pattern.copies.elements())
        for pattern in plan
        for _ in range(pattern.sequences)
    ]
    assert Counter(length for sequence in sequences for length in sequence) == Counter(
        lengths
    )
    assert all(0 < sum(sequence) <= capacity for sequence in sequences)


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = 1_000 * np.bincount(
        [51, 27, 26, 23, 23, 27, 23, 51, 26, 23], minlength=101
    )
    assert sum(pattern.sequences for pattern in plan_sequences(counts)) == 3_000
    assert sum(pattern.sequences for pattern in best_fit(counts)) > 3_500


def test_exhausted_chunk_length_is_removed_from_sum_index():
    counts = np.bincount([2, 3, 3, 7, 11], minlength=30)
    inventory = ChunkInventory(counts)
    inventory.take(3, 2)
    counts[3] = 0
    np.testing.assert_equal(vars(inventory), vars(ChunkInventory(counts)))
    assert (
        sorted(inventory.complement(20, counts)) == [2, 7, 11]
        and inventory.complement(14, counts) is None
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_are_chunked_packed_and_assembled(spark, name):
    rng = Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_text(rng, rng.randrange(60)) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(3, "the same row")] * 100]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), ["ids", "length", "offset", "row"]
    )
    chunks_df = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(name), 1, 64, keep=docs.columns
    )
    packed_df = packing.pack_chunks(chunks_df, 64)
    expected = list(build_reference_chunks(rows, name, 64))
    assert to_multiset(
        packed_df.select("doc_id", "piece", "start", "length", "ids")
    ) == to_multiset(expected)

    packed_rows = packed_df.collect()
    sizes = get_sequence_sizes(packed_rows)
    assert max(sizes) <= 64 and len(sizes) <= 1.02 * sum(sizes) / 64
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        assert row.offset in sequences[row.sequence_id].offsets


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_chunks(create_local_df(spark, [(length,), (8,)], "length long"), 8)


def test_empty_input(spark):
    chunks_df = packing.tokenize_and_chunk(
        create_documents_df(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 1
    )
    assert packing.pack_chunks(chunks_df).count() == 0


def test_packed_sequences_job_matches_reference_and_is_near_optimal(spark, site_dir):
    packed_rows = packed_sequences(spark, site_dir).collect()
    expected_chunks = build_reference_chunks(
        read_table_rows(site_dir, "documents", "doc_id", "text"),
        PACKING_TOKENIZER,
        4_096,
    )
    assert to_multiset([row[:5] for row in packed_rows]) == to_multiset(
        [(*chunk[:4], crc32(chunk[4])) for chunk in expected_chunks]
    )
    sizes = get_sequence_sizes(packed_rows)
    assert max(sizes) <= 4_096 and len(sizes) <= sum(sizes) // 4_096 + 2
