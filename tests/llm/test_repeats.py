"""Test suffix sorting and repeated-substring removal against brute-force sorting and window counting."""

from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset
from trafficlens.llm import repeats
from trafficlens.llm.anchors import WINDOW_BATCH_SIZE, find_anchor_spans
from trafficlens.llm.buffers import lengths_to_offsets, concatenate_ranges
from trafficlens.llm.queries import repeated_substrings
from trafficlens.llm.suffix_array import compute_lcp_array, sort_suffixes


def brute_force_repeated_spans(texts, length):
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(raw[pos : pos + length])
        for raw in encoded_texts
        for pos in range(len(raw) - length + 1)
    )
    for raw in encoded_texts:
        spans = []
        for pos in range(len(raw) - length + 1):
            if counts[hash(raw[pos : pos + length])] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= pos else pos
                spans.append((start, pos + length))
        yield tuple(spans)


def get_parts_outside_spans(text, spans):
    raw = (text or "").encode()
    bounds = [0, *(offset for span in spans for offset in span), len(raw)]
    return [raw[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 400)
    repeated_text = generate_text(rng, 50)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(rng, 30) + passage + generate_text(rng, rng.randrange(30))
            for _ in range(40)
        ),
        *(replace_random_words(rng, original, edits) for edits in (0, 0, 1, 3, 9)),
        *(
            f"{digit}{original[:size]}{digit}"
            for digit, size in enumerate(range(170, 205, 4))
        ),
        generate_text(rng, 40)
        + "xyz" * 9_000
        + passage
        + "-" * 230
        + generate_text(rng, 40)
        + "-" * 200,
        repeated_text + generate_text(rng, 20) + repeated_text,
        generate_text(rng, 20_000) + passage,
        "é" + "ü" * 99 + "ß日",
        "ĩ" + "ü" * 99 + "ß旦",
    ]
    unique_text = generate_text(rng, 80)
    return [
        *enumerate(texts),
        (None, passage),
        (None, generate_text(rng, 90)),
        (0, unique_text),
        (7, repeated_text),
        (7, repeated_text),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 97, 98, 255]), min_size=1, max_size=30),
    st.integers(1, 9),
    st.data(),
)
def test_two_stage_sort_orders_any_subset_of_suffixes(pattern, n_repeats, data):
    raw = bytes(pattern * n_repeats + pattern[::-1])
    depth = data.draw(st.integers(1, min(len(raw), 40)))
    starts = data.draw(st.sets(st.integers(0, len(raw) - depth), max_size=100))
    text = np.frombuffer(raw, np.uint8)
    suffix_array = sort_suffixes(
        text, np.isin(np.arange(len(raw)), list(starts)), depth
    )
    prefixes = [raw[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == sorted(starts) and prefixes == sorted(prefixes)
    expected_lcp = [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert compute_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


def test_anchor_spans_cover_each_window_once_regardless_of_block_offset():
    raw = generate_text(Random(2), WINDOW_BATCH_SIZE // 2).encode()
    baseline = find_anchor_spans(
        np.frombuffer(raw, np.uint8), lengths_to_offsets([len(raw)]), 200
    )
    assert concatenate_ranges(baseline.start, baseline.n_windows).tolist() == list(
        range(len(raw) - 199)
    )
    shifted = find_anchor_spans(
        np.frombuffer(raw[:150] + raw, np.uint8),
        lengths_to_offsets([150, 0, len(raw)]),
        200,
    )
    assert (
        set(shifted.row) == {2}
        and (shifted.start - 150).tolist() == baseline.start.tolist()
    )
    assert shifted.anchor_hash.tolist() == baseline.anchor_hash.tolist()


@pytest.mark.parametrize(
    "length, group_limit", [(200, 2_000), (200, 1), (23, 3), (2, 2_000)]
)
def test_repeated_spans_match_brute_force(spark, rows, length, group_limit):
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), ["repeats", "id_hash", "doc", "group"]
    )
    repeats_df = repeats.find_repeats(docs, length, max_group_stretches=group_limit)
    assert repeats_df.columns == [
        "doc_id",
        "text",
        "id_hash",
        "doc",
        "group",
        "a.b",
        "repeats",
    ]
    actual = repeats_df.select("doc_id", "repeats", repeats.remaining_bytes()).collect()
    expected = zip(rows, brute_force_repeated_spans([text for _, text in rows], length))
    assert Counter(
        (doc_id, tuple(map(tuple, spans)), bytes(remaining))
        for doc_id, spans, remaining in actual
    ) == Counter(
        (doc_id, spans, b"".join(get_parts_outside_spans(text, spans)))
        for (doc_id, text), spans in expected
    )


def test_group_size_limit_holds_for_frequent_passage(spark, rows, monkeypatch):
    max_group_sizes = []
    original_covered_bytes = repeats._covered_bytes

    def covered_bytes_spy(spans_df, window):
        group_sizes_df = (
            spans_df.select("group", "digest").distinct().groupBy("group").count()
        )
        max_group_sizes.append(group_sizes_df.agg({"count": "max"}).first()[0])
        return original_covered_bytes(spans_df, window)

    monkeypatch.setattr(repeats, "_covered_bytes", covered_bytes_spy)
    for limit in (1_000, 5):
        repeats.find_repeats(
            create_documents_df(spark, rows), max_group_stretches=limit
        )
    assert max_group_sizes[0] > 30 and max_group_sizes[1] <= 5


def test_removal_respects_utf8_boundaries_and_drops_only_emptied_rows(spark, rows):
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), ["repeats", "rest", "doc"]
    )
    cleaned_df = repeats.remove_repeats(docs)
    expected = []
    for (doc_id, text), spans in zip(
        rows, brute_force_repeated_spans([text for _, text in rows], 200)
    ):
        remaining = "".join(
            part.decode(errors="ignore")
            for part in get_parts_outside_spans(text, spans)
        )
        if remaining or not spans:
            expected.append((doc_id, remaining if spans else text, *["extra"] * 4))
    assert cleaned_df.columns == docs.columns and to_multiset(
        cleaned_df
    ) == to_multiset(expected)


def test_empty_input(spark):
    assert repeats.remove_repeats(create_documents_df(spark, [])).count() == 0


def test_repeated_substrings_job_matches_brute_force(spark, site_dir):
    documents = read_table_rows(site_dir, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(
        documents, brute_force_repeated_spans([text for _, text in documents], 200)
    ):
        size = len(text.encode())
        remaining = b"".join(get_parts_outside_spans(text, spans))
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                sha256(remaining).hexdigest(),
            )
        )
    assert to_multiset(repeated_substrings(spark, site_dir)) == to_multiset(expected)
