"""Test token counts against SentencePiece encoding of the full text."""

from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset
from trafficlens.llm.queries import COUNTING_TOKENIZER, document_token_counts
from trafficlens.llm.token_counts import count_tokens
from trafficlens.llm.vocabulary import WordCache, resolve_tokenizer_path


def count_reference_tokens(rows):
    processor = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(COUNTING_TOKENIZER))
    )
    return [
        (doc_id, len((text or "").encode()), len(processor.encode(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("table_entries", [0, 50, 100_000])
def test_counts_are_independent_of_lookup_table_size(spark, table_entries):
    rng = Random(7)
    fragments = [
        " ",
        " ",
        "   ",
        "▁",
        "\n",
        "\t",
        "a",
        "the",
        "é",
        "ā",
        "\x00",
        ".",
        "7",
        "abcdefg",
        "日本",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2_000)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, generate_text(rng, 50_000)]),
        (None, "no id"),
        (1, "again"),
        (1, "again"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), ["n_tokens", "_text", "_0"]
    )
    counts_df = count_tokens(
        docs,
        resolve_tokenizer_path(COUNTING_TOKENIZER),
        docs.columns,
        table_entries=table_entries,
    )
    assert counts_df.columns == [
        "doc_id",
        "text",
        "_text",
        "_0",
        "a.b",
        "n_bytes",
        "n_tokens",
    ]
    assert to_multiset(
        counts_df.select("doc_id", "n_bytes", "n_tokens")
    ) == to_multiset(count_reference_tokens(rows))


def test_full_cache_retains_most_frequent_words():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or words, max_words=3
    )
    for words in ([b"a", b"b", b"c", b"c", b"d", b"d"], [b"c", b"d", b"a"]):
        assert cache(pa.array(words)).to_pylist() == words
    assert cache_misses == [b"a", b"b", b"c", b"d", b"a"]


def test_empty_input(spark):
    assert (
        count_tokens(
            create_documents_df(spark, []), resolve_tokenizer_path(COUNTING_TOKENIZER)
        ).count()
        == 0
    )


def test_document_token_counts_match_reference_without_shuffle(spark, site_dir):
    counts_df = document_token_counts(spark, site_dir)
    expected = count_reference_tokens(
        read_table_rows(site_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(counts_df) == to_multiset(
        [(*row, row[2] > 4_096) for row in expected]
    )
    assert "Exchange" not in get_physical_plan(counts_df)
