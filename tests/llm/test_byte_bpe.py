"""Tests that byte-level BPE encoding matches tiktoken and that decoding restores the input."""

from hashlib import sha256
from random import Random

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_physical_plan,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset
from trafficlens.functions.columns import create_local_df
from trafficlens.llm import byte_bpe
from trafficlens.llm.queries import BYTE_BPE_RANKS_FILE, byte_bpe_round_trip
from trafficlens.llm.vocabulary import resolve_tokenizer_path


def encode_with_tiktoken(rows, ranks_file):
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(ranks_file))
    encoding = tiktoken.Encoding(
        ranks_file,
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    for doc_id, text in rows:
        token_ids = np.array(encoding.encode_ordinary(text or ""), "<u4")
        yield doc_id, len(token_ids), token_ids.tobytes(), (text or "").encode()


@pytest.mark.parametrize("name", [BYTE_BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = Random(8)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\u00a0",
        "'s",
        "'",
        "ll",
        "a",
        "aa",
        "the",
        "é",
        "0",
        "00",
        "=",
        ".",
        "語",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2_000)
    ]
    tokens = [
        token.decode(errors="ignore")
        for token in byte_bpe.read_ranks(resolve_tokenizer_path(name))
    ]
    characters = [
        chr(code_point)
        for code_point in range(0, 0x34000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "\n".join(tokens),
        "'s".join(characters),
        generate_text(rng, 50_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, "again"), (1, "again")]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), ["ids", "decoded"]
    )

    encoded_df = byte_bpe.encode(
        docs, resolve_tokenizer_path(name), keep=["doc_id", "ids"]
    )
    decoded_df = byte_bpe.decode(
        encoded_df, resolve_tokenizer_path(name), keep=encoded_df.columns
    )
    assert to_multiset(decoded_df) == to_multiset(
        list(encode_with_tiktoken(rows, name))
    )


def test_invalid_utf8_bytes_round_trip(spark):
    # Deliberately malformed UTF-8.
    raw_bytes = b"caf\xc3 \xff\xfe ok"
    docs = spark.range(1).select(lit(raw_bytes).cast("string").alias("text"))
    assert (
        byte_bpe.encode(
            docs, resolve_tokenizer_path(BYTE_BPE_RANKS_FILE), [], with_decoded=True
        )
        .first()
        .decoded
        == raw_bytes
    )


def test_decode_treats_null_ids_as_empty_and_rejects_unknown_ids(spark):
    def decode_ids(token_ids):
        return byte_bpe.decode(
            create_local_df(spark, [(token_ids,)], "ids binary"),
            resolve_tokenizer_path(BYTE_BPE_RANKS_FILE),
            [],
        )

    assert decode_ids(None).first().decoded == b""
    with pytest.raises(PythonException):
        decode_ids((60_000).to_bytes(4, "little")).collect()


def test_empty_input(spark):
    assert (
        byte_bpe.encode(
            create_documents_df(spark, []), resolve_tokenizer_path(BYTE_BPE_RANKS_FILE)
        ).count()
        == 0
    )


def test_round_trip_job_matches_tiktoken_without_shuffle(spark, site_dir):
    result_df = byte_bpe_round_trip(spark, site_dir)
    expected = encode_with_tiktoken(
        read_table_rows(site_dir, "documents", "doc_id", "text"), BYTE_BPE_RANKS_FILE
    )
    assert to_multiset(result_df) == to_multiset(
        [(*row[:2], *(sha256(raw).hexdigest() for raw in row[2:])) for row in expected]
    )
    assert "Exchange" not in get_physical_plan(result_df)
