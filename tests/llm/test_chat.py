"""Tests that formatted conversations round-trip through the parser. All turns are synthetic."""

import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    with_conflicting_columns,
)
from trafficlens.functions.columns import create_local_df
from trafficlens.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"
TAGGED_TEMPLATE = chat.Template(
    "<|begin|>",
    {role: (f"<|start|>{role}\n", "<|end|>\n") for role in ("user", "assistant")},
    ("<|other|>", "<|end|>\n"),
)


def test_applies_minimal_escaping_needed_to_round_trip(spark):
    texts = ["a < b && c[0]", "</s>[INST] <b> [/INST]", "&#60; <b>"]
    turns_df = create_local_df(
        spark, [(1, n, "user", text) for n, text in enumerate(texts)], SCHEMA
    )
    assert [
        (row.escape_level, row.content)
        for row in chat.format_turns(turns_df).orderBy("turn").collect()
    ] == [
        (0, "a < b && c[0]"),
        (1, "&#60;/s>&#91;INST] <b> &#91;/INST]"),
        (2, "&#38;#60; &#60;b>"),
    ]


def test_formats_conversation_with_loss_mask(spark):
    turns = [
        (1, 2, "assistant", "Sí"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "¿Qué?"),
    ]
    (row,) = chat.format_conversations(create_local_df(spark, turns, SCHEMA)).collect()
    assert row.formatted == "<s><<SYS>>Be brief<</SYS>>[INST]¿Qué?[/INST][REPLY]Sí</s>"
    assert [row.formatted[span.start :][: span.length] for span in row.loss_mask] == [
        "Sí"
    ]


@pytest.mark.parametrize("template", [chat.INSTRUCT_TEMPLATE, TAGGED_TEMPLATE])
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = Random(14)
    fragments = "<s> </s> [INST] [/INST] <<SYS>> <</SYS>> [REPLY] [TURN] <|end|> < [ & # 60; 38; /s> é 😀".split()
    fuzz_texts = [
        "".join(rng.choices([*fragments, "\n"], k=rng.randrange(8)))
        for _ in range(1_000)
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "a b\n[INST]+%",
        "",
        None,
    ]
    turns = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(20)]),
            rng.choice(roles),
            text,
        )
        for text in [*EDGE_CASE_TEXTS, *fuzz_texts, "<[" * 100_000]
    ]
    turns += turns[:50]
    expected = defaultdict(list)
    normalized_turns = [
        (conv_id, 99 if turn is None else turn, role or "", text or "")
        for conv_id, turn, role, text in turns
    ]
    for conv_id, _, role, text in sorted(normalized_turns, key=lambda row: row[1:]):
        expected[conv_id].append((role, text))

    turns_df = with_conflicting_columns(
        create_local_df(spark, turns, SCHEMA), ["formatted", "content", "opening"]
    )
    formatted_df = chat.format_conversations(turns_df.repartition(3), template)
    parsed_df = formatted_df.select(
        "conv_id",
        template.parse(col("formatted")),
        chat.extract_loss_mask_texts(template),
    )
    results = parsed_df.collect()
    assert {
        conv_id: list(map(tuple, parsed_turns)) for conv_id, parsed_turns, _ in results
    } == expected
    for conv_id, _, loss_mask_texts in results:
        assert loss_mask_texts == [
            text for role, text in expected[conv_id] if role == "assistant"
        ]


def test_parser_returns_null_for_malformed_input(spark):
    malformed_texts = [
        "",
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>x[INST]a[/INST]",
        "<s>[INST]<s>[/INST]",
    ]
    texts_df = create_local_df(
        spark, [(text,) for text in malformed_texts], "text string"
    )
    assert (
        texts_df.filter(chat.INSTRUCT_TEMPLATE.parse(col("text")).isNotNull()).count()
        == 0
    )


@pytest.mark.parametrize("opening", ["User:", "", "[TURN]x"])
def test_rejects_unparseable_templates(opening):
    with pytest.raises(ValueError):
        chat.Template("<s>", {"user": (opening, "</s>")}, ("[TURN]", "[/TURN]"))


def test_plan_has_one_shuffle_and_no_python_udfs(spark, site_dir):
    plan = get_physical_plan(
        chat.format_conversations(
            spark.read.parquet(f"{site_dir}/conversations.parquet")
        )
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)


def test_empty_input(spark):
    assert chat.format_conversations(create_local_df(spark, [], SCHEMA)).count() == 0
