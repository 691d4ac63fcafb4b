"""Test quality metrics against reference SQL, and policies and ablations against their definitions."""

from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    create_documents_df,
    get_physical_plan,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, write_parquet_file
from trafficlens.llm import quality
from trafficlens.llm.queries import quality_verdicts
from trafficlens.llm.queries_sql import QUALITY_VERDICTS

CLEAN_TEXT = generate_text(Random(11), 100)
# Synthetic texts that each fail exactly one rule of the standard policy.
LOW_QUALITY_TEXTS = {
    "too_few_words": "only these four words",
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT[:150]}",
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "duplicate_lines": "\n".join(
        f"{word} and\nsame\nagain" for word in sorted(set(CLEAN_TEXT.split()))
    ),
    "odd_word_length": " ".join(word * 9 for word in CLEAN_TEXT.split()),
    "few_letters": " ".join(map(str, range(1_000, 1_100))),
    "shouting": CLEAN_TEXT.upper(),
    "poor_vocabulary": " ".join(Random(12).choices(CLEAN_TEXT.split()[:12], k=100)),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
}


def test_each_rule_flags_only_its_target_text(spark):
    docs = create_documents_df(
        spark,
        [
            (0, CLEAN_TEXT),
            *(
                (quality.RULE_BITS[rule], text)
                for rule, text in LOW_QUALITY_TEXTS.items()
            ),
        ],
    )
    violations = (
        quality.compute_quality_metrics(docs)
        .select("doc_id", quality.STANDARD_POLICY.violations())
        .collect()
    )
    assert dict(violations) == {
        bit: bit
        for bit in (0, *map(quality.RULE_BITS.get, quality.STANDARD_POLICY.rules))
    }


def test_filter_computes_metrics_once_without_python_udfs(spark):
    rows = [
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (None, CLEAN_TEXT),
        (2, None),
        (3, ""),
        (4, CLEAN_TEXT.upper()),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), ["doc", "n_words", "failed_rules"]
    )
    filtered_df = quality.drop_low_quality(docs)
    assert get_physical_plan(filtered_df).count(
        "array_join"
    ) == 1 and "Python" not in get_physical_plan(filtered_df)
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df.select("doc_id", "text")
    ) == to_multiset(rows[:3])
    assert quality.drop_low_quality(docs, quality.BASE_POLICY).count() == 4


def test_ablations_predict_effect_of_toggling_each_rule(spark):
    metrics_df = quality.compute_quality_metrics(
        create_documents_df(
            spark,
            enumerate([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values(), *EDGE_CASE_TEXTS]),
        )
    )
    failure_masks = [row.failed_rules for row in metrics_df.collect()]
    baseline_count = quality.apply_policy(metrics_df).filter("kept").count()
    report = quality.compute_rule_ablations(metrics_df).collect()
    assert [row.rule for row in report] == list(quality.RULES)
    for row in report:
        toggled_policy = quality.QualityPolicy(
            9, tuple(set(quality.STANDARD_POLICY.rules) ^ {row.rule})
        )
        count_delta = (
            quality.apply_policy(metrics_df, toggled_policy).filter("kept").count()
            - baseline_count
        )
        assert count_delta == (row.n_decided if row.in_policy else -row.n_decided)
        assert row.n_failed == sum(
            mask & row.always_with == row.always_with for mask in failure_masks
        )


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="typo"):
        quality.QualityPolicy(4, ("typo",))


def test_empty_input(spark):
    assert (
        quality.compute_rule_ablations(
            quality.compute_quality_metrics(create_documents_df(spark, []))
        ).count()
        == 0
    )


def test_quality_verdicts_match_sql_on_edge_cases(spark, tmp_path):
    rng = Random(13)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "b ", "\n", "<É> "], k=n % 60))
        for n in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *random_texts,
        generate_text(rng, 20_000) + " " + CLEAN_TEXT * 2,
    ]
    ids = [None if n % 50 == 0 else n // 2 for n in range(len(texts))]
    write_parquet_file(tmp_path / "documents.parquet", {"doc_id": ids, "text": texts})
    assert_equals_sql(
        quality_verdicts(spark, str(tmp_path)),
        str(tmp_path),
        "documents",
        QUALITY_VERDICTS,
    )


def test_quality_verdicts_match_sql_and_labels(spark, site_dir):
    verdicts_df = quality_verdicts(spark, site_dir)
    assert_equals_sql(verdicts_df, site_dir, "documents", QUALITY_VERDICTS)
    labels = dict(read_table_rows(site_dir, "labels", "doc_id", "quality"))
    eval_rows = [
        row
        for row in verdicts_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept != labels[row.doc_id] for row in eval_rows) <= 0.02 * len(
        eval_rows
    )
