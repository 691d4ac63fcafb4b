"""Test the positive-unlabelled (PU) toxicity classifier on held-out documents."""

from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, write_parquet_file
from trafficlens.functions.columns import create_local_df
from trafficlens.llm import toxicity
from trafficlens.llm.pu_learning import fit_non_negative_pu
from trafficlens.llm.queries import toxicity_scores

# Synthetic insults: two stems, each with several suffixes.
INSULTS = [
    stem + suffix
    for stem in ("grumb", "zörf")
    for suffix in ("o", "ish", "er", "ling", "ette", "ard")
]


def generate_toxic_text(rng):
    return f"{generate_text(rng, 40)} {rng.choice(INSULTS)}, {generate_text(rng, 20)}"


@pytest.fixture(scope="module")
def model(spark):
    """Train with labels for half of the toxic documents and no clean ones. One toxic text has many near-duplicates."""
    rng = Random(9)
    duplicated_text = generate_toxic_text(rng) + " harmless"
    rows = [
        (n, generate_toxic_text(rng) if n % 10 == 0 else generate_text(rng, 60))
        for n in range(2_000)
    ]
    rows += [
        (20 * n, replace_random_words(rng, duplicated_text, 1)) for n in range(100, 300)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, -100), (None, "no id"), rows[0], rows[0]]
    labels = [*((n, 1) for n in range(0, 7_000, 20)), (None, 1), (1, None), (0, 0)]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), ["id", "label", "toxic", "features"]
    )
    return toxicity.train(
        docs, create_local_df(spark, labels, "doc_id long, toxic int"), prior=0.1
    )


def test_classifies_unseen_texts_regardless_of_insult_position(spark, model):
    rng = Random(10)
    toxic = [
        *(generate_toxic_text(rng) for _ in range(50)),
        generate_text(rng, 100_000) + " “GRUMBISH”",
        "Zörfonaut!",
    ]
    clean = [
        *(generate_text(rng, 60) for _ in range(200)),
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        "harmless",
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate(clean + toxic)), ["score"]
    )
    assert to_multiset(
        toxicity.drop_toxic(docs, model).select("doc_id")
    ) == to_multiset((n,) for n in range(len(clean)))
    scores = dict(docs.select("doc_id", model.score()).collect())
    assert (
        0 < scores[clean.index(None)] == scores[clean.index("")] == min(scores.values())
    )


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.json")
    loaded_model = toxicity.ToxicityModel.load(spark, f"{tmp_path}/model.json")
    docs = create_documents_df(spark, enumerate([*INSULTS, *EDGE_CASE_TEXTS]))
    assert to_multiset(docs.select("doc_id", loaded_model.score())) == to_multiset(
        docs.select("doc_id", model.score())
    )


def test_downsampling_preserves_rare_positives_and_class_prior(spark):
    rng = Random(17)
    docs = create_documents_df(
        spark,
        [
            (n, generate_toxic_text(rng) if n % 25 == 0 else generate_text(rng, 60))
            for n in range(2_500)
        ],
    )
    labels_df = docs.selectExpr("doc_id", "int(doc_id % 25 = 0) AS toxic")
    model = toxicity.train(docs, labels_df, max_examples=500)
    assert toxicity.drop_toxic(docs, model).filter("doc_id % 25 = 0").count() == 0
    assert toxicity.drop_toxic(docs, model).count() >= 0.99 * 2_400 and model.bias < -3


def test_prior_corrects_for_unlabelled_positives():
    """The feature is active in all 20 positives and 300 of 1,000 unlabelled examples, matching a prior of 0.3."""
    active_rows = np.arange(320)
    is_positive = np.arange(1_020) < 20
    (weight,), bias = fit_non_negative_pu(
        active_rows, 0 * active_rows, is_positive, 1, prior=0.3
    )
    assert bias < -2 and 2 < weight + bias < 10
    (weight,), bias = fit_non_negative_pu(
        active_rows, 0 * active_rows, is_positive, 1, prior=0.03
    )
    assert weight + bias < 0


@pytest.mark.parametrize(
    "rows, label", [([], 1), ([(1, "some text")], 0), ([(1, None), (2, "")], 1)]
)
def test_model_trained_on_degenerate_data_drops_no_rows(spark, rows, label):
    docs = create_documents_df(spark, rows)
    model = toxicity.train(
        docs, create_local_df(spark, [(1, label), (2, 0)], "doc_id long, toxic int")
    )
    assert toxicity.drop_toxic(docs, model).count() == len(rows)


def test_toxicity_scores_are_accurate_on_holdout_without_label_leakage(
    spark, site_dir, tmp_path
):
    predictions = toxicity_scores(spark, site_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert all(row.predicted == (row.score >= 0.5) for row in predictions)
    labels = dict(read_table_rows(site_dir, "labels", "doc_id", "toxic"))
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    assert outcomes.count((1, 1)) >= 2 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )

    held_out_ids = {row.doc_id for row in predictions if row.held_out}
    flipped_labels = [
        label ^ (doc_id in held_out_ids) for doc_id, label in labels.items()
    ]
    ids, texts = zip(*read_table_rows(site_dir, "documents", "doc_id", "text"))
    write_parquet_file(
        tmp_path / "labels.parquet", {"doc_id": list(labels), "toxic": flipped_labels}
    )
    write_parquet_file(tmp_path / "documents.parquet", {"doc_id": ids, "text": texts})
    assert to_multiset(toxicity_scores(spark, str(tmp_path))) == to_multiset(
        predictions
    )
