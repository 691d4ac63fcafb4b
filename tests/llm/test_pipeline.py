"""End-to-end tests of the corpus pipeline on a synthetic corpus with known cases for each stage."""

from random import Random

import pyarrow as pa

import corpus_pipeline
from tests.llm.corpora import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, write_parquet_file
from trafficlens.workspace import materialize_as_table

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": "int64", "toxic": "int32"})


def write_corpus(directory, rows, toxic_ids):
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in rows
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic_ids)} for doc_id, _ in rows[::2]
    ]
    write_parquet_file(
        directory / "documents.parquet", pa.Table.from_pylist(records, SCHEMA)
    )
    write_parquet_file(
        directory / "labels.parquet", pa.Table.from_pylist(labels, LABEL_SCHEMA)
    )
    return str(directory)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    rng = Random(16)
    clean_texts = {n: generate_text(rng, 150) for n in range(500)}
    passage = generate_text(rng, 60)
    toxic = {n: f"{generate_text(rng, 90)} grumbish" for n in range(500, 560)}
    low_quality = {
        600: None,
        601: "",
        602: "too short",
        603: generate_text(rng, 90).upper(),
    }
    duplicates = {
        700: clean_texts[1],
        701: replace_random_words(rng, clean_texts[2], 1),
    }
    with_passage = {n: f"{generate_text(rng, 90)} {n}{passage}{n}" for n in (801, 912)}
    rows = [
        *(clean_texts | toxic | low_quality | duplicates | with_passage).items(),
        (None, generate_text(rng, 90)),
        (3, clean_texts[3]),
    ]
    corpus_dir = write_corpus(tmp_path, rows, toxic)

    docs = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        ["score", "kept", "length"],
    )
    expected, input_dtypes = dict(rows), docs.dtypes
    for (_, stage), dropped in zip(
        corpus_pipeline.STAGES, [toxic, low_quality, duplicates, {}]
    ):
        docs = materialize_as_table(stage(spark, docs, corpus_dir), "stage")
        expected = {
            doc_id: text for doc_id, text in expected.items() if doc_id not in dropped
        }
        assert docs.dtypes == input_dtypes and {
            row.doc_id for row in docs.collect()
        } == set(expected)

    cleaned = {doc_id: text.replace(passage, "") for doc_id, text in expected.items()}
    assert to_multiset(docs.select("doc_id", "text", "n_chars")) == to_multiset(
        [(*row, len(row[1])) for row in cleaned.items()]
    )
    assert to_multiset(corpus_pipeline.run(spark, corpus_dir)) == to_multiset(
        corpus_pipeline.pack_sequences(spark, docs, corpus_dir)
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], ())).count() == 0
