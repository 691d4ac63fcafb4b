"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and
processes the full output of the previous stage. Every stage except the last preserves its input
columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from trafficlens.llm import jaccard, packing, quality, queries, repeats, toxicity
from trafficlens.session import build_session
from trafficlens.workspace import materialize_as_table, scratch_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is classified as toxic by a model trained on the ``labels`` table in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.train_toxicity(docs, sf_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the standard row-level quality policy, including those with null or empty text."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the lowest-ID document in each near-duplicate group, plus rows with no ID or no words."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of repeated 200-byte substrings and recompute ``n_chars`` if present.

    Documents whose text is removed entirely are dropped. Null and empty input texts are unchanged.
    """
    cleaned_df = repeats.remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their ``ids`` and positions in 4,096-token sequences. Null text counts as empty."""
    packed_df = packing.pack_chunks(queries.build_training_chunks(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (final_stage_name, final_stage) = STAGES
    with scratch_tables(spark, "pipeline") as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_as_table(final_stage(spark, docs, sf_dir), final_stage_name)


def main() -> None:
    """Run the pipeline and write one row of token ids for each training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the new folder for the sequences")
    args = parser.parse_args()
    spark = SparkSession.getActiveSession() or build_session()
    packing.assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
