"""A toxicity classifier trained on confirmed toxic documents and unlabelled text.

Spark draws bounded samples, removes near-duplicates, and selects the words and word stems that are
significantly more frequent in the toxic sample. A NumPy model is fitted on those features using the non-negative
positive-unlabelled risk (:mod:`~trafficlens.llm.pu_learning`). Scoring runs map-side on the full text.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    make_valid_utf8,
    posexplode,
    struct,
    xxhash64,
)

from trafficlens.llm.blocks import map_blocks, named, iter_text_blocks, text_or_empty
from trafficlens.llm.buffers import (
    LOW_BYTE_MASKS,
    hash_spans,
    flatten,
    read_uint64_words,
    mix64,
    lengths_to_offsets,
    find_true_runs,
    sorted_distinct,
)
from trafficlens.llm.pu_learning import fit_non_negative_pu, sigmoid
from trafficlens.llm.sampling import sample_by_hash
from trafficlens.llm.shingles import build_shingle_sets
from trafficlens.operators.ranking import first_per_group
from trafficlens.sources import storage
from trafficlens.workspace import Materializer, scratch_tables

# Maximum documents per training sample (toxic, clean and unlabelled), and maximum number of features.
MAX_EXAMPLES = 20_000
MAX_FEATURES = 1_024
# Feature selection threshold: the minimum log-likelihood ratio of a feature's counts under the hypothesis
# that it indicates toxicity versus the hypothesis that it is neutral.
MIN_LOG_LIKELIHOOD_RATIO = 4.5
# Features are whole words, plus indicators that a stem of these lengths has one, two or three distinct suffixes.
STEM_BYTES = (4, 5, 6, 7, 8)
MAX_SUFFIXES = 3
# A text gets the maximum score of its passages, so weak signals cannot accumulate over a long document.
PASSAGE_WORDS = 1_000
# Number of MinHashes over 5-word shingles. Examples that match on any of them are near-duplicates.
NUM_MINHASHES = 4
THRESHOLD = 0.5


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Logistic model: a passage's log-odds are ``bias`` plus the ``weights`` of the ``features`` it contains."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        fields = {
            "features": self.features.tolist(),
            "weights": self.weights.tolist(),
            "bias": self.bias,
        }
        storage.write_text(spark, path, json.dumps(fields))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model from a JSON file."""
        fields = json.loads(storage.read_text(spark, path))
        return cls(
            np.array(fields["features"], np.int64),
            np.array(fields["weights"]),
            fields["bias"],
        )

    def score(self, text_column: str = "text") -> Column:
        """Return the highest toxicity probability of any passage. Null and empty texts get the minimum score."""

        @arrow_udf("double")
        def toxicity(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts, _ in iter_text_blocks(
                pa.record_batch({"text": column}) for column in columns
            ):
                yield pa.array(self._score_block(texts))

        return toxicity(_valid_text(text_column))

    def _score_block(self, texts: pa.BinaryArray) -> np.ndarray:
        passages = _extract_passage_features(texts)
        features = [passage for text in passages for passage in text]
        feature_indices = (
            pc.index_in(np.concatenate(features), pa.array(self.features))
            .fill_null(-1)
            .to_numpy()
        )
        matches = np.flatnonzero(feature_indices >= 0)
        passage_indices = (
            np.searchsorted(
                lengths_to_offsets(list(map(len, features))), matches, "right"
            )
            - 1
        )
        logits = self.bias + np.bincount(
            passage_indices, self.weights[feature_indices[matches]], len(features)
        )
        return sigmoid(
            np.maximum.reduceat(
                logits, lengths_to_offsets(list(map(len, passages)))[:-1]
            )
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train a model using documents labelled 1 as positives and a sample of all ``docs`` as unlabelled data.

    ``prior`` is the fraction of toxic documents. It defaults to the fraction of labels equal to 1, which
    requires the labels to be a representative sample; labels of 0 are used only for this estimate. Each
    sample contains the ``max_examples`` ids with the lowest hashes. Null labels, null ids and labels with
    no matching document are ignored; an id with both labels is treated as toxic. If there are no training
    examples, the model scores every text 0.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("The prior must lie between 0 and 1")
    with scratch_tables(docs.sparkSession, "toxicity") as materialize:
        texts = docs.select(
            named(id_column).alias("id"), _valid_text(text_column).alias("text")
        )
        doc_labels = labels.select(
            named(id_column).alias("id"), named(label_column).cast("int").alias("label")
        )
        doc_labels = (
            doc_labels.filter("label = 1" if prior else "label IN (0, 1)")
            .groupBy("id")
            .max("label")
        )
        doc_labels = materialize(
            doc_labels.toDF("id", "label").join(texts, "id", "left_semi")
        )
        examples = _drop_near_duplicates(
            materialize(_sample_examples(texts, doc_labels, max_examples)), materialize
        )
        sizes = Counter(dict(examples.groupBy("label").count().collect()))
        n_toxic, n_unlabelled = sizes[1], sizes[None]
        if not (n_toxic and n_unlabelled):
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
        if prior is None:
            # Estimate the prior from all labels, discounting each class by its sample's near-duplicate rate.
            totals = dict(doc_labels.groupBy("label").count().collect())
            toxic, clean = (
                sizes[label] * max(totals.get(label, 0) / max_examples, 1)
                for label in (1, 0)
            )
            prior = toxic / (toxic + clean + 1)

        examples = examples.filter("label IS DISTINCT FROM 0").selectExpr(
            "text", "id", "label IS NOT NULL AS positive"
        )
        features = _select_features(examples, n_toxic, n_unlabelled, prior)
        vectorize = partial(_find_feature_indices, features)
        sample = map_blocks(
            examples, col("text"), ["positive", "id"], vectorize, "features array<int>"
        ).toArrow()

    sample = sample.sort_by([("positive", "ascending"), ("id", "ascending")])
    feature_indices = sample["features"].combine_chunks()
    weights, bias = fit_non_negative_pu(
        pc.list_parent_indices(feature_indices).to_numpy(),
        feature_indices.flatten().to_numpy(),
        sample["positive"].to_numpy(),
        len(features),
        prior,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``. Each row is scored on its own text only."""
    return docs.filter(model.score(text_column) < threshold)


def _valid_text(text_column: str) -> Column:
    return make_valid_utf8(text_or_empty(text_column))


def _sample_examples(
    texts: DataFrame, doc_labels: DataFrame, max_examples: int
) -> DataFrame:
    """Draw the toxic, clean and unlabelled (null ``label``) samples, with one row per id in each."""
    toxic, clean = (
        sample_by_hash(doc_labels.filter(col("label") == label), "id", max_examples)
        for label in (1, 0)
    )
    unlabelled = sample_by_hash(
        texts.select("id").dropna(), "id", max_examples
    ).distinct()
    sampled_ids = toxic.union(clean).unionByName(unlabelled, allowMissingColumns=True)
    return first_per_group(
        texts.join(broadcast(sampled_ids), "id"), ["id", "label"], [xxhash64("text")]
    )


def _drop_near_duplicates(examples: DataFrame, materialize: Materializer) -> DataFrame:
    """Drop examples that share a MinHash with a lower-id example of the same label.

    Otherwise a heavily duplicated toxic text would make all of its words look toxic.
    """
    signatures = map_blocks(
        examples, col("text"), ["label", "id"], _compute_minhashes, "hashes array<long>"
    )
    hashes = signatures.select(
        "label", "id", posexplode("hashes").alias("number", "hash")
    )
    first_per_bucket = hashes.groupBy("label", "number", "hash").agg(
        F.min(struct("label", "id")).alias("example")
    )
    deduplicated = materialize(
        first_per_bucket.groupBy("example")
        .count()
        .filter(col("count") == NUM_MINHASHES)
    )
    return examples.join(
        broadcast(deduplicated), struct("label", "id") == col("example"), "left_semi"
    )


def _compute_minhashes(texts: pa.BinaryArray) -> list[pa.Array]:
    seeds = np.arange(NUM_MINHASHES, dtype=np.uint64)[:, None]
    shingle_hashes = (
        mix64(shingles + seeds).view(np.int64)
        for shingles in build_shingle_sets(texts, 5)
    )
    return [
        pa.array(
            [
                hashes.min(axis=1, initial=np.iinfo(np.int64).max)
                for hashes in shingle_hashes
            ]
        )
    ]


def _extract_text_features(texts: pa.BinaryArray) -> pa.ListArray:
    return pa.array(
        [
            sorted_distinct(np.concatenate(passages))
            for passages in _extract_passage_features(texts)
        ]
    )


def _find_feature_indices(chosen: np.ndarray, texts: pa.BinaryArray) -> list[pa.Array]:
    """Return, for each text, the indices in ``chosen`` of the features it contains."""
    features = _extract_text_features(texts)
    indices = pc.index_in(features.values, pa.array(chosen))
    offsets = lengths_to_offsets(indices.is_valid().to_numpy(zero_copy_only=False))[
        features.offsets
    ]
    return [pa.ListArray.from_arrays(offsets, indices.drop_null())]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts, rows in iter_text_blocks(batches):
        text_features = _extract_text_features(texts)
        for positive in (True, False):
            features, counts = np.unique_counts(
                text_features.filter(pc.equal(rows["positive"], positive)).flatten()
            )
            yield pa.record_batch(
                {"feature": features, "toxic": counts * positive, "all": counts}
            )


def _extract_passage_features(texts: pa.BinaryArray) -> list[list[np.ndarray]]:
    """Split each text into one or more evenly sized passages and return each passage's distinct hashed features."""
    data, offsets = flatten(pc.utf8_lower(texts.view(pa.string())))
    starts, ends = find_true_runs(_is_word_byte(data), offsets)
    word_hashes = hash_spans(data, starts, ends)
    prefixes = read_uint64_words(data)[starts]
    lengths = ends - starts
    stem_bytes = np.array(STEM_BYTES)[:, None]

    def featurize_span(start: int, end: int) -> np.ndarray:
        distinct, indices = np.unique(word_hashes[start:end], return_index=True)
        stems = prefixes[start + indices] & LOW_BYTE_MASKS[stem_bytes]
        stems = mix64(np.sort(stems[lengths[start + indices] > stem_bytes]))
        positions = np.arange(len(stems))
        suffix_idx = positions - np.maximum.accumulate(
            positions * (stems != np.roll(stems, 1))
        )
        return np.concatenate(
            [
                distinct.view(np.int64),
                (stems.view(np.int64) + suffix_idx)[suffix_idx < MAX_SUFFIXES],
            ]
        )

    def featurize_passages(start: int, end: int) -> list[np.ndarray]:
        count = (end - start) // PASSAGE_WORDS + 1
        return [
            featurize_span(*span)
            for span in pairwise(
                start + (end - start) * n // count for n in range(count + 1)
            )
        ]

    return [
        featurize_passages(*span)
        for span in pairwise(np.searchsorted(starts, offsets).tolist())
    ]


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Flag bytes of lowercase ASCII letters, digits, and non-ASCII characters except U+0080-00BF and U+2000-2FFF."""
    is_word = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    is_word |= (data >= ord("0")) & (data <= ord("9"))
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        is_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return is_word


def _select_features(
    examples: DataFrame, n_toxic: int, n_unlabelled: int, prior: float
) -> np.ndarray:
    """Return the features that best distinguish the toxic sample from the unlabelled one, sorted by hash."""
    texts = examples.select(col("text").cast("binary"), "positive")
    block_counts = texts.mapInArrow(
        _count_features, "feature long, toxic long, all long"
    )
    counts = block_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("all").alias("all")
    )
    # A feature that indicates toxicity is 1 / prior times as frequent in toxic documents as it is overall.
    penalty = log((n_toxic / prior + n_unlabelled) / (n_toxic + n_unlabelled))
    log_likelihood_ratio = -log(prior) * col("toxic") - penalty * col("all")
    significant = counts.filter(log_likelihood_ratio >= MIN_LOG_LIKELIHOOD_RATIO)
    top_features = (
        significant.orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(MAX_FEATURES)
        .collect()
    )
    return np.sort(np.array([row.feature for row in top_features], np.int64))
