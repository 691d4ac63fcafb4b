"""Jobs that run the operators with production parameters on a directory of ``<name>.parquet`` tables.

Each job scans its full input table. Where an operator returns texts or token ids, the job reports their digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from trafficlens.llm import (
    block_classifier,
    byte_bpe,
    chat,
    jaccard,
    main_text,
    packing,
    quality,
    repeats,
    token_counts,
    top_k,
    toxicity,
)
from trafficlens.llm.blocks import text_or_empty
from trafficlens.llm.vocabulary import resolve_tokenizer_path
from trafficlens.workspace import materialize_as_table

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 1
# One in NUM_FOLDS documents is held out from training, and one in QUERY_STRIDE vectors is used as a query.
NUM_FOLDS = 5
QUERY_STRIDE = 100


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table stored as a single Parquet file or a directory of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the fold held out from training (false for a null id)."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0, lit(False)
    )


def train_toxicity(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` using the ``labels`` table in ``data_dir``, excluding the holdout fold."""
    return toxicity.train(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` into chunks of up to 4,096 tokens, each with the CRC-32 of its token ids."""
    chunks = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, and return sizes and digests of the turns and loss-mask text parsed from the output."""
    parsed = struct(
        chat.INSTRUCT_TEMPLATE.parse(col("formatted")).alias("turns"),
        array_join(chat.extract_loss_mask_texts(), "").alias("loss_text"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    formatted = chat.format_conversations(turns).select(
        "conv_id", "formatted", inline(array(parsed))
    )
    return formatted.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and spans covered by repeated 200-byte substrings, and hash the remaining bytes."""
    docs = repeats.find_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_bytes = aggregate(
        "repeats", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return docs.select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(repeats.remaining_bytes(), 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's sequence id and offset."""
    return packing.pack_chunks(
        build_training_chunks(read_corpus_table(spark, data_dir, "documents")).drop(
            "ids"
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and its group at a Jaccard similarity threshold of 0.8."""
    return jaccard.find_similarity_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = train_toxicity(docs, data_dir).score()
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, and whether it exceeds the sequence length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > packing.SEQUENCE_LENGTH)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and its results under the base and standard policies."""
    metrics = quality.compute_quality_metrics(
        read_corpus_table(spark, data_dir, "documents")
    )
    return quality.apply_policy(materialize_as_table(metrics, "quality-ledger")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vector id, return the top 10 other vectors by quantized inner product."""
    vectors = top_k.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k.search(vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(
        pages, classifier=block_classifier.train(pages)
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return byte_bpe.encode(
        docs, resolve_tokenizer_path(BYTE_BPE_RANKS_FILE), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
