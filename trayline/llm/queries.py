"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from trayline.llm.byte_bpe import ByteBpe
from trayline.llm.embeddings import cluster_embeddings
from trayline.llm.frames import held_out, resolve_tokenizer_path, sanitize_text
from trayline.llm.licences import known_licences, scan_licences
from trayline.llm.packing import pack_documents
from trayline.llm.pieces import decode_pieces, load_piece_model, sample_pieces
from trayline.llm.pitman_yor import score_texts
from trayline.llm.repeats import remove_repeats
from trayline.llm.simhash import cluster_by_simhash
from trayline.llm.token_counts import count_tokens, word_piece_vocabulary
from trayline.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOXICITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the toxicity labels; the rest are held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~held_out(TOXICITY_FOLDS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count words and greedy WordPiece tokens per document, for budgeting a training run."""
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), word_piece_vocabulary(model)
    )
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate cluster."""
    clusters = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document passage deduplication statistics and a SHA-256 of the remaining text."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    num_bytes = octet_length(sanitize_text()).cast("long")
    return deduplicated.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into mixed-source 1,024-token sequences and return each piece's position."""
    tokenizer = ByteBpe(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 80% of the corpus."""
    scored = score_texts(
        read_table(spark, data_dir, "documents"), ~held_out(LANGUAGE_MODEL_FOLDS)
    )
    metric_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    ]
    return scored.select("doc_id", (~col("training")).alias("held_out"), *metric_cols)


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the known licences and licence notices that each document matches or contains."""
    return scan_licences(
        read_table(spark, data_dir, "documents"), known_licences(spark)
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count by cosine similarity and cluster representative."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Sample a reproducible segmentation of each document and flag whether it round-trips."""
    model = load_piece_model(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("ids", sample_pieces("text", "doc_id", model, seed=seed))
    is_lossless = decode_pieces("ids", model) == sanitize_text()
    num_pieces = size("ids").cast("long")
    return docs.select(
        "doc_id", "ids", num_pieces.alias("n_pieces"), is_lossless.alias("round_trip")
    )
