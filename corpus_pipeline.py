"""Corpus pipeline: toxicity filtering, near and substring deduplication, and sequence packing.

Each stage takes the Spark session, the output of the previous stage, and the data directory. Every
stage except the last preserves its input columns.
"""

from __future__ import annotations

from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, length, size, struct, when

from trayline.llm.byte_bpe import ByteBpe
from trayline.llm.frames import stage, resolve_tokenizer_path
from trayline.llm.packing import pack_documents
from trayline.llm.queries import BYTE_BPE_FILE, read_table, training_labels
from trayline.llm.repeats import remove_repeats
from trayline.llm.simhash import drop_near_duplicates
from trayline.llm.toxicity import drop_toxic, fit_toxicity
from trayline.sources.scratch import release, scratch_scope


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labels in ``sf_dir`` and drop the documents it scores as toxic.

    Documents with null or empty text are kept.
    """
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster. All null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings of at least 100 bytes and drop documents left empty.

    ``n_chars`` is recomputed from the new text. Rows with nothing removed, such as those with null
    text, pass through unchanged.
    """
    deduped_df = remove_repeats(
        docs.select("doc_id", "text", struct("*").alias("document"))
    )
    is_unchanged = size("removed") == 0
    kept_text = col("kept_text")
    updated_doc = col("document").withField("text", kept_text)
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length(kept_text).cast(docs.schema["n_chars"].dataType)
        )
    document = when(is_unchanged, col("document")).otherwise(updated_doc)
    # Drop rows with inline: a filter on the result would make Spark run the removal twice per text.
    return deduped_df.select(
        inline(when(is_unchanged | (kept_text != ""), array(document)))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences that each mix all sources.

    Returns one row per sequence piece, with its token IDs.
    """
    pieces = pack_documents(docs, ByteBpe(resolve_tokenizer_path(BYTE_BPE_FILE)))
    return pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet to the shared directory.

    Once a stage's result is written, its input and its intermediate tables are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    outer_context = copy_context()
    for _, transform in STAGES:
        with scratch_scope():
            previous_docs, docs = docs, outer_context.run(
                stage, transform(spark, docs, sf_dir)
            )
        release(previous_docs)
    return docs
