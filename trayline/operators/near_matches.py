"""Find all string pairs at edit distance 1 without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    posexplode,
    right,
    sequence,
    struct,
    substr,
    xxhash64,
)

from trayline.operators.skew import repartition_small_scan

# Long strings are rehashed once per chunk of this length rather than once per character.
_CHUNK_SIZE = 256


def find_single_edit_pairs(texts: DataFrame, column: str) -> DataFrame:
    """Find ASCII string pairs (``left``, ``right``) one insertion, deletion or substitution apart.

    Each string is indexed by patterns with a wildcard replacing one character or inserted at one
    position. Two strings share a pattern exactly when they are one edit apart. A pattern matches at
    most one string per character of the alphabet, plus one, so groups stay small however similar
    the strings are. Patterns are shuffled as hashes, and each match is verified on the full strings.

    ``texts`` must be materialized and contain no duplicate strings.
    """
    texts_with_ids = texts.select(
        col(column).alias("text"), xxhash64(column).alias("id")
    )
    patterns = _wildcard_patterns(repartition_small_scan(texts_with_ids, "id"))
    # Prevent a broadcast join: the planner estimates the patterns to be as small as the input.
    candidates = (
        patterns.toDF("pattern", "hole", "left_id")
        .join(
            patterns.toDF("pattern", "hole", "right_id").hint("merge"),
            ["pattern", "hole"],
        )
        .filter("left_id < right_id")
        .groupBy("left_id", "right_id")
        .agg(F.min("hole").alias("hole"))
    )
    # Compare the prefix and suffix around the wildcard to avoid Spark's quadratic levenshtein.
    suffix_length = greatest(length("left"), length("right")) - col("hole") - 1
    return (
        candidates.join(texts_with_ids.toDF("left", "left_id"), "left_id")
        .join(texts_with_ids.toDF("right", "right_id"), "right_id")
        .filter(F.abs(length("left") - length("right")) <= 1)
        .filter(left("left", "hole") == left("right", "hole"))
        .filter(right("left", suffix_length) == right("right", suffix_length))
        .select("left", "right")
    )


def _wildcard_patterns(texts: DataFrame) -> DataFrame:
    """Return each pattern's hash, wildcard position and string ID. Wildcards have width 0 or 1."""
    text = col("text").cast("binary")
    width = col("width")
    start = col("start")
    last_position = length(text) - width
    chunk = struct(
        substr(text, start + 1, width + _CHUNK_SIZE).alias("inside"),
        _hash_wildcard_pattern(text, start, width + _CHUNK_SIZE).alias("outside"),
    )
    chunk_copies = array_repeat(
        chunk, least(last_position - start + 1, lit(_CHUNK_SIZE))
    )
    wildcards = (
        texts.withColumn("width", explode(lit([0, 1])))
        .filter(last_position >= 0)
        .withColumn("start", explode(sequence(lit(0), last_position, lit(_CHUNK_SIZE))))
        .select(
            "id", "width", "start", posexplode(chunk_copies).alias("place", "piece")
        )
    )
    chunk_hash = _hash_wildcard_pattern(col("piece.inside"), col("place"), width)
    return wildcards.select(
        xxhash64("piece.outside", chunk_hash), start + col("place"), "id"
    )


def _hash_wildcard_pattern(text: Column, pos: Column, width: Column) -> Column:
    return xxhash64(pos, substr(text, lit(1), pos), substr(text, pos + width + 1))
