"""Pack tokenised documents into fixed-length training sequences with a target mix of sources.

Each source is a token queue ordered by document hash. A cumulative sum gives each document its
position in the queue, and ``Mixture`` maps that position to pieces of sequences. Queues are
partitioned hierarchically by hash prefix, so no single task has to sum an entire large source.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    struct,
    when,
    xxhash64,
)

from trayline.llm.arrays import (
    binary_array,
    bounded_slices,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from trayline.llm.byte_bpe import ByteBpe
from trayline.llm.frames import stage, task_count
from trayline.llm.mixture import Mixture

# Without explicit weights, this many of the largest sources get a queue each; the rest share one.
MAX_QUEUES = 128

_TASK_TOKENS = 4 << 20
_BLOCKS_PER_TASK = 64
# Each level up the block hierarchy shortens the hash prefix by this many bits.
_LEVEL_BITS = 14
_SLICE_BYTES = 4 << 20
_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    weights: Mapping[str | None, float] | None = None,
    sequence_length: int = 1024,
    window_sequences: int = 1,
    end_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces so that every sequence except the last is exactly full.

    Returns one row per piece: its ``doc_id`` and ``source``, its ``start`` and ``length`` within
    the document's ``doc_tokens``, its ``offset`` in ``sequence_id``, and its ``ids`` as
    little-endian 32-bit binary.

    Each window of ``window_sequences`` sequences mixes the sources in proportion to ``weights``
    until they are exhausted; unlisted sources are packed last. Weights default to the source
    sizes. A larger window produces fewer, longer pieces.

    ``end_id`` is appended to every document, so null or empty text yields one token. A null source
    is treated as a separate source. Rows with null or duplicate ids are all packed. The result is
    independent of partitioning.
    """
    id_bytes = tokenizer.id_type.itemsize
    tokens = docs.select(
        "doc_id", "source", tokenizer.encode("text", end_id).alias("ids")
    )
    size = (F.length("ids") / id_bytes).cast("long")
    sort_key = xxhash64("doc_id", "ids", lit(seed))
    tokens = stage(tokens.withColumns({"size": size, "order": sort_key}))

    queue, mixture, total_tokens = _plan_mixture(
        tokens, weights, sequence_length * window_sequences
    )
    num_blocks = (
        task_count(docs.sparkSession, total_tokens, _TASK_TOKENS) * _BLOCKS_PER_TASK
    )
    queued = tokens.withColumn("queue", queue)
    queued = _with_position(queued, num_blocks.bit_length(), "doc_id", "source")
    queued = queued.select("doc_id", "source", "ids", "queue", "position")
    split_docs = partial(
        _generate_piece_batches,
        mixture=mixture,
        id_type=tokenizer.id_type,
        length=sequence_length,
    )
    doc_schema = tokens.select("doc_id", "source").schema.toDDL()
    return queued.mapInArrow(split_docs, f"{doc_schema}, {_PIECE_SCHEMA}")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return the concatenated binary ``ids`` and piece start ``offsets`` per ``sequence_id``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    grouped = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return grouped.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _plan_mixture(
    tokens: DataFrame, weights: Mapping[str | None, float] | None, window_tokens: int
) -> tuple[Column, Mixture, int]:
    """Return the queue index column, the mixture of queues and the total token count."""
    if weights is None:
        source_sizes = tokens.groupBy("source").agg(F.sum("size").alias("size"))
        largest = source_sizes.orderBy(desc("size"), "source").take(MAX_QUEUES)
        sources = [row.source for row in largest]
    else:
        sources = sorted(weights, key=repr)
    matches = (
        when(col("source").eqNullSafe(name), i) for i, name in enumerate(sources)
    )
    queue = coalesce(*matches, lit(len(sources)))
    size_by_queue = dict(tokens.groupBy(queue).agg(F.sum("size")).collect())
    sizes = [size_by_queue.get(i, 0) for i in range(len(sources) + 1)]
    queue_weights = (
        sizes if weights is None else [*(weights[name] for name in sources), 0]
    )
    return queue, Mixture(sizes, queue_weights, window_tokens), sum(sizes)


def _with_position(df: DataFrame, prefix_bits: int, *tiebreakers: str) -> DataFrame:
    """Add ``position``, the exclusive cumulative sum of ``size`` within each ``queue``.

    Rows are sorted by ``order`` and ``tiebreakers``, and summed within blocks that share the first
    ``prefix_bits`` of ``order``. The block offsets are computed recursively.
    """
    df = df.withColumn(
        "block", col("order").bitwiseAND(-1 << (64 - prefix_bits) if prefix_bits else 0)
    )
    window = Window.partitionBy("queue", "block").orderBy("order", *tiebreakers)
    prefix_sum = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    if not prefix_bits:
        return df.withColumn("position", prefix_sum)
    blocks = df.groupBy("queue", col("block").alias("order")).agg(
        F.sum("size").alias("size")
    )
    block_starts = _with_position(blocks, max(prefix_bits - _LEVEL_BITS, 0)).select(
        "queue", col("order").alias("block"), col("position").alias("block_start")
    )
    joined = df.join(block_starts, ["queue", "block"])
    return joined.withColumn("position", col("block_start") + prefix_sum)


def _generate_piece_batches(
    batches: Iterator[pa.RecordBatch], mixture: Mixture, id_type: np.dtype, length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queues = batch["queue"].to_numpy()
        for queue in np.unique(queues).tolist():
            queue_batch = batch.filter(queues == queue)
            for rows in bounded_slices(queue_batch["ids"], _SLICE_BYTES):
                yield _split_into_pieces(
                    queue_batch[rows], mixture, queue, id_type, length
                )


def _split_into_pieces(
    docs: pa.RecordBatch,
    mixture: Mixture,
    queue: int,
    id_type: np.dtype,
    sequence_length: int,
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(docs["ids"])
    position = docs["position"].to_numpy()
    size = np.diff(offsets) // id_type.itemsize
    pieces = mixture.place(queue, position, position + size)
    order = np.argsort(pieces.row, kind="stable")
    row, token, length, slot = (field[order] for field in pieces)

    # When a window holds several sequences, a piece may cross a sequence boundary.
    first_sequence = slot // sequence_length
    counts = (slot + length - 1) // sequence_length - first_sequence + 1
    row, shift, slot, end = (
        np.repeat(a, counts) for a in (row, token - slot, slot, slot + length)
    )
    sequence = concat_ranges(first_sequence, counts)
    slot = np.maximum(slot, sequence * sequence_length)
    length = np.minimum(end, (sequence + 1) * sequence_length) - slot
    columns = {
        "doc_id": docs["doc_id"].take(row),
        "source": docs["source"].take(row),
        "start": slot + shift - position[row],
        "length": length,
        "doc_tokens": size[row],
        "sequence_id": sequence,
        "offset": slot % sequence_length,
        "ids": binary_array(
            data.view(id_type).astype("<u4"), 4 * lengths_to_offsets(length)
        ),
    }
    return pa.record_batch(columns)
