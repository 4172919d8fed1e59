"""Deduplicate exact substrings across a corpus using suffix arrays (Lee et al., 2022).

A *window* is any ``min_bytes`` consecutive bytes of one document. A global suffix array would have
to be built on a single node, so the corpus is sharded such that identical windows are co-located,
and a suffix array is built per shard:

1. A window's *anchor* is its n-gram with the smallest hash, so identical windows share an anchor.
   A window whose anchor is unique cannot be a duplicate and is filtered out.
2. Each repeated anchor gets a partition key, ``home``, derived from one of its occurrences. The
   anchors of a duplicated passage get the same key, so the passage is shuffled as one record.
3. Identical passages are deduplicated before sharding. A hot anchor would still skew its partition,
   so the surrounding text is rerouted using longer anchors, and finally whole windows.
4. Adjacent entries in a shard's suffix array with a common prefix of ``min_bytes`` bytes start
   identical windows, and all but the earliest are duplicates.

Anchors are only used for routing, so hash collisions affect performance but not results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from trayline.llm.arrays import (
    RollingHash,
    binary_array,
    bounded_slices,
    flatten_bytes,
    flatten_values,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)
from trayline.llm.external import PriorityQueue, SpillableArray, Workspace, make_records
from trayline.llm.frames import (
    document_key,
    stage,
    task_count,
    sanitize_text,
    with_fields,
)
from trayline.llm.induced_sort import sorted_suffixes
from trayline.llm.winnowing import iter_hash_chunks, find_minimizers
from trayline.operators.skew import skew_join_with_counts
from trayline.sources.files import SharedPath
from trayline.sources.scratch import release, create_scratch_folder

_DOCUMENT_KEY_COLUMNS = ["doc", "variant"]
_POSITION_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "start"]
_POSITION_SCHEMA = "doc long, variant int, start int"
_PASSAGE = np.dtype(
    [("doc", "i8"), ("variant", "i4"), ("start", "i4"), ("length", "i4")]
)

# This byte never occurs in UTF-8, so a window spanning two passages cannot match a real window.
_SEPARATOR = 0xFF
# Long documents get a new candidate partition key every 2**_SHARD_KEY_BITS bytes.
_SHARD_KEY_BITS = 16
_SCAN_BYTES = 16 << 20
_ROUTING_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and memory settings. None of them affects the result.

    A shard's queues need about 25 times ``shard_bytes``. Each queue or array holds at most
    ``memory_bytes`` in memory and spills the rest to the shared folder. Anchors with more than
    ``max_anchor_count`` occurrences get no partition key, which bounds the data per key. With more
    than ``max_tasks`` shards, each task processes several sequentially.
    """

    shard_bytes: int = 4 << 20
    memory_bytes: int = 32 << 20
    max_anchor_count: int = 32
    max_tasks: int = 100_000


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every byte covered by a window that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Windows may overlap
    and are matched against the original input. Adds ``removed`` (maximal byte spans from ``start``
    to ``stop``), ``kept_bytes`` (the remaining bytes) and ``kept_text`` (the remaining text,
    without characters split by a span boundary).

    Texts shorter than a window are unchanged. Null ids sort last. Rows with the same id and text
    count as one document and get the same result; different texts with one id are ordered by hash.
    ``docs`` is scanned several times, so it should be materialised.
    """
    spans = find_repeated_spans(docs, min_bytes, sharding).groupBy(
        *_DOCUMENT_KEY_COLUMNS
    )
    spans = spans.agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    spans = stage(
        spans.select(*_DOCUMENT_KEY_COLUMNS, _merge_spans(col("spans")).alias("spans"))
    )
    keyed_docs = docs.select(*document_key(), struct("*").alias("row"))
    docs_with_spans = keyed_docs.join(spans, _DOCUMENT_KEY_COLUMNS, "left").select(
        "row",
        coalesce("spans", array()).alias("spans"),
        sanitize_text("row.text").alias("text"),
    )
    return with_fields(
        docs_with_spans, _remove_spans(col("text"), col("spans")), packed="row"
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int, sharding: ShardingConfig
) -> DataFrame:
    """Return duplicate byte spans (``start``, ``stop``) per ``document_key``. Spans may overlap."""
    text = sanitize_text().cast("binary").alias("text")
    passages = docs.select(*document_key(), lit(0).alias("start"), text)
    spans, routed_dfs = [], []
    for gram in sorted({-(-min_bytes * thirds // 3) for thirds in (1, 2, 3)}):
        deduped, duplicate_spans = _deduplicate_passages(
            _route_passages(passages, gram, min_bytes, sharding.max_anchor_count)
        )
        routed_dfs.append(deduped)
        spans.append(duplicate_spans)
        passages = deduped.filter("home IS NULL").select(*_POSITION_COLUMNS, "text")
        if passages.isEmpty():
            break
    assigned_passages = reduce(DataFrame.union, routed_dfs).filter("home IS NOT NULL")
    spans.append(_search_shards(assigned_passages.drop("copies"), min_bytes, sharding))
    release(*routed_dfs)
    return reduce(DataFrame.unionByName, spans)


def _route_passages(
    passages: DataFrame, gram: int, min_bytes: int, max_count: int
) -> DataFrame:
    """Return passage segments with repeated anchors, keyed by ``home`` (null for hot anchors)."""
    anchors = passages.mapInArrow(
        partial(_extract_anchors, gram=gram, min_bytes=min_bytes, max_count=max_count),
        f"{_POSITION_SCHEMA}, anchor long, windows long, salt int, weight int",
    )
    by_anchor = Window.partitionBy("anchor", "salt")
    count = F.sum("weight").over(by_anchor)
    candidate_key = F.hash(
        *_POSITION_COLUMNS, shiftright("windows", 32 + _SHARD_KEY_BITS)
    )
    partition_key = when(count <= max_count, F.min(candidate_key).over(by_anchor))
    routes = (
        anchors.withColumns({"n": count, "home": partition_key})
        .filter("n > 1")
        .groupBy(*_POSITION_COLUMNS)
    )
    routes = stage(
        routes.agg(sort_array(collect_set(struct("windows", "home"))).alias("to"))
    )
    segments = passages.join(
        routes.select(*_POSITION_COLUMNS, "to.windows", "to.home"), _POSITION_COLUMNS
    ).mapInArrow(
        partial(_extract_routed_parts, min_bytes=min_bytes),
        f"{_POSITION_SCHEMA}, text binary, home int",
    )
    segments = stage(segments)
    release(routes)
    return segments


def _deduplicate_passages(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each passage's first occurrence and its duplicates' spans. Releases ``passages``."""
    position = struct(*_POSITION_COLUMNS)
    deduped = passages.groupBy("text", "home").agg(
        F.min(position).alias("first"), F.count("*").alias("copies")
    )
    deduped = stage(deduped.select("first.*", "text", "home", "copies"))

    digest = unhex(sha2("text", 256)).alias("digest")
    duplicate_groups = deduped.filter("copies > 1").select(
        digest, position.alias("first"), "copies"
    )
    spans = passages.select(
        digest, *_POSITION_COLUMNS, (col("start") + F.length("text")).alias("stop")
    )
    duplicate_spans = skew_join_with_counts(
        spans, duplicate_groups, ["digest"], "copies", position
    ).filter(position != col("first"))
    duplicate_spans = stage(duplicate_spans.select(*_POSITION_COLUMNS, "stop"))
    release(passages)
    return deduped, duplicate_spans


def _search_shards(
    passages: DataFrame, min_bytes: int, sharding: ShardingConfig
) -> DataFrame:
    spark = passages.sparkSession
    total_bytes = passages.agg(F.sum(F.length("text"))).first()[0] or 0
    num_shards = task_count(spark, total_bytes, sharding.shard_bytes)
    num_tasks = min(num_shards, sharding.max_tasks)
    spill_uri = SharedPath(spark, create_scratch_folder(spark, "queues")).uri()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_batches = (
            b.filter(pc.equal(b["turn"], shard_id))
            for b in batches
            for shard_id in b["turn"].unique()
        )
        for _, shard in groupby(shard_batches, lambda batch: batch["turn"][0]):
            with Workspace(spill_uri, sharding.memory_bytes) as workspace:
                yield from shard_repeats(shard, min_bytes, workspace)

    sharded = passages.withColumn(
        "turn", pmod(xxhash64("home"), lit(-(-num_shards // num_tasks)))
    )
    sorted_passages = sharded.repartition(num_tasks, "home").sortWithinPartitions(
        "turn", *_POSITION_COLUMNS
    )
    return stage(
        sorted_passages.mapInArrow(search_partition, f"{_POSITION_SCHEMA}, stop int")
    )


def shard_repeats(
    batches: Iterable[pa.RecordBatch], min_bytes: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows in one shard. Passages must be in corpus order."""
    text = SpillableArray(workspace, np.uint8)
    passages = SpillableArray(workspace, _PASSAGE)
    previous = np.empty(0, _PASSAGE)
    for batch in batches:
        for rows in bounded_slices(batch["text"], _ROUTING_SLICE_BYTES):
            texts = batch["text"][rows]
            position_columns = {
                name: batch[name][rows].to_numpy() for name in _POSITION_COLUMNS
            }
            block = make_records(
                _PASSAGE, **position_columns, length=np.diff(flatten_bytes(texts)[1])
            )
            is_first = is_run_start(np.concatenate([previous, block]))[len(previous) :]
            previous = block[-1:]
            data, offsets = flatten_bytes(texts.filter(is_first))
            text.append(np.insert(data, offsets[1:], _SEPARATOR))
            passages.append(block[is_first])

    duplicates = PriorityQueue(workspace, [("key", np.uint32)])
    for positions in _later_occurrences(text, min_bytes):
        duplicates.push(make_records(duplicates.dtype, key=np.sort(positions)))

    sorted_chunks = duplicates.drain()
    positions = np.empty(0, np.int64)
    end_offset = 0
    for _, block in passages.blocks():
        offsets = end_offset + lengths_to_offsets(block["length"] + 1)
        end_offset = offsets[-1]
        while True:
            block_positions, positions = np.split(
                positions, [np.searchsorted(positions, end_offset)]
            )
            yield _positions_to_spans(block_positions, block, offsets, min_bytes)
            if len(positions) or (chunk := next(sorted_chunks, None)) is None:
                break
            positions = chunk["key"].astype(np.int64)


def _later_occurrences(text: SpillableArray, min_bytes: int) -> Iterator[np.ndarray]:
    """Group suffixes by ``min_bytes``-byte prefix and yield all but each group's first position."""
    carry = np.empty(0, np.int64)
    for positions, lcp in sorted_suffixes(text, min_bytes):
        is_group_start = np.concatenate([np.ones(len(carry), bool), lcp < min_bytes])
        positions = np.concatenate([carry, positions])
        min_positions = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))
        yield positions[positions != min_positions[np.cumsum(is_group_start) - 1]]
        carry = min_positions[-1:]


def _positions_to_spans(
    positions: np.ndarray, passages: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> pa.RecordBatch:
    """Convert sorted window offsets within a shard to spans in their source documents."""
    row = np.searchsorted(offsets, positions, "right") - 1
    in_bounds = positions + min_bytes < offsets[row + 1]
    positions = positions[in_bounds]
    row = row[in_bounds]
    run_starts = np.flatnonzero(is_run_start(positions - np.arange(len(positions))))
    source = passages[row[run_starts]]
    start = source["start"] + positions[run_starts] - offsets[row[run_starts]]
    stop = start + np.diff(run_starts, append=len(positions)) - 1 + min_bytes
    spans = {"start": start.astype(np.int32), "stop": stop.astype(np.int32)}
    return pa.record_batch(
        {name: source[name].copy() for name in _DOCUMENT_KEY_COLUMNS} | spans
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], gram: int, min_bytes: int, max_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield anchors with ``windows``: the first offset (high 32 bits) and count (low 32 bits).

    An anchor that is already hot within one slice needs no global count. Its rows get a ``weight``
    above ``max_count`` and a ``salt`` to avoid skew. One row stays unsalted so that occurrences
    from other slices are also flagged as hot.
    """
    hasher = RollingHash()
    window_size = min_bytes - gram + 1
    for passages in (
        b[rows] for b in batches for rows in bounded_slices(b["text"], _SCAN_BYTES)
    ):
        data, offsets = flatten_bytes(passages["text"])
        chunks = []
        for start, hashes in iter_hash_chunks(data, gram, window_size, hasher):
            anchor, first, last = find_minimizers(hashes, window_size)
            row = np.searchsorted(offsets, start + first + min_bytes) - 1
            first = np.maximum(start + first - offsets[row], 0)
            last = np.minimum(start + last, offsets[row + 1] - min_bytes) - offsets[row]
            windows = first << 32 | (last - first + 1)
            chunks.append(
                np.stack([row, anchor.view(np.int64), windows])[:, first <= last]
            )
        if chunks:
            row, anchor, windows = np.hstack(chunks)
            _, first_indices, inverse, counts = np.unique_all(anchor)
            is_hot = (counts > max_count).astype(np.int32)[inverse]
            salt = is_hot * np.arange(len(row), dtype=np.int32)
            salt[first_indices] = 0
            columns = {name: passages[name].take(row) for name in _POSITION_COLUMNS}
            columns |= {"anchor": anchor, "windows": windows, "salt": salt}
            yield pa.record_batch(columns | {"weight": 1 + is_hot * max_count})


def _extract_routed_parts(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Extract each routed window once, merging consecutive windows that share a partition key."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        windows, route_offsets = flatten_values(batch["windows"])
        row = np.repeat(np.arange(len(batch)), np.diff(route_offsets))
        first = offsets[row] + (windows >> 32)
        last = first + (windows & 0xFFFFFFFF) - 1
        first[1:] = np.maximum(first[1:], np.maximum.accumulate(last)[:-1] + 1)
        nonempty = np.flatnonzero(first <= last)
        row, first, last, partition_keys = (
            row[nonempty],
            first[nonempty],
            last[nonempty],
            batch["home"].flatten().take(nonempty),
        )

        # Null keys become NaN, and NaN != NaN, so their segments are never merged.
        is_segment_start = is_run_start(
            partition_keys.to_numpy(zero_copy_only=False)
        ) | is_run_start(row)
        is_segment_start[1:] |= first[1:] != last[:-1] + 1
        segment_starts = np.flatnonzero(is_segment_start)
        lengths = (
            np.maximum.reduceat(last, segment_starts)
            + min_bytes
            - first[segment_starts]
        )

        splits = np.flatnonzero(
            is_run_start(np.cumsum(lengths) // _ROUTING_SLICE_BYTES)
        )[1:]
        for indices, length in zip(
            np.split(segment_starts, splits), np.split(lengths, splits)
        ):
            text = binary_array(
                data[concat_ranges(first[indices], length)], lengths_to_offsets(length)
            )
            columns = {
                name: batch[name].take(row[indices]) for name in _POSITION_COLUMNS
            }
            start = columns["start"].to_numpy() + first[indices] - offsets[row[indices]]
            columns |= {
                "start": start.astype(np.int32),
                "text": text,
                "home": partition_keys.take(indices),
            }
            yield pa.record_batch(columns)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Assumes they are sorted and none is strictly nested."""
    opening = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > spans[i - 1]["stop"])
    )
    closing = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1) | (span["stop"] < spans[i + 1]["start"]),
    )
    return arrays_zip(opening["start"].alias("start"), closing["stop"].alias("stop"))


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], octet_length(text))

    def extract_segments(data: Column) -> Column:
        return zip_with(
            starts, stops, lambda a, b: substring(data, a + 1, b - a).cast("string")
        )

    def trim_partial_characters(segment: Column) -> Column:
        trimmed = btrim(make_valid_utf8(segment), lit("\N{REPLACEMENT CHARACTER}"))
        return when(is_valid_utf8(segment), segment).otherwise(trimmed)

    # Bind the bytes to a lambda argument so they are copied once rather than once per segment.
    segments = transform(array(text.cast("binary")), extract_segments)[0]
    return struct(
        spans.alias("removed"),
        array_join(segments, "").cast("binary").alias("kept_bytes"),
        array_join(transform(segments, trim_partial_characters), "").alias("kept_text"),
    )
