"""Encode a corpus as exact word IDs and partition its bigrams across a grid of tiles.

One row per token would add too much Spark overhead, so documents are batched into *chunks* of
packed IDs, and only each chunk's distinct words are joined with the vocabulary. The bigram
``v``, ``w`` is assigned to the tile at row ``v`` and column ``w``, both modulo the grid's side
length. This spreads a frequent word over a whole row and column, and each tile needs only two
blocks of the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from trayline.llm.arrays import (
    bounded_slices,
    from_varints,
    list_array,
    lengths_to_offsets,
    pack_ints,
    is_run_start,
    to_varints,
    unpack_ints,
)
from trayline.llm.frames import freeing_shuffles, stage, sanitize_text
from trayline.operators.numbering import assign_surrogate_key
from trayline.sources.scratch import release

_CHUNK_BYTES = 16 << 20


@dataclass(frozen=True)
class Corpus:
    """Encoded document chunks, with token and vocabulary counts for the training set.

    Each chunk has packed ``ids``, where 0 marks an out-of-vocabulary word, and the arrays
    ``doc_id``, ``training``, ``n_tokens``, ``n_known`` and ``base_score``, indexed by document.
    """

    chunks: DataFrame
    tokens: int
    words: int
    words_seen_once: int
    words_seen_twice: int


def encode_corpus(docs: DataFrame, is_training: Column) -> Corpus:
    """Encode documents as word IDs. Each end token also serves as the next document's start."""
    training = coalesce(is_training, lit(False)).alias("training")
    texts = docs.select("doc_id", training, sanitize_text().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    doc_schema = (
        f"doc_id array<{id_type}>, training array<boolean>, n_tokens array<long>"
    )
    tokenized = texts.mapInArrow(
        _tokenize_chunks,
        f"{doc_schema}, words array<string>, counts array<long>, ids binary",
    )
    tokenized = stage(tokenized.withColumn("chunk", monotonically_increasing_id()))

    train_words = tokenized.select(inline(arrays_zip("words", "counts"))).filter(
        "counts > 0"
    )
    word_counts = train_words.groupBy(col("words").alias("word")).agg(
        F.sum("counts").alias("n")
    )
    with freeing_shuffles(docs.sparkSession):
        vocabulary = assign_surrogate_key(word_counts, [desc("n"), "word"], "id")
    n = col("n")
    stats = vocabulary.agg(
        F.sum(n), count(n), count_if(n == 1), count_if(n == 2)
    ).first()
    token_count, vocab_size, seen_once, seen_twice = (stat or 0 for stat in stats)

    local_vocab = tokenized.select("chunk", posexplode("words").alias("slot", "word"))
    id_mapping = stage(local_vocab.join(vocabulary, "word").drop("word"))
    chunks = tokenized.drop("words", "counts").groupBy("chunk")
    chunks = chunks.cogroup(id_mapping.groupBy("chunk")).applyInArrow(
        partial(_remap_to_global_ids, total=token_count + 0.5 * (vocab_size + 1)),
        f"chunk long, {doc_schema}, n_known array<long>, base_score array<double>, ids binary",
    )
    chunks = stage(chunks)
    release(tokenized, id_mapping)
    return Corpus(chunks, token_count, vocab_size, seen_once, seen_twice)


@dataclass(frozen=True)
class TileGrid:
    """A ``side`` by ``side`` grid of tiles over vocabulary blocks of ``block_size`` words.

    Within a tile, a bigram is encoded as one integer: the context's index in the row block times
    ``block_size``, plus the word's index in the column block.
    """

    side: int
    block_size: int

    @classmethod
    def covering(cls, corpus: Corpus, tile_tokens: int) -> TileGrid:
        """Return the smallest grid with mean tile size and block size at most ``tile_tokens``."""
        id_count = corpus.words + 1
        side = math.ceil(
            max(math.sqrt(corpus.tokens / tile_tokens), id_count / tile_tokens)
        )
        return cls(side, -(-id_count // side))

    def counts(self, chunks: DataFrame) -> DataFrame:
        """Return total ``tokens``, training ``pairs`` and their ``counts`` per chunk and tile."""
        projected = chunks.select("training", "n_tokens", "ids")
        return projected.mapInArrow(
            self._counts, "tile long, tokens long, pairs binary, counts binary"
        )

    def uses(self, chunks: DataFrame) -> DataFrame:
        """Return all bigram occurrences (``pairs``, ``documents``) per ``chunk`` and ``tile``."""
        projected = chunks.select("chunk", "n_tokens", "ids")
        return projected.mapInArrow(
            self._uses, "chunk long, tile long, pairs binary, documents binary"
        )

    def _counts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_rows(batches):
            tile, pair = self._locate(chunk)
            tile_sizes = np.bincount(tile)
            is_training = np.repeat(chunk["training"], chunk["n_tokens"])
            tile, pair = tile[is_training], pair[is_training]
            order = _argsort_by_tile_and_pair(tile, pair)
            tile, pair = tile[order], pair[order]
            run_starts = np.flatnonzero(is_run_start(tile) | is_run_start(pair))
            tiles = np.flatnonzero(tile_sizes)
            offsets = np.append(
                np.searchsorted(tile[run_starts], tiles), len(run_starts)
            )
            columns = {"tile": tiles, "tokens": tile_sizes[tiles]}
            columns["pairs"] = _encode_pairs(pair[run_starts], offsets)
            columns["counts"] = to_varints(
                np.diff(run_starts, append=len(pair)), offsets
            )
            yield pa.record_batch(columns)

    def _uses(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_rows(batches):
            tile, pair = self._locate(chunk)
            sizes = np.bincount(tile)
            tiles = np.flatnonzero(sizes)
            offsets = lengths_to_offsets(sizes[sizes > 0])
            order = _argsort_by_tile_and_pair(tile, pair)
            doc_indices = np.repeat(
                np.arange(len(chunk["n_tokens"]), dtype=np.int32), chunk["n_tokens"]
            )
            columns = {"chunk": np.full(len(tiles), chunk["chunk"]), "tile": tiles}
            columns["pairs"] = _encode_pairs(pair[order], offsets)
            yield pa.record_batch(
                columns | {"documents": to_varints(doc_indices[order], offsets)}
            )

    def _locate(self, chunk: dict) -> tuple[np.ndarray, np.ndarray]:
        index, block = np.divmod(unpack_ints(chunk["ids"]), self.side)
        block = block.astype(np.min_scalar_type(self.side**2))
        return (
            np.roll(block, 1) * self.side + block,
            np.roll(index, 1) * self.block_size + index,
        )


def decode_pairs(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a delta-encoded ``pairs`` column into flattened values and row offsets."""
    deltas, offsets = from_varints(encoded.combine_chunks())
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one at a time because they are large."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def _encode_pairs(pairs: np.ndarray, offsets: np.ndarray) -> pa.Array:
    deltas = np.diff(pairs, prepend=0)
    starts = offsets[offsets < len(pairs)]
    deltas[starts] = pairs[starts]
    return to_varints(deltas, offsets)


def _argsort_by_tile_and_pair(tile: np.ndarray, pair: np.ndarray) -> np.ndarray:
    order = np.argsort(pair)
    return order[np.argsort(tile[order], kind="stable")]


def _tokenize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize into chunks with local vocabularies. A trailing space yields the empty end token."""
    for batch in batches:
        for row_slice in bounded_slices(batch["text"], _CHUNK_BYTES):
            docs = batch[row_slice]
            terminated = pc.binary_join_element_wise(
                pc.ascii_lower(docs["text"]), "", " "
            )
            tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
            lengths = tokens.value_lengths().to_numpy().astype(np.int64)
            tokens = tokens.flatten().dictionary_encode()
            local_ids = tokens.indices.to_numpy()
            is_training = np.repeat(
                docs["training"].to_numpy(zero_copy_only=False), lengths
            )
            arrays = {
                "doc_id": docs["doc_id"],
                "training": docs["training"],
                "n_tokens": lengths,
                "words": tokens.dictionary,
                "counts": np.bincount(
                    local_ids[is_training], minlength=len(tokens.dictionary)
                ),
            }
            yield pa.record_batch(
                _to_single_row(arrays) | {"ids": [pack_ints(local_ids)]}
            )


def _remap_to_global_ids(chunk: pa.Table, known: pa.Table, total: float) -> pa.Table:
    """Replace chunk-local word IDs with global IDs and add per-document unigram scores."""
    local_ids = unpack_ints(chunk["ids"][0].as_py())
    lengths = chunk["n_tokens"][0].as_py()
    global_ids, counts = np.zeros((2, local_ids.max() + 1), np.int64)
    matched_ids = known["slot"].to_numpy()
    global_ids[matched_ids], counts[matched_ids] = (
        known["id"].to_numpy(),
        known["n"].to_numpy(),
    )
    word_stats = {
        "n_known": np.sign(counts),
        "base_score": np.log10((counts + 0.5) / total),
    }
    doc_stats = {
        name: np.add.reduceat(v[local_ids], lengths_to_offsets(lengths)[:-1])
        for name, v in word_stats.items()
    }
    columns = {name: chunk[name] for name in chunk.column_names}
    return pa.table(
        columns
        | _to_single_row(doc_stats)
        | {"ids": [pack_ints(global_ids[local_ids])]}
    )


def _to_single_row(arrays: dict) -> dict[str, pa.Array]:
    return {
        name: list_array(values, [0, len(values)]) for name, values in arrays.items()
    }
