"""Score texts with a hierarchical Pitman-Yor language model of the corpus (Teh, 2006).

The bigram model uses the Chinese restaurant franchise representation. Each context word has a
restaurant whose dishes are the words that follow it. Each of its tables contributes one customer
to a shared parent restaurant, whose base distribution is uniform over the vocabulary plus one
unknown word.

Each Gibbs sweep runs two Spark jobs: the word grid tiles resample their bigram table counts, then
the vocabulary blocks aggregate those counts and resample the parent. Token probabilities are
averaged over the samples after burn-in. Counts are never pruned, and only totals are collected to
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

from trayline.llm.arrays import (
    flatten_values,
    from_varints,
    list_array,
    pack_ints,
    is_run_start,
    to_varints,
    unpack_ints,
)
from trayline.llm.frames import stage
from trayline.llm.seating import Restaurant, estimate_discount
from trayline.llm.word_grid import TileGrid, iter_rows, encode_corpus, decode_pairs
from trayline.operators.skew import MAX_BROADCAST_KEYS
from trayline.sources.scratch import release

# Per-tile marginal sums that are aggregated by vocabulary block, and the axis that indexes each.
_MARGINAL_AXES = {
    "context_customers": "row",
    "context_tables": "row",
    "parent_customers": "column",
}
_OPPOSITE_AXIS = {"row": "column", "column": "row"}
# Grid rows and columns grow with the corpus, so group and join their tiles in strips of this size.
_STRIP_TILES = 16
_DOCUMENT_COLUMNS = ["doc_id", "training", "n_tokens", "n_known", "base_score"]
_CONTEXT_RATES, _PAIR_TABLES, _PARENT_RATE, _PARENT_TABLES, _PARENT_MASSES = range(5)


@dataclass(frozen=True)
class SamplingConfig:
    """Gibbs sampler settings. ``tile_tokens`` sets task size, so it affects the random streams."""

    burn_in: int = 3
    samples: int = 3
    strength: float = 10.0
    seed: int = 0
    tile_tokens: int = 1_500_000


class _ParentTotals(NamedTuple):
    """Parent restaurant totals after a sweep; ``mass`` is the sum of its sampled word weights."""

    sweep: int
    customers: int
    tables: int
    mass: float


def score_texts(
    docs: DataFrame, is_training: Column, sampling: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    Text is split on ASCII whitespace, A to Z are lower-cased, and an end token is appended, so null
    or blank text has one token. Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (the
    in-vocabulary token count), ``train_tokens``, ``base_score`` (from a unigram model with add-0.5
    smoothing), and the model's ``score`` and ``perplexity``. Both scores are log10 probabilities.

    Rows with null or duplicate ids are all counted and scored. With no training rows, every word is
    unknown and both scores are 0. Sampling is independent of partitioning.
    """
    corpus = encode_corpus(docs, is_training)
    grid = TileGrid.covering(corpus, sampling.tile_tokens)
    marginal_schema = ", ".join(f"{name} binary" for name in _MARGINAL_AXES)
    tiles = grid.counts(corpus.chunks).groupBy("tile")
    tiles = stage(
        tiles.applyInArrow(
            lambda chunk_counts: _count_tile(chunk_counts, grid),
            "tile long, row long, column long, tokens long, once long, twice long, lone binary, "
            f"pairs binary, customers binary, tables binary, table_sums binary, {marginal_schema}",
        )
    )
    seen_once, seen_twice = (
        n or 0 for n in tiles.agg(F.sum("once"), F.sum("twice")).first()
    )
    parent_discount = estimate_discount(corpus.words_seen_once, corpus.words_seen_twice)
    franchise = _Franchise(
        grid,
        Restaurant(estimate_discount(seen_once, seen_twice), sampling.strength),
        Restaurant(parent_discount, sampling.strength),
        corpus.words + 1,
        sampling,
    )
    state, blocks, totals = _run_chain(
        tiles.drop("tokens", "once", "twice", "lone"), franchise
    )
    model = tiles.select("tile", "tokens", "lone").join(
        state.drop("tables", *_MARGINAL_AXES), "tile"
    )
    scored = _score_chunks(corpus.chunks, model, blocks, totals, franchise)
    perplexity = F.pow(10, -col("score") / col("n_tokens"))
    train_tokens = lit(corpus.tokens).cast("long")
    return scored.withColumns({"train_tokens": train_tokens, "perplexity": perplexity})


def _run_chain(
    state: DataFrame, franchise: _Franchise
) -> tuple[DataFrame, DataFrame, list[_ParentTotals]]:
    """Run the sampler; return tiles with summed table counts, and per-sample blocks and totals."""
    sampling = franchise.sampling
    blocks, totals = _sweep_blocks(state, franchise, 0, franchise.dishes)
    sampled_blocks, sampled_totals = [], []
    for sweep in range(1, sampling.burn_in + sampling.samples + 1):
        is_sample = sweep > sampling.burn_in
        resample = partial(franchise.reseat_pairs, state.columns, totals, is_sample)
        joined = _with_blocks(state, blocks, franchise.grid)
        previous_state = state
        state = stage(joined.mapInArrow(resample, state.schema))
        release(previous_state, *([] if sampled_blocks else [blocks]))
        blocks, totals = _sweep_blocks(state, franchise, sweep, totals.tables)
        if is_sample:
            sampled_blocks.append(blocks)
            sampled_totals.append(totals)
    return state, reduce(DataFrame.union, sampled_blocks), sampled_totals


def _sweep_blocks(
    state: DataFrame, franchise: _Franchise, sweep: int, num_tables: int
) -> tuple[DataFrame, _ParentTotals]:
    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield franchise.reseat_parent(iter_rows(batches), sweep, num_tables)

    packed_fields = ", ".join(
        f"{name} binary" for name in [*_MARGINAL_AXES, "parent_tables"]
    )
    schema = f"block long, sweep long, customers long, tables long, {packed_fields}, mass double"
    marginals_by_block = _aggregate_marginals(state, franchise.grid).groupBy("block")
    blocks = stage(marginals_by_block.applyInArrow(resample, schema))
    totals = (
        blocks.select("block", "customers", "tables", "mass").toArrow().sort_by("block")
    )
    return blocks, _ParentTotals(
        sweep, *(totals[name].to_numpy().sum() for name in _ParentTotals._fields[1:])
    )


def _aggregate_marginals(state: DataFrame, grid: TileGrid) -> DataFrame:
    """Tree-aggregate ``sums`` per ``block`` and ``name`` until they fit in a single strip."""
    structs = [
        struct(axis, lit(name), _OPPOSITE_AXIS[axis], name)
        for name, axis in _MARGINAL_AXES.items()
    ]
    schema = "block long, name string, place long, sums binary"
    marginals = state.select(
        inline(array([s.cast(f"struct<{schema}>") for s in structs]))
    )
    num_partials = grid.side
    while num_partials > _STRIP_TILES:
        strips = marginals.withColumn("place", _strip_index("place")).groupBy(
            "block", "name", "place"
        )
        marginals = strips.applyInArrow(_sum_marginals, schema)
        num_partials = -(-num_partials // _STRIP_TILES)
    return marginals


def _strip_index(index_col: str) -> Column:
    return floor(col(index_col) / _STRIP_TILES)


def _with_blocks(tiles: DataFrame, blocks: DataFrame, grid: TileGrid) -> DataFrame:
    """Join each tile to the per-sweep counts for its row (``contexts``) and column (``words``)."""
    strips = sequence(lit(0), lit((grid.side - 1) // _STRIP_TILES)).cast("array<long>")
    for axis, name, count_cols in (
        ("row", "contexts", ["context_customers", "context_tables"]),
        ("column", "words", ["parent_customers", "parent_tables"]),
    ):
        sweep_counts = array_sort(collect_list(struct("sweep", *count_cols))).alias(
            name
        )
        replicas = blocks.groupBy(col("block").alias(axis)).agg(sweep_counts)
        replicas = replicas.withColumn("strip", explode(strips))
        tiles = tiles.withColumn("strip", _strip_index(_OPPOSITE_AXIS[axis])).join(
            replicas, [axis, "strip"]
        )
    return tiles.drop("strip")


def _score_chunks(
    chunks: DataFrame,
    model: DataFrame,
    blocks: DataFrame,
    totals: Sequence[_ParentTotals],
    franchise: _Franchise,
) -> DataFrame:
    """Shuffle tokens to their tiles for scoring, then sum the partial scores per document.

    Very frequent bigrams cause skew, so hot tiles are replicated and their tokens are salted.
    """
    replication = (
        (col("tokens") / franchise.sampling.tile_tokens).cast("int").alias("copies")
    )
    hot_tiles = (
        model.select("tile", replication)
        .filter("copies > 1")
        .orderBy(desc("copies"), "tile")
    )
    hot_tiles = broadcast(hot_tiles.limit(MAX_BROADCAST_KEYS))
    num_salts = coalesce("copies", lit(1))
    model = _with_blocks(model, blocks, franchise.grid).join(hot_tiles, "tile", "left")
    model = model.withColumn("copy", explode(sequence(lit(0), num_salts - 1))).drop(
        "copies"
    )
    occurrences = franchise.grid.uses(chunks).join(hot_tiles, "tile", "left")
    occurrences = occurrences.withColumn("copy", pmod(F.hash("chunk"), num_salts)).drop(
        "copies"
    )

    tiles = occurrences.groupBy("tile", "copy").cogroup(
        model.toDF(*model.columns).groupBy("tile", "copy")
    )
    partial_scores = tiles.applyInArrow(
        lambda group, tile: franchise.score_tile(group, tile.to_pylist()[0], totals),
        "chunk long, documents binary, scores array<double>",
    )
    documents = chunks.select(
        *(col(name).alias(name) for name in ["chunk", *_DOCUMENT_COLUMNS])
    )
    template = documents.select(
        inline(arrays_zip(*_DOCUMENT_COLUMNS)), lit(0.0).alias("score")
    )
    grouped = documents.groupBy("chunk").cogroup(partial_scores.groupBy("chunk"))
    return grouped.applyInArrow(_sum_by_document, template.schema)


@dataclass(frozen=True)
class _Franchise:
    """Per-tile and per-block operations. Keyed random streams make task retries deterministic."""

    grid: TileGrid
    context: Restaurant
    parent: Restaurant
    dishes: int
    sampling: SamplingConfig

    def reseat_parent(
        self, marginals: Iterator[dict], sweep: int, num_tables: int
    ) -> pa.RecordBatch:
        """Sum a block's tile marginals and resample the parent table counts for its words."""
        sums = {
            name: np.zeros(self.grid.block_size, np.int64) for name in _MARGINAL_AXES
        }
        for marginal in marginals:
            sums[marginal["name"]] += unpack_ints(marginal["sums"])
        block = marginal["block"]
        customers = sums["parent_customers"]
        rate = (
            self.parent.draw_rates(num_tables, self._random(_PARENT_RATE, sweep, 0))
            / self.dishes
        )
        sums["parent_tables"] = self.parent.draw_tables(
            customers,
            np.full(len(customers), rate),
            self._random(_PARENT_TABLES, sweep, block),
        )
        row = {"block": block, "sweep": sweep, "customers": customers.sum()}
        row["tables"] = sums["parent_tables"].sum()
        row |= {name: pack_ints(values) for name, values in sums.items()}
        return pa.RecordBatch.from_pylist(
            [row | {"mass": self._masses(row, block).sum()}]
        )

    def reseat_pairs(
        self,
        columns: list[str],
        totals: _ParentTotals,
        is_sample: bool,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Resample the table counts of each tile's repeated bigrams.

        The parent's new-table weight is spread uniformly over the words rather than sampled.
        """
        new_table_weight = self.parent.new_table_weight(totals.tables)
        for tile in iter_rows(batches):
            context, word = np.divmod(
                unpack_ints(tile["pairs"]).cumsum(), self.grid.block_size
            )
            rng = self._random(_CONTEXT_RATES, totals.sweep, tile["row"])
            rates = self.context.draw_rates(
                unpack_ints(tile["contexts"][0]["context_tables"]), rng
            )
            masses = (
                self._masses(tile["words"][0], tile["column"])[word]
                + new_table_weight / self.dishes
            )
            tables = self.context.draw_tables(
                unpack_ints(tile["customers"]),
                rates[context] * masses / (totals.mass + new_table_weight),
                self._random(_PAIR_TABLES, totals.sweep, tile["tile"]),
            )
            delta = tables - unpack_ints(tile["tables"])
            for name, indices in (
                ("context_tables", context),
                ("parent_customers", word),
            ):
                tile[name] = pack_ints(
                    unpack_ints(tile[name]) + _sum_by_index(indices, delta, self.grid)
                )
            tile["tables"] = pack_ints(tables)
            tile["table_sums"] = pack_ints(
                unpack_ints(tile["table_sums"]) + tables * is_sample
            )
            yield pa.record_batch({name: [tile[name]] for name in columns})

    def score_tile(
        self, occurrences: pa.Table, tile: dict, totals: Sequence[_ParentTotals]
    ) -> pa.Table:
        """Sum this tile's token log probabilities by document, returning one row per chunk."""
        pairs, offsets = decode_pairs(occurrences["pairs"])
        unique_pairs, inverse = np.unique(pairs, return_inverse=True)
        scores = np.log10(self._predict(unique_pairs, tile, totals))[inverse]

        keys = np.repeat(np.arange(len(occurrences)) << 32, np.diff(offsets))
        keys |= from_varints(occurrences["documents"].combine_chunks())[0]
        keys, inverse = np.unique(keys, return_inverse=True)
        offsets = np.searchsorted(keys, np.arange(len(occurrences) + 1) << 32)
        columns = {
            "chunk": occurrences["chunk"],
            "documents": to_varints(keys & 0xFFFFFFFF, offsets),
        }
        columns["scores"] = list_array(
            np.bincount(inverse, scores).astype(float), offsets
        )
        return pa.table(columns)

    def _predict(
        self, pairs: np.ndarray, tile: dict, totals: Sequence[_ParentTotals]
    ) -> np.ndarray:
        """Return P(word | context) for each bigram, averaged over the samples."""
        context, word = np.divmod(pairs, self.grid.block_size)
        discount = self.context.discount
        weight = np.zeros(len(pairs))
        mean_tables = unpack_ints(tile["table_sums"]) / len(totals)
        for train_pairs, discounted_counts in (
            (unpack_ints(tile["lone"]).cumsum(), 1 - discount),
            (
                unpack_ints(tile["pairs"]).cumsum(),
                unpack_ints(tile["customers"]) - discount * mean_tables,
            ),
        ):
            indices = np.searchsorted(pairs, train_pairs)
            is_match = np.append(pairs, -1)[indices] == train_pairs
            weight += np.bincount(
                indices, discounted_counts * is_match, len(pairs) + 1
            )[:-1]

        for total, contexts, words in zip(totals, tile["contexts"], tile["words"]):
            parent_discounts = self.parent.discount * unpack_ints(
                words["parent_tables"]
            )
            base_weight = self.parent.new_table_weight(total.tables) / self.dishes
            parent_probs = (
                unpack_ints(words["parent_customers"]) - parent_discounts + base_weight
            )
            parent_probs /= self.parent.strength + total.customers
            backoff_weights = self.context.new_table_weight(
                unpack_ints(contexts["context_tables"])
            )
            weight += backoff_weights[context] * parent_probs[word] / len(totals)
        return weight / (
            self.context.strength + unpack_ints(contexts["context_customers"])[context]
        )

    def _masses(self, block_state: dict, block: int) -> np.ndarray:
        """Sample the parent's table weight for each word. Every task gets the same values."""
        customers = unpack_ints(block_state["parent_customers"])
        tables = unpack_ints(block_state["parent_tables"])
        rng = self._random(_PARENT_MASSES, block_state["sweep"], block)
        return rng.standard_gamma(customers - self.parent.discount * tables)

    def _random(self, stream: int, sweep: int, index: int) -> np.random.Generator:
        return np.random.default_rng([self.sampling.seed, stream, sweep, index])


def _count_tile(chunk_counts: pa.Table, grid: TileGrid) -> pa.Table:
    """Merge a tile's per-chunk counts. Singleton bigrams (``lone``) never need resampling."""
    pairs, _ = decode_pairs(chunk_counts["pairs"])
    order = np.argsort(pairs)
    run_starts = np.flatnonzero(is_run_start(pairs[order]))
    counts = np.add.reduceat(
        from_varints(chunk_counts["counts"].combine_chunks())[0][order], run_starts
    )
    pairs = pairs[order[run_starts]]
    context, word = np.divmod(pairs, grid.block_size)

    tile = chunk_counts["tile"][0].as_py()
    is_repeated = counts > 1
    row, column = divmod(tile, grid.side)
    scalars = {"tile": tile, "row": row, "column": column}
    scalars["tokens"] = chunk_counts["tokens"].to_numpy().sum()
    scalars |= {"once": np.sum(counts == 1), "twice": np.sum(counts == 2)}
    arrays = {
        "lone": np.diff(pairs[~is_repeated], prepend=0),
        "pairs": np.diff(pairs[is_repeated], prepend=0),
        "customers": counts[is_repeated],
        "tables": np.ones_like(counts[is_repeated]),
        "table_sums": np.zeros_like(counts[is_repeated]),
        "context_customers": _sum_by_index(context, counts, grid),
        "context_tables": _sum_by_index(context, None, grid),
        "parent_customers": _sum_by_index(word, None, grid),
    }
    return pa.Table.from_pylist(
        [scalars | {name: pack_ints(a) for name, a in arrays.items()}]
    )


def _sum_marginals(strip: pa.Table) -> pa.Table:
    total = sum(unpack_ints(sums.as_py()) for sums in strip["sums"])
    return (
        strip.drop_columns("sums")
        .slice(0, 1)
        .append_column("sums", [[pack_ints(total)]])
    )


def _sum_by_index(
    indices: np.ndarray, values: np.ndarray | None, grid: TileGrid
) -> np.ndarray:
    return np.bincount(indices, values, grid.block_size).astype(np.int64)


def _sum_by_document(chunk: pa.Table, answers: pa.Table) -> pa.Table:
    documents = pa.table(
        {name: chunk[name].combine_chunks().flatten() for name in _DOCUMENT_COLUMNS}
    )
    doc_indices, _ = from_varints(answers["documents"].combine_chunks())
    scores, _ = flatten_values(answers["scores"].combine_chunks())
    return documents.append_column(
        "score", [np.bincount(doc_indices, scores, len(documents))]
    )
