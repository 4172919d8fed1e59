"""Byte-level BPE tokenization with a per-worker cache of encoded words."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from trayline.llm.arrays import (
    binary_array,
    dictionary_encode_segments,
    flatten_bytes,
    lengths_to_offsets,
    is_run_start,
)
from trayline.llm.frames import batch_udf, sanitize_text

_SLICE_BYTES = 8 << 20
_CACHE_BYTES = 24 << 20
_CALL_BYTES = 1 << 12


class ByteBpe:
    """Wrapper for a ``tokenizers`` file whose only pre-tokenization rule is the byte-level regex.

    That regex always splits before a single space between two words, so encoding a text word by
    word produces exactly the same token ids as encoding it whole.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        config = json.loads(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        whitespace_tokens = [
            t
            for t in config["added_tokens"]
            if t["lstrip"] or t["rstrip"] or " " in t["content"]
        ]
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or whitespace_tokens
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer.")
        ids = [
            *config["model"]["vocab"].values(),
            *(token["id"] for token in config["added_tokens"]),
        ]
        self.id_type = np.dtype("<u2" if max(ids) < 1 << 16 else "<u4")

    def encode(self, text: Column | str, eos_id: int) -> Column:
        """Encode text as token ids followed by ``eos_id``, packed as binary ``id_type`` values.

        Null text is treated as an empty string.
        """
        # Broadcast the encoder so it is loaded once per worker, because each load leaks memory.
        # This also lets later tasks on the same worker reuse its word cache.
        encoder = _Encoder(self._tokenizer, np.array([eos_id], self.id_type))
        broadcast_encoder = SparkSession.active().sparkContext.broadcast(encoder)
        encode_udf = batch_udf(lambda: broadcast_encoder.value, "binary", _SLICE_BYTES)
        return encode_udf(sanitize_text(text))


class _Encoder:
    def __init__(self, tokenizer: Tokenizer, eos_ids: np.ndarray):
        self._tokenizer, self._ending = tokenizer, eos_ids
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._sizes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )
        self._words = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        data, offsets = flatten_bytes(texts)
        split_before = data == ord(" ")
        split_before[1:] &= _is_word_end_byte(data)[:-1]
        words, word_indices, word_offsets = dictionary_encode_segments(
            data, offsets, split_before
        )
        id_bytes, id_offsets = flatten_bytes(self._lookup(words).take(word_indices))

        width = self._ending.itemsize
        doc_offsets = id_offsets[np.searchsorted(word_offsets, offsets)] // width
        ids_with_eos = np.insert(
            id_bytes.view(self._ending.dtype), doc_offsets[1:], self._ending
        )
        return binary_array(
            ids_with_eos, width * (doc_offsets + np.arange(len(doc_offsets)))
        )

    def _lookup(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding any cache misses.

        The cache never evicts, since the first words a worker sees tend to be the most frequent.
        """
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(uncached_words))
        ids = pa.concat_arrays([self._ids, self._encode(uncached_words)])
        if self._words.nbytes + uncached_words.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(indices)

    def _encode(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the token ids by word.

        Words share a chunk only where the tokenizer is guaranteed to split between them.
        """
        data, offsets = flatten_bytes(words)
        starts = offsets[:-1]
        needs_split = (data[starts] != ord(" ")) | ~_is_word_end_byte(data)[starts - 1]
        chunk_offsets = np.append(
            starts[needs_split | is_run_start(starts // _CALL_BYTES)], len(data)
        )
        id_chunks = [np.empty(0, self._ending.dtype)]
        for chunk in binary_array(data, chunk_offsets).cast(pa.string()).to_pylist():
            (encoding,) = self._tokenizer.encode_batch_fast(
                [chunk], add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, self._ending.dtype))
        ids = np.concatenate(id_chunks)
        return binary_array(
            ids,
            ids.itemsize
            * np.searchsorted(lengths_to_offsets(self._sizes[ids]), offsets),
        )


def _is_word_end_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes guaranteed to end a non-whitespace character.

    The check is conservative: it covers only visible ASCII and U+00C0 to U+07FF.
    """
    mask = (data > ord(" ")) & (data < 0x7F)
    mask[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return mask
