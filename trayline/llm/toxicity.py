"""Toxicity scoring for deobfuscated text.

There is no built-in blocklist. Predictive word and stem features (*cues*) are learned from labels.
A noisy-OR model estimates the probability that each cue alone makes a text toxic, which explains
away words that merely co-occur with toxic terms, for example in duplicated texts. Logistic
regression then calibrates a text's total evidence and length into a score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    struct,
)

from trayline.llm.arrays import (
    RollingHash,
    code_points,
    flatten_values,
    list_array,
    lengths_to_offsets,
    is_run_start,
)
from trayline.llm.deobfuscation import CharacterModel, Deobfuscator, fit_character_model
from trayline.llm.frames import (
    batch_udf,
    bounded_sample,
    stage,
    sanitize_text,
    with_fields,
)
from trayline.sources.scratch import release

THRESHOLD = 0.7

# Words and stems are hashed to this many bits, which bounds the model size.
_FEATURE_BITS = 24
_STEM_LENGTH = 5
# Critical value of the G statistic at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
# Smoothing pseudocount of non-toxic documents added to each cue.
_NON_TOXIC_PRIOR = 0.5
_L2_PENALTY = 0.01
# A tighter tolerance would concentrate the weight on a few cues and miss texts with the others.
_NOISY_OR_TOLERANCE = 0.02
_CALIBRATION_TOLERANCE = 1e-6
_CHARS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes (``cues``), weights (``evidence``) and logistic coefficients (``curve``)."""

    characters: CharacterModel
    cues: np.ndarray
    evidence: np.ndarray
    curve: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 100_000
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``toxic``); the character model uses all ``docs``.

    The classifier is trained on at most ``max_labels`` labelled documents, sampled by id hash.
    Null ids and null labels are ignored, an id is toxic if any of its labels is toxic, and rows are
    deduplicated by id. Without any toxic labels, no score reaches the threshold.
    """
    char_model = fit_character_model(docs)
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    sample = broadcast(bounded_sample(doc_labels, "doc_id", max_labels))
    labelled = docs.select("doc_id", sanitize_text().alias("text")).join(
        sample, "doc_id"
    )
    extract_features = batch_udf(
        lambda: _FeatureExtractor(char_model),
        "text string, words long, features array<int>",
    )
    features_df = stage(with_fields(labelled, extract_features("text")).drop("text"))
    examples = _dedupe_examples(features_df)

    cues, doc_freqs = _select_significant_features(examples)
    hits = batch_udf(lambda: _FeatureMatcher(cues).in_lists, "array<int>")("features")
    toxic_hits = examples.filter("toxic").select("doc_id", hits.alias("hits")).toArrow()
    cue_indices, offsets = flatten_values(
        toxic_hits.sort_by("doc_id")["hits"].combine_chunks()
    )
    weights = _fit_noisy_or(cue_indices, offsets, doc_freqs)

    evidence_column = batch_udf(
        lambda: partial(_FeatureMatcher(cues).weigh, weights), "double"
    )("features")
    calibration_data = (
        examples.select("doc_id", "toxic", "words", evidence_column)
        .toArrow()
        .sort_by("doc_id")
    )
    release(features_df)
    _, is_toxic, word_counts, evidence = (
        column.to_numpy() for column in calibration_data.columns
    )
    coefs = _fit_calibration(_calibration_features(evidence, word_counts), is_toxic)
    return ToxicityModel(char_model, cues, weights, coefs)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the deobfuscated ``restored_text`` and its ``score`` from 0 to 1, without a shuffle.

    The score depends only on the text. Null or empty text is scored as a text with no cues.
    """
    return with_fields(docs, _score_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(_score_column(model)["score"] < threshold)


class _FeatureExtractor:
    """Computes each text's deobfuscated form, word count and distinct hashed features."""

    def __init__(self, char_model: CharacterModel):
        self._restore = Deobfuscator(char_model)
        self._hash = RollingHash()
        self._in_word = char_model.symbols > 0

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        restored = list(map(self._restore, texts.to_pylist()))
        word_counts, features = zip(*map(self._features, restored))
        feature_lists = list_array(
            np.concatenate(features), lengths_to_offsets(list(map(len, features)))
        )
        return pa.StructArray.from_arrays(
            [restored, word_counts, feature_lists], ["text", "words", "features"]
        )

    def _features(self, text: str) -> tuple[int, np.ndarray]:
        features, start = [np.empty(0, np.int32)], 0
        while start < len(text):
            stop = text.find(" ", start + _CHARS_PER_BATCH) + 1 or len(text)
            features.append(self._words_and_stems(code_points(f" {text[start:stop]} ")))
            start = stop
        sorted_features = np.sort(np.concatenate(features))
        return len(sorted_features) // 2, sorted_features[is_run_start(sorted_features)]

    def _words_and_stems(self, char_codes: np.ndarray) -> np.ndarray:
        starts, stops = (
            1 + np.flatnonzero(np.diff(self._in_word.take(char_codes))).reshape(-1, 2).T
        )
        stem_stops = np.minimum(stops, starts + _STEM_LENGTH)
        hashes = self._hash(char_codes, starts, np.stack([stops, stem_stops]))
        return (hashes >> (64 - _FEATURE_BITS)).astype(np.int32).ravel()


class _FeatureMatcher:
    def __init__(self, cues: np.ndarray):
        self._cues = cues
        self._is_cue = np.zeros(1 << _FEATURE_BITS, bool)
        self._is_cue[cues] = True

    def in_lists(self, feature_lists: pa.Array) -> pa.Array:
        """Return the indices of the cues present in each feature list."""
        features, offsets = flatten_values(feature_lists)
        is_cue = self._is_cue.take(features)
        cue_indices = np.searchsorted(self._cues, features[is_cue]).astype(np.int32)
        return list_array(cue_indices, lengths_to_offsets(is_cue)[offsets])

    def weigh(self, weights: np.ndarray, feature_lists: pa.Array) -> pa.Array:
        """Sum the weights of the cues present in each feature list."""
        cue_indices, offsets = flatten_values(self.in_lists(feature_lists))
        row = np.repeat(np.arange(len(feature_lists)), np.diff(offsets))
        return pa.array(
            np.bincount(row, weights[cue_indices], len(feature_lists)), pa.float64()
        )


def _score_column(model: ToxicityModel) -> Column:
    def make_scorer() -> Callable[[pa.Array], pa.Array]:
        extractor = _FeatureExtractor(model.characters)
        matcher = _FeatureMatcher(model.cues)

        def score_batch(texts: pa.Array) -> pa.Array:
            restored, word_counts, features = extractor(texts).flatten()
            inputs = _calibration_features(
                matcher.weigh(model.evidence, features), word_counts
            )
            scores = _sigmoid((inputs * model.curve).sum(axis=1))
            return pa.StructArray.from_arrays(
                [restored, scores], ["restored_text", "score"]
            )

        return score_batch

    return batch_udf(make_scorer, "restored_text string, score double")(sanitize_text())


def _dedupe_examples(examples: DataFrame) -> DataFrame:
    if examples.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return examples
    longest = F.max(struct("words", "features")).alias("longest")
    return (
        examples.groupBy("doc_id", "toxic")
        .agg(longest)
        .select("doc_id", "toxic", "longest.*")
    )


def _select_significant_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the features associated with toxicity by a G-test, and their document frequencies."""
    num_docs, num_toxic = examples.agg(count("*"), count_if("toxic")).first()
    base_rate = (num_toxic + 1) / (num_docs + 2)
    counts = examples.select("toxic", explode("features").alias("feature")).groupBy(
        "feature"
    )
    counts = counts.agg(count("*").alias("texts"), count_if("toxic").alias("bad"))
    doc_freq = col("texts")
    toxic_freq = col("bad")
    g_statistic = sum(
        2 * observed * log(greatest(observed, lit(1)) / (doc_freq * prior))
        for observed, prior in (
            (toxic_freq, base_rate),
            (doc_freq - toxic_freq, 1 - base_rate),
        )
    )
    cues = counts.filter(
        (toxic_freq > doc_freq * base_rate) & (g_statistic >= _CHI_SQUARED_THRESHOLD)
    )
    cue_table = cues.select("feature", "texts").toArrow().sort_by("feature")
    return cue_table["feature"].to_numpy(), cue_table["texts"].to_numpy()


def _fit_noisy_or(
    cue_indices: np.ndarray, offsets: np.ndarray, doc_freqs: np.ndarray
) -> np.ndarray:
    """Fit each cue's noisy-OR probability ``p`` by expectation maximisation; return ``-log(1 - p)``.

    Only toxic documents need their cues listed; non-toxic ones contribute through ``doc_freqs``.
    """
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    num_cues = len(doc_freqs)
    doc_freqs = doc_freqs + _NON_TOXIC_PRIOR
    probs = np.bincount(cue_indices, minlength=num_cues) / doc_freqs
    delta = np.inf
    while delta > _NOISY_OR_TOLERANCE:
        doc_probs = -np.expm1(np.bincount(row, np.log1p(-probs)[cue_indices]))
        previous = probs
        probs = (
            probs * np.bincount(cue_indices, 1 / doc_probs[row], num_cues) / doc_freqs
        )
        delta = np.abs(probs - previous).max(initial=0)
    return -np.log1p(-probs)


def _calibration_features(evidence: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(word_counts)), np.log1p(evidence), np.log1p(word_counts)]
    )


def _fit_calibration(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method with backtracking line search."""

    def loss(coefs: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (inputs @ coefs)).sum()
        return log_loss + _L2_PENALTY * coefs @ coefs / 2

    coefs, step = np.zeros(inputs.shape[1]), np.ones(inputs.shape[1])
    while np.abs(step).max() > _CALIBRATION_TOLERANCE:
        probs = _sigmoid(inputs @ coefs)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + _L2_PENALTY * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (labels - probs) - _L2_PENALTY * coefs
        )
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
    return coefs


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
