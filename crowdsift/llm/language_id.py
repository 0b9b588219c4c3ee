"""Language identification with a small byte-level convolutional network.

The model embeds bytes, convolves filters of several widths over a fixed-length window, max-pools
each filter's activations, and applies a softmax over languages. It is trained on a bounded sample,
and inference then runs on the executors over every window of every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from crowdsift.functions.sharing import evaluate_once
from crowdsift.llm.corpus import wrap_input_columns, unwrap_input_columns, text_or_empty
from crowdsift.operators.skew import broadcast_if_small

UNDETERMINED_LANGUAGE = "und"
WINDOW_BYTES = 64

_LETTER_PATTERN = r"\p{L}"
_EXCERPT_CHARS = 512
_EMBEDDING_DIM = 8
_FILTER_WIDTHS = np.repeat([2, 3, 4], 16)
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
# Windows overlap just enough to apply the widest filter exactly once at each byte offset.
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
# All filters share one matrix, in which the narrower ones are zero beyond their width.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)[:, None]
    < _FILTER_WIDTHS * _EMBEDDING_DIM
)
_PADDING = b"\xff"  # This byte never occurs in valid UTF-8.
_WINDOWS_PER_BATCH = 96
_TEXTS_PER_CALL = 512


def _encode_and_pad(text: str) -> bytes:
    data = f" {text.lower()} ".encode()
    return data + _PADDING * (-len(data) % _STRIDE + _MAX_FILTER_WIDTH - 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ByteConvNet:
    """A byte-level CNN classifier, defined by its language labels and weights."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte n-grams, their embeddings and activations, indexed by position and window."""
        ngrams = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1).transpose(
            1, 0, 2
        )
        patches = self.embedding.take(ngrams, axis=0).reshape(_STRIDE, len(windows), -1)
        return ngrams, patches, patches @ self.filters

    def _classify(self, activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        return pooled, _softmax(pooled @ self.output + self.output_bias)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each row of ``WINDOW_BYTES`` bytes."""
        return self._classify(self._convolve(windows)[2])[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        ngrams, patches, activations = self._convolve(windows)
        pooled, grad_logits = self._classify(activations)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (pooled > 0)
        # Max pooling passes the gradient only to the position of each filter's largest activation.
        max_indices = activations.argmax(axis=0), np.arange(len(labels))[:, None]
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        byte_ids = ngrams[max_indices].ravel()
        return {
            "embedding": np.column_stack(
                [np.bincount(byte_ids, grad, 256) for grad in grad_patches.T]
            ),
            "filters": np.einsum("wfi,wf->if", patches[max_indices], grad_pooled)
            * _FILTER_MASK,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": pooled.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def read(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's mean probabilities over its windows, weighted by letter count."""
        padded = [_encode_and_pad(text) for text in texts]
        text_indices = np.repeat(
            np.arange(len(padded)), [len(data) // _STRIDE for data in padded]
        )
        starts = np.arange(len(text_indices)) * _STRIDE + text_indices * (
            _MAX_FILTER_WIDTH - 1
        )
        all_windows = sliding_window_view(
            np.frombuffer(b"".join(padded), np.uint8), WINDOW_BYTES
        )
        scores = np.zeros((len(padded), len(self.languages)))
        for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = all_windows[starts[batch]]
            is_letter = (windows - ord("a") < 26) | (
                (windows > 0x7F) & (windows != _PADDING[0])
            )
            weights = is_letter.sum(axis=1, keepdims=True) + 1e-6
            np.add.at(
                scores, text_indices[batch], self.probabilities(windows) * weights
            )
        return scores / scores.sum(axis=1, keepdims=True)


def _fit(examples: Sequence[tuple[str, str]], steps: int, seed: int) -> ByteConvNet:
    """Train with Adam on random windows of the examples, truncating some to mimic text endings."""
    rng = np.random.default_rng(seed)
    lang_to_index = {
        lang: index for index, lang in enumerate(sorted({lang for lang, _ in examples}))
    }

    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    model = ByteConvNet(
        tuple(lang_to_index),
        embedding=init_weights(0.5, 256, _EMBEDDING_DIM),
        filters=init_weights(0.2, *_FILTER_MASK.shape) * _FILTER_MASK,
        filter_bias=init_weights(0, len(_FILTER_WIDTHS)),
        output=init_weights(0.1, len(_FILTER_WIDTHS), len(lang_to_index)),
        output_bias=init_weights(0, len(lang_to_index)),
    )
    if not examples:
        return model

    texts = [
        _encode_and_pad(text).rstrip(_PADDING) + _PADDING * WINDOW_BYTES
        for _, text in examples
    ]
    labels = np.array([lang_to_index[lang] for lang, _ in examples])
    sizes = np.array([len(text) for text in texts])
    starts = np.cumsum(sizes) - sizes
    window_counts = np.maximum(sizes - 2 * WINDOW_BYTES, 0) + 1
    all_windows = sliding_window_view(
        np.frombuffer(b"".join(texts), np.uint8), WINDOW_BYTES
    )
    first_moments, second_moments = {}, {}
    for step in range(1, steps + 1):
        batch = rng.integers(len(texts), size=_WINDOWS_PER_BATCH)
        windows = all_windows[starts[batch] + rng.integers(window_counts[batch])]
        lengths = rng.integers(
            _MAX_FILTER_WIDTH, 2 * WINDOW_BYTES, size=(len(batch), 1)
        )
        windows[np.arange(WINDOW_BYTES) >= lengths] = _PADDING[0]
        step_size = (
            0.02 * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in model.gradients(windows, labels[batch]).items():
            first_moments[name] = 0.9 * first_moments.get(name, 0) + 0.1 * grad
            second_moments[name] = 0.99 * second_moments.get(name, 0) + 0.01 * grad**2
            getattr(model, name)[...] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return model


def train_language_model(
    labelled_docs: DataFrame,
    *,
    sample_size: int = 4000,
    steps: int = 1000,
    seed: int = 0,
) -> ByteConvNet:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses at most ``sample_size`` excerpts of 512 characters, roughly balanced across
    languages. The seed determines which rows and offsets are sampled, and the result does not
    depend on partitioning. If no row qualifies, the model has no language labels.
    """
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    valid_docs = labelled_docs.select(
        "lang", text_or_empty().alias("text"), row_hash.alias("draw")
    ).filter(isnotnull("lang") & col("text").rlike(_LETTER_PATTERN))
    lang_counts = broadcast_if_small(
        valid_docs.groupBy("lang").agg(count("*").alias("size"))
    )
    # Estimate the rank each row would have within its language if sorted by hash.
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("size")
    start = pmod("draw", greatest(length("text") - _EXCERPT_CHARS, lit(0)) + 1) + 1
    excerpt = substring("text", start.cast("int"), _EXCERPT_CHARS)
    sample = (
        valid_docs.join(lang_counts, "lang")
        .select(expected_rank.alias("place"), "lang", excerpt.alias("text"))
        .filter(col("place") <= 2 * sample_size / max(lang_counts.count(), 1))
        .orderBy("place", "lang", "text")
        .limit(sample_size)
    )
    return _fit(sorted({(row.lang, row.text) for row in sample.collect()}), steps, seed)


def identify_languages(docs: DataFrame, model: ByteConvNet) -> DataFrame:
    """Add each document's predicted language as ``lang_pred`` and its probability as ``score``.

    Prediction uses the full text and no other column. Text that is null or has no letters gets
    ``und`` and 0, as does every row if the model has no language labels. Ties are broken by
    ascending language name. Rows are processed independently, without a shuffle, and the output
    columns overwrite existing columns of the same name.
    """

    @arrow_udf("lang string, score double")
    def predict_language_udf(texts: pa.Array) -> pa.Array:
        starts = range(0, len(texts), _TEXTS_PER_CALL)
        batches = (texts.slice(start, _TEXTS_PER_CALL).to_pylist() for start in starts)
        probs = np.vstack(list(map(model.read, batches)))
        languages = pa.array(model.languages, pa.string()).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [languages, probs.max(axis=1)], ["lang", "score"]
        )

    prediction = struct(
        lit(UNDETERMINED_LANGUAGE).alias("lang"), lit(0.0).alias("score")
    )
    if model.languages:
        prediction = when(
            text_or_empty().rlike(_LETTER_PATTERN),
            predict_language_udf(text_or_empty()),
        ).otherwise(prediction)
    wrapped_docs = wrap_input_columns(docs, evaluate_once(prediction).alias("verdict"))
    scored_docs = wrapped_docs.withColumns(
        {"lang_pred": col("verdict.lang"), "score": col("verdict.score")}
    )
    return unwrap_input_columns(scored_docs, "lang_pred", "score")
