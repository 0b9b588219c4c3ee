"""Turning documents into token ids inside tasks, with a file of the ``tokenizers`` library.

That library spends most of its time on words that it has seen before. So texts are cut where the
tokenizer would cut them anyway, and each worker asks it only once about each distinct word.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from tokenizers import AddedToken, Tokenizer

from crowdsift.llm.corpus import DOCUMENT_KEY_COLUMNS, document_key, text_or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")

_BATCH_BYTES = 4 << 20
_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 256
_SEPARATOR = "\uffff"  # Not a character, so texts hardly ever hold it.
_END_MARKER = b"\xff"  # No UTF-8 text holds this byte.
_PUNCTUATION_BYTES = b"\n!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"
# Wide blanks start with these bytes in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Splitters whose tokens never reach across the cuts of ``_cut_into_words``, with their normalizers.
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_STEPS = (
    [_BYTE_LEVEL_CONFIG | {"use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL_CONFIG | {"use_regex": False},
    ],
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, and the id that ends every document.

    A relative ``file`` lies in the folder that ``TOKENIZER_DIR`` names. Only the machine that
    submits the job reads it. With ``specials_as_text``, the name of a special token in a text is
    encoded like any other text.
    """

    file: str
    end_id: int
    specials_as_text: bool = False

    def definition(self) -> str:
        """The file's content."""
        return Path(os.environ.get("TOKENIZER_DIR", ""), self.file).read_text(
            encoding="utf-8"
        )


@dataclass(frozen=True)
class TokenizedBatch:
    """Consecutive documents: their ids, their token counts, and their tokens end to end."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive stretches of ``ids``, each as little-endian unsigned 32-bit integers."""
    return _slices(
        ids.astype(TOKEN_ID_DTYPE, copy=False),
        np.cumsum(lengths) * TOKEN_ID_DTYPE.itemsize,
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a list into stretches whose sizes, apart from the last item's, stay under ``limit``."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def _slices(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.append(0, ends).astype(np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), buffers).cast(
        pa.binary()
    )


def _supports_wordwise_encoding(definition: str) -> bool:
    settings = json.loads(definition)
    steps = []
    for stage, members in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        steps += (
            settings[stage].get(members, [settings[stage]]) if settings[stage] else []
        )
    return steps in _WORDWISE_STEPS and not any(
        set(token["content"].encode()) & set(b" " + _PUNCTUATION_BYTES)
        or any(
            token[option]
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        )
        for token in settings["added_tokens"]
    )


def _split_into_words(text: bytes, wordwise: bool) -> pa.Array:
    """Cut around each end mark, before a word's leading blank, and between letter and mark."""
    data = np.frombuffer(text, np.uint8)
    is_last = data == _END_MARKER[0]
    is_last[:-1] |= is_last[1:]
    if wordwise:
        every = [bytes([value]) for value in range(256)]
        starts_word = np.array(
            [
                byte > b" " and byte not in _WHITESPACE_LEAD_BYTES + _END_MARKER
                for byte in every
            ]
        )
        is_letter = np.array([byte.isalpha() for byte in every])
        is_mark = np.frombuffer(
            text.translate(bytes(byte in _PUNCTUATION_BYTES for byte in every)), bool
        )
        before_blank = np.flatnonzero(data[1:] == ord(" "))
        before_mark = np.flatnonzero(is_mark[1:])
        is_last[before_blank[starts_word[data[before_blank + 2]]]] = True
        is_last[before_mark[is_letter[data[before_mark]]]] = True
    return _slices(data, np.flatnonzero(is_last) + 1)


class _CachingEncoder:
    """A tokenizer with a bounded memory of the words that it has encoded."""

    def __init__(self, definition: str, vocabulary: Vocabulary, wordwise: bool) -> None:
        self._definition = definition
        self._vocabulary = vocabulary
        self._wordwise = wordwise
        self._words = pa.array([_END_MARKER], pa.binary())
        self._ids = pa.array([[vocabulary.end_id]], pa.list_(pa.uint32()))

    def _loaded(self, *added: AddedToken) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._vocabulary.specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_tokens(list(added))
        return tokenizer

    @cached_property
    def _plain(self) -> Tokenizer:
        return self._loaded()

    @cached_property
    def _separating(self) -> Tokenizer:
        return self._loaded(AddedToken(_SEPARATOR, normalized=False))

    def _look_up(self, words: list[str]) -> pa.Array:
        """Each word's ids. Asking for them as one text takes about half the time."""
        joined = _SEPARATOR.join([*words, ""])
        if not self._wordwise or joined.count(_SEPARATOR) > len(words):
            encodings = self._plain.encode_batch_fast(words, add_special_tokens=False)
            return pa.array([encoding.ids for encoding in encodings], self._ids.type)
        (encoding,) = self._separating.encode_batch_fast(
            [joined], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        separates = ids == self._separating.token_to_id(_SEPARATOR)
        ends = np.flatnonzero(separates) - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.append(0, ends).astype(np.int32), ids[~separates]
        )

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        """Each word's ids, from memory where possible."""
        found = pc.index_in(self._words, distinct)
        places = np.full(len(distinct), -1)
        places[found.drop_null()] = np.flatnonzero(found.is_valid())
        new = distinct.filter(places < 0)
        places[places < 0] = np.arange(len(new)) + len(self._words)

        texts = new.cast(pa.string())
        calls = range(0, len(new), _WORDS_PER_CALL)
        looked_up = [
            self._look_up(texts.slice(i, _WORDS_PER_CALL).to_pylist()) for i in calls
        ]
        words = pa.concat_arrays([self._words, new])
        ids = pa.concat_arrays([self._ids, *looked_up])
        while words.nbytes > _MAX_CACHE_BYTES:  # Common words tend to have come early.
            words = words[: len(words) * 3 // 4]
        self._words, self._ids = words, ids[: len(words)]
        return ids.take(places)

    def encode(self, docs: pa.RecordBatch) -> TokenizedBatch:
        text = _END_MARKER.join([*docs["text"].to_pylist(), b""])
        words = _split_into_words(text, self._wordwise).dictionary_encode()
        tokens = self._ids_of(words.dictionary).take(words.indices)
        is_end = words.indices.to_numpy() == words.indices[-1].as_py()
        lengths = np.diff(tokens.offsets.to_numpy()[1:][is_end], prepend=0)
        return TokenizedBatch(docs["doc_id"], lengths, tokens.values.to_numpy())


def map_tokenized(
    docs: DataFrame,
    vocabulary: Vocabulary,
    consume: Callable[[Iterator[TokenizedBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Encode the whole texts by ``order``, then ``doc_id``; hand each partition's to ``consume``.

    Partitions are numbered in that order too. A null or empty text is the end id alone.
    """
    definition = vocabulary.definition()
    wordwise = _supports_wordwise_encoding(definition)
    # A worker keeps a broadcast value from task to task, and with it the encoder's memory.
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedBatch]:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # The task has one core.
        state = shared.value
        for batch in batches:
            if "encoder" not in state:
                state["encoder"] = _CachingEncoder(
                    state["definition"], vocabulary, wordwise
                )
            for slab in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _BATCH_BYTES
            ):
                yield state["encoder"].encode(batch[slab])
                pa.default_memory_pool().release_unused()

    keys = [*(f"order_{i}" for i in range(len(order))), *DOCUMENT_KEY_COLUMNS]
    columns = [
        *order,
        *document_key(),
        col("doc_id").cast("bigint"),
        text_or_empty().cast("binary"),
    ]
    ordered = (
        docs.select(*columns).toDF(*keys, "doc_id", "text").repartitionByRange(*keys)
    )
    texts = ordered.sortWithinPartitions(*keys).select("doc_id", "text")
    return texts.mapInArrow(lambda batches: consume(encoded(batches)), schema)
