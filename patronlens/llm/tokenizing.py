"""Token ids from a ``tokenizers`` file, with every distinct word encoded once per worker."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from patronlens.errors import SettingsError
from patronlens.llm.chunks import ChunkCache, split_into_chunks
from patronlens.llm.long_words import WINDOW_CHARS, encode_in_windows
from patronlens.llm.texts import (
    Batches,
    build_byte_mask,
    map_texts,
    sizes_to_offsets,
    iter_text_slices,
    text_or_empty,
    utf8_bytes,
)

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# Document ids, the number of tokens of each, and all their tokens.
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]

PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

_LETTERS = build_byte_mask(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_PUNCTUATION_AND_DIGITS = build_byte_mask(b".,;:!?0123456789")
_WORD_SEPARATORS = build_byte_mask(b" \n")
_ARITHMETIC_SIGN_LAST_BYTES = build_byte_mask("×÷".encode()[1::2])
_VISIBLE_ASCII = build_byte_mask(bytes(range(0x21, 0x7F)))
# The code points of three bytes that some version of Unicode counts as white space.
_UNICODE_SPACES = [
    0x1680,
    0x180E,
    *range(0x2000, 0x200C),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_UNICODE_SPACES_UTF8 = [int.from_bytes(chr(code).encode()) for code in _UNICODE_SPACES]

# Tokenizer steps under which no token spans a cut that ``word_chunks`` makes.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise SettingsError(
            TOKENIZER_FOLDER_VARIABLE, "must name the folder with the tokenizer files"
        )
    return os.path.join(folder, name)


def broadcast_file(path: str) -> Broadcast:
    """A vocabulary's bytes, sent to every executor once, so that they need not see its folder."""
    return SparkSession.active().sparkContext.broadcast(Path(path).read_bytes())


def token_ids(text: Column | str, tokenizer_path: str) -> Column:
    """The ids of a whole text, without added special tokens, truncation or padding. Null gives no ids."""
    definition = broadcast_file(tokenizer_path)
    return map_texts(
        text, lambda texts: encoder_for(definition.value).encode(texts), "array<int>"
    )


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """The two columns that ``encode_batches`` reads."""
    return documents.select(
        col(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )


def encode_batches(
    batches: Batches, definition: bytes, end_id: int
) -> Iterator[EncodedBatch]:
    """A task's documents, a few megabytes at a time, with ``end_id`` after the tokens of each."""
    for batch in batches:
        done = 0
        for texts in iter_text_slices(batch["text"]):
            encoded = encoder_for(definition).encode(texts)
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            # A copy, since a slice would keep the whole batch with its texts in memory.
            doc_ids = batch["doc_id"].take(np.arange(done, done + len(texts)))
            yield doc_ids, np.diff(offsets) + 1, np.insert(
                encoded.values.to_numpy(), offsets[1:], end_id
            )
            done += len(texts)


def serialise_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive runs of ids, each as a string of little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer(4 * sizes_to_offsets(lengths)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


class Encoder:
    """Gives exactly the library's ids. A tokenizer that is not known to work word by word sees whole texts."""

    def __init__(self, definition: bytes):
        self._tokenizer = load_tokenizer(definition)
        self._model = self._tokenizer.model
        settings = json.loads(definition)
        is_wordwise = supports_wordwise_encoding(settings)
        self._joins_windows = is_wordwise and _is_position_independent_bpe(
            settings["model"]
        )
        self._chunks_of = word_chunks if is_wordwise else _as_single_chunks
        self._spelling = build_plain_char_map(self._tokenizer) if is_wordwise else None
        self._table = ChunkCache(
            lambda chunks: [self._encode_chunk(chunk) for chunk in chunks]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._table.join(self._chunks_of(texts))

    def _encode_chunk(self, chunk: str) -> Sequence[int]:
        if (
            self._spelling
            and len(chunk) <= WINDOW_CHARS
            and PLAIN_WORD.fullmatch(chunk)
        ):
            return [
                token.id
                for token in self._model.tokenize(chunk.translate(self._spelling))
            ]
        return (
            encode_in_windows(self._library_ids, chunk)
            if self._joins_windows
            else self._library_ids(chunk)
        )

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> Encoder:
    """The worker's encoder, which keeps its table of words from task to task."""
    return Encoder(definition)


def load_tokenizer(definition: bytes) -> Tokenizer:
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def build_plain_char_map(tokenizer: Tokenizer) -> list[str] | None:
    """What a word-by-word tokenizer hands to its model for each character of a ``PLAIN_WORD``.

    Such a word is never split and is rewritten letter by letter, so it can go straight to the model,
    which saves two thirds of the time. None if an added token could be part of it.
    """
    if any(
        PLAIN_WORD.fullmatch(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return None
    normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return [
        "".join(symbols for symbols, _ in split(normalise(chr(code))))
        for code in range(256)
    ]


def word_chunks(texts: pa.Array) -> pa.LargeListArray:
    """Cut before a space or line break after a visible character, and before a stop or digit after a letter.

    A cut depends on these two characters alone, so it also holds in every prefix of the text. Leaving out
    a cut changes no result, but long chunks are slow and never met again. So text without spaces is cut
    too: Chinese or Japanese into its lines, and encoded data at its digits.
    """
    data, offsets = utf8_bytes(texts)
    candidates = np.flatnonzero(data <= ord("?"))
    current, last, second_last = (
        data.take(candidates - back, mode="clip") for back in range(3)
    )
    # In UTF-8, white space of two bytes starts with C2, and the letters of Latin-1 start with C3.
    is_other_visible = (last >= 0x80) & (second_last != 0xC2)
    is_other_visible[is_other_visible] = ~_follows_unicode_space(
        data, candidates[is_other_visible]
    )
    is_letter = _LETTERS[last] | (
        (second_last == 0xC3) & ~_ARITHMETIC_SIGN_LAST_BYTES[last]
    )
    starts_chunk = np.zeros(len(data), bool)
    starts_chunk[candidates] = np.where(
        _PUNCTUATION_AND_DIGITS[current],
        is_letter,
        _WORD_SEPARATORS[current] & (_VISIBLE_ASCII[last] | is_other_visible),
    )
    return split_into_chunks(data, offsets, starts_chunk)


def supports_wordwise_encoding(settings: dict) -> bool:
    """Whether a tokenizer encodes a text as it encodes its ``word_chunks`` one by one."""
    splitters = _steps(settings["pre_tokenizer"], "pretokenizers")
    byte_levels = [
        step
        for step in splitters
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]
    ]
    added = settings["added_tokens"]
    added_chunks = word_chunks(
        pa.array([f"a{token['content']}" for token in added], pa.string())
    )
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in _steps(settings["normalizer"], "normalizers")
        )
        and all(step in (_WORD_SPLIT, *byte_levels) for step in splitters)
        and splitters[:1]
        in (
            [_WORD_SPLIT],
            *[[step] for step in byte_levels if step.get("use_regex", True)],
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and len(added_chunks.values) == len(added)
        and not settings["model"].get("dropout")
    )


def _is_position_independent_bpe(model: dict) -> bool:
    """Whether a model is a byte-pair encoding that treats the start of a word like its middle."""
    return "merges" in model and not model.get("continuing_subword_prefix")


def _follows_unicode_space(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    last_three = data.take(places[:, None] - [3, 2, 1], mode="clip") @ [
        1 << 16,
        1 << 8,
        1,
    ]
    return np.isin(last_three, _UNICODE_SPACES_UTF8)


def _steps(setting: dict | None, sequence_key: str) -> list[dict]:
    return setting.get(sequence_key, [setting]) if setting else []


def _as_single_chunks(texts: pa.Array) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(
        np.arange(len(texts) + 1), texts.cast(pa.large_string())
    )
