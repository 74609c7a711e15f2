from functools import cache, partial
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from patronlens.llm import tokenizer_file
from patronlens.llm.chunks import ChunkCache
from patronlens.llm.long_words import WINDOW_CHARS, encode_in_windows, split_in_windows
from patronlens.llm.queries import BYTE_TOKENIZER, SENTENCEPIECE_MODEL, WORD_TOKENIZER
from patronlens.llm.sentence_pieces import Segmenter
from patronlens.llm.token_counts import PrefixCounter
from patronlens.llm.tokenizing import Encoder
from tests.llm.support import FRAGMENTS, library_ids, generate_text, tokenizer

LENGTH = 2 * WINDOW_CHARS + 77
LETTERS = generate_text(1, 900).replace(" ", "")
UNITS = [
    "x",
    " ",
    "\n",
    "-",
    "'",
    "7",
    "😀",
    "日本語の、テキスト。",
    "<|endoftext|>",
    LETTERS,
]
LONG_WORDS = [(unit * (LENGTH // len(unit) + 1))[:LENGTH] for unit in UNITS]

repeated_fragment_strategy = st.builds(
    lambda fragment, repeats: fragment * repeats,
    st.sampled_from(FRAGMENTS),
    st.integers(1, 150),
)
repetitive_text_strategy = st.lists(
    repeated_fragment_strategy | st.sampled_from(FRAGMENTS), max_size=12
).map("".join)


@cache
def vocabulary(name):
    return Path(tokenizer_file(name)).read_bytes()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=300, deadline=None)
@given(text=repetitive_text_strategy)
def test_windowed_encoding_matches_full_text_encoding(name, text):
    assert list(
        encode_in_windows(partial(library_ids, name), text, window=100, overlap=30)
    ) == library_ids(name, text)


@settings(max_examples=300, deadline=None)
@given(text=repetitive_text_strategy, window=st.integers(12, 40))
def test_windowed_split_matches_full_text_pre_tokenization(text, window):
    pre_tokenize = tokenizer(BYTE_TOKENIZER).pre_tokenizer.pre_tokenize_str
    assert list(split_in_windows(pre_tokenize, text, window)) == pre_tokenize(text)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_tokenizer_input_never_exceeds_window_size(name):
    def encode(text):
        assert len(text) <= WINDOW_CHARS
        return library_ids(name, text)

    expected = [library_ids(name, text) for text in LONG_WORDS]
    assert [list(encode_in_windows(encode, text)) for text in LONG_WORDS] == expected
    assert (
        Encoder(vocabulary(name))
        .encode(pa.array(["short", *LONG_WORDS]))
        .to_pylist()[1:]
        == expected
    )


def test_handles_combining_mark_reordering_across_windows():
    text = "a" + "́" * 500 + "̣"
    encode = partial(library_ids, WORD_TOKENIZER)
    assert list(encode_in_windows(encode, text, window=100, overlap=30)) == encode(text)


def test_long_word_segmentation_matches_sentencepiece():
    segmenter = Segmenter(vocabulary(SENTENCEPIECE_MODEL))
    texts = ["short", *LONG_WORDS]
    token_ids = ChunkCache(segmenter.segment).join(
        segmenter.marked_words(pa.array(texts))
    )
    assert token_ids.to_pylist() == SentencePieceProcessor(
        model_proto=vocabulary(SENTENCEPIECE_MODEL)
    ).encode(texts)


def test_long_word_prefix_counts_match_tokenizer():
    for text, counts in zip(
        LONG_WORDS,
        PrefixCounter(vocabulary(BYTE_TOKENIZER)).count(pa.array(LONG_WORDS)),
        strict=True,
    ):
        for end in (WINDOW_CHARS - 7, LENGTH):
            assert counts[end].as_py() == len(library_ids(BYTE_TOKENIZER, text[:end]))
