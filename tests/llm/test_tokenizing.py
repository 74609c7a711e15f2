import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings

from patronlens.llm import token_ids, tokenizer_file
from patronlens.llm.chunks import ChunkCache
from patronlens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from patronlens.llm.texts import iter_text_slices
from patronlens.llm.tokenizing import (
    Encoder,
    load_tokenizer,
    word_chunks,
    supports_wordwise_encoding,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    library_ids,
    generate_text,
    edge_case_texts_strategy,
)
from tests.support import collect_rows


@cache
def encoder(name):
    return Encoder(Path(tokenizer_file(name)).read_bytes())


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=400, deadline=None)
@given(texts=edge_case_texts_strategy)
def test_wordwise_encoding_matches_library(name, texts):
    assert encoder(name).encode(pa.array(texts, pa.string())).to_pylist() == [
        library_ids(name, text) for text in texts
    ]


def test_chunks_text_without_spaces():
    texts = ["これは文。\n次の文…\n終\u3000\nわり", "0f3aé12Qx9"]
    chunks = [
        ["これは文。", "\n次の文…", "\n終\u3000\nわり"],
        ["0f", "3aé", "12Qx", "9"],
    ]
    assert word_chunks(pa.array(texts)).to_pylist() == chunks


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_chunk_boundaries_preserve_encoding_across_unicode_whitespace_range(name):
    texts = [f"a{char} \nb{char}\n\n{char}1" for char in map(chr, range(0x3100))]
    assert encoder(name).encode(pa.array(texts)).to_pylist() == [
        library_ids(name, text) for text in texts
    ]


def test_token_ids_match_library_for_edge_case_texts(spark):
    result_df = make_documents_df(spark, EDGE_CASE_TEXTS).select(
        "doc_id", token_ids("text", tokenizer_file(BYTE_TOKENIZER))
    )
    assert [ids for _, ids in sorted(collect_rows(result_df))] == [
        library_ids(BYTE_TOKENIZER, text) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("change", [{"add_prefix_space": True}, {"use_regex": False}])
def test_falls_back_to_full_text_when_wordwise_encoding_is_unsupported(change):
    config = json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_bytes())
    assert supports_wordwise_encoding(config)
    config["pre_tokenizer"] |= change
    assert not supports_wordwise_encoding(config)
    config_bytes = json.dumps(config).encode()
    text = "One, two.\nThree"
    assert Encoder(config_bytes).encode(pa.array([text])).to_pylist() == [
        load_tokenizer(config_bytes).encode(text).ids
    ]


def test_recomputes_chunks_only_after_cache_fills():
    for max_bytes, expect_recompute in ((1 << 20, False), (500, True)):
        computed = []
        chunk_cache = ChunkCache(
            lambda misses, seen=computed: seen.extend(misses)
            or [[len(chunk)] for chunk in misses],
            max_bytes,
        )
        for seed in (1, 2, 1):
            text = generate_text(seed, 200)
            assert sum(
                chunk_cache.join(word_chunks(pa.array([text])))[0].as_py()
            ) == len(text)
        assert (len(computed) > len(set(computed))) == expect_recompute


def test_slicing_does_not_split_individual_texts():
    texts = ["", "abc", "x" * 50, "", "de", "f"]
    assert [
        text_slice.to_pylist() for text_slice in iter_text_slices(pa.array(texts), 10)
    ] == [texts[:3], texts[3:]]
