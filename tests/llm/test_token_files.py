from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.errors import SettingsError
from patronlens.llm import read_token_files, tokenizer_file, write_token_files
from patronlens.llm.errors import CorruptFileError
from patronlens.llm.queries import WORD_TOKENIZER
from patronlens.llm.rans import SCALE, FrequencyTable, decode_blocks, encode_blocks
from patronlens.llm.storage import create_file
from patronlens.llm.token_files import read_token_manifest
from patronlens.llm.token_format import TokenFile, write_token_file
from patronlens.operators.frames import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_bytes,
    make_edge_case_rows,
    make_documents_df,
    library_ids,
    nulls_last,
    generate_text,
)
from tests.support import Stopped, collect_rows, session_conf


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 200_000), min_size=1, max_size=300),
        min_size=1,
    )
)
def test_blocks_decode_in_batch_and_individually(token_lists):
    blocks = [np.array(tokens * 9) for tokens in token_lists]
    freq_table = FrequencyTable.from_counts(np.bincount(np.concatenate(blocks)))
    assert freq_table.frequencies.sum() == SCALE
    encoded = encode_blocks(blocks, freq_table)
    assert all(
        map(
            np.array_equal,
            decode_blocks(encoded, [len(block) for block in blocks], freq_table),
            blocks,
        )
    )
    assert np.array_equal(
        decode_blocks(encoded[-1:], [len(blocks[-1])], freq_table)[0], blocks[-1]
    )


@pytest.fixture
def stored(tmp_path):
    tokens = np.random.default_rng(1).zipf(1.3, 300_000) % 5000
    path = tmp_path / "tokens.rans"
    write_token_file(
        str(path), pa.array([7, None]), np.array([1, len(tokens) - 1]), tokens
    )
    return path, tokens


def test_file_size_is_close_to_entropy_bound(stored):
    path, tokens = stored
    counts = np.unique_counts(tokens).counts
    assert (
        path.stat().st_size < 1.06 * -(counts * np.log2(counts / len(tokens))).sum() / 8
    )


def test_reads_arbitrary_token_ranges(stored):
    path, tokens = stored
    token_file = TokenFile(str(path))
    assert token_file.doc_ids.to_pylist() == [7, None]
    for start, end in [
        (0, 0),
        (0, 1),
        (65_535, 65_537),
        (131_072, 131_072),
        (200_000, 300_000),
        (299_999, 400_000),
    ]:
        assert np.array_equal(token_file.tokens(start, end), tokens[start:end])


def test_detects_corruption_and_still_reads_intact_blocks(stored):
    path, tokens = stored
    original = path.read_bytes()

    def open_corrupted(offset):
        # Flip one bit to simulate corruption.
        path.write_bytes(
            original[:offset] + bytes([original[offset] ^ 1]) + original[offset + 1 :]
        )
        return TokenFile(str(path))

    assert np.array_equal(
        open_corrupted(len(original) - 500).tokens(0, 200_000), tokens[:200_000]
    )
    for offset, error in [
        (len(original) - 500, "block 4"),
        (100, "directory"),
        (9, "directory"),
        (0, "no token file"),
    ]:
        with pytest.raises(CorruptFileError, match=error):
            open_corrupted(offset).tokens(0, len(tokens))
    path.write_bytes(original[:-1])
    with pytest.raises(CorruptFileError, match="cut off"):
        TokenFile(str(path)).tokens(0, len(tokens))


def test_failed_write_leaves_no_files_and_retry_succeeds(tmp_path):
    with pytest.raises(Stopped), create_file(f"file://{tmp_path}/part") as stream:
        stream.write(b"half")
        raise Stopped
    assert list(tmp_path.iterdir()) == []
    for _ in range(2):
        with create_file(f"file:{tmp_path}/part") as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]


def test_corpus_round_trips_in_order_across_multiple_files(spark, tmp_path):
    ids, texts = make_edge_case_rows(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 20_000),
            *[generate_text(seed, 40) for seed in range(60)],
        ]
    )
    docs_df = make_documents_df(spark, texts, ids)
    tokenizer = tokenizer_file(WORD_TOKENIZER)
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = write_token_files(
            docs_df, str(tmp_path), tokenizer, 2, file_tokens=500, block_tokens=96
        )
    assert manifest_df.count() == len(list(tmp_path.glob("*.rans"))) > 8
    rows = sorted(
        collect_rows(read_token_files(spark, str(tmp_path), read_tokens=300)),
        key=lambda row: row[1],
    )
    doc_ids, starts, lengths, tokens = map(list, zip(*rows, strict=True))
    assert doc_ids == sorted(ids, key=nulls_last)
    assert starts == list(accumulate(lengths[:-1], initial=0))
    expected = [as_bytes([*library_ids(WORD_TOKENIZER, text), 2]) for text in texts]
    assert Counter(zip(doc_ids, tokens, strict=True)) == Counter(
        zip(ids, expected, strict=True)
    )


def test_handles_empty_input_and_rejects_non_empty_output_dir(spark, tmp_path):
    args = (
        make_documents_df(spark, []),
        str(tmp_path),
        tokenizer_file(WORD_TOKENIZER),
        2,
    )
    assert (
        collect_rows(write_token_files(*args))
        == collect_rows(read_token_files(spark, str(tmp_path)))
        == []
    )
    with pytest.raises(SettingsError, match="has content"):
        write_token_files(*args)


def test_manifest_offsets_are_contiguous_across_tasks(spark, tmp_path):
    parts = [(0, 0), (0, 1), (999, 0), (1000, 0), (1000, 1), (52_000, 0)]
    files = [
        (f"part-{task:07d}-{file_index:05d}.rans", 1, 10**i, 1)
        for i, (task, file_index) in enumerate(parts)
    ]
    manifest_df = create_small_df(
        spark, files, "file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
    )
    manifest_df.write.parquet(f"{tmp_path}/manifest")
    starts = [
        start
        for *_, start in sorted(collect_rows(read_token_manifest(spark, str(tmp_path))))
    ]
    assert starts == [0, 1, 11, 111, 1111, 11_111]
