"""Check each operator's report on the sample tables against pure Python references and the tokenizer libraries."""

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict
from itertools import accumulate, combinations

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from patronlens.llm import queries, tokenizer_file
from patronlens.operators.frames import create_small_df
from patronlens.scratch import materialize, get_shared_dir
from patronlens.sinks import StoredTable
from tests.llm.support import (
    as_bytes,
    assert_contiguous,
    library_ids,
    reference_connected_components,
    reference_fingerprint,
    generate_text,
    find_repeated_word_indices,
    split_words,
)
from tests.support import Stopped, collect_rows, stop_before_commit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def texts(sample_data):
    rows = (
        pq.read_table(f"{sample_data}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="module")
def pages(sample_data):
    return pq.read_table(f"{sample_data}/pages.parquet").sort_by("page_id").to_pylist()


@pytest.fixture
def report(spark, sample_data):
    """Provide a query runner that checks the leading columns' names and types and returns them as sorted rows."""

    def run_query(query, schema):
        result_df = query(spark, sample_data)
        expected_dtypes = [tuple(column.split()) for column in schema.split(",")]
        assert result_df.dtypes[: len(expected_dtypes)] == expected_dtypes
        return sorted(row[: len(expected_dtypes)] for row in collect_rows(result_df))

    return run_query


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicate_groups(report, texts):
    groups = defaultdict(list)
    for doc_id in sorted(texts, key=lambda doc_id: (-len(texts[doc_id]), doc_id)):
        groups[sha256("".join(split_words(texts[doc_id])))].append(doc_id)
    expected = [
        (member, ids[0], len(ids), member == ids[0], digest)
        for digest, ids in groups.items()
        for member in ids
    ]
    schema = "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    assert report(queries.exact_duplicate_groups, schema) == sorted(expected)


def test_document_token_counts(report, texts):
    counts = {
        doc_id: len(library_ids(queries.BYTE_TOKENIZER, text))
        for doc_id, text in texts.items()
    }
    actual = report(
        queries.document_token_counts,
        "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    )
    assert actual == [
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    ]


def test_archived_pages(report, pages):
    expected, first_page_ids = [], {}
    for page in pages:
        payload = (page["html"] or "").encode()
        record_fields = (
            ("revisit", first_page_ids[payload])
            if payload in first_page_ids
            else ("response", None)
        )
        first_page_ids.setdefault(payload, page["page_id"])
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page["page_id"], len(payload), digest, *record_fields))
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    assert report(queries.archived_pages, schema) == expected


def test_packed_documents(report, texts):
    expected = []
    for doc_id, text in texts.items():
        ids = [*library_ids(queries.BYTE_TOKENIZER, text), 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(as_bytes(ids[start:end])),
                )
            )
    piece_schema = (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )
    actual = report(
        queries.packed_documents, f"{piece_schema}, sequence_id bigint, offset bigint"
    )
    assert [row[:5] for row in actual] == expected
    n_sequences = assert_contiguous(
        [(sequence, offset, length) for *_, length, _, sequence, offset in actual], 1024
    )
    assert n_sequences <= 1.03 * sum(row[3] for row in actual) / 1024


def test_secret_findings(report, texts):
    patterns = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    expected = []
    for doc_id, text in texts.items():
        spans = []
        for kind, (pattern, group, min_length) in patterns.items():
            spans += [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_length
            ]
        serialized = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        )
        expected.append(
            (doc_id, *map(serialized.count, patterns), sha256(serialized), serialized)
        )
    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    assert report(queries.secret_findings, schema) == expected
    assert any(row[-1] for row in expected)


def test_stored_token_ids(report, texts):
    ids = [[*library_ids(queries.WORD_TOKENIZER, text), 2] for text in texts.values()]
    starts = accumulate(map(len, ids[:-1]), initial=0)
    expected = zip(
        texts, starts, map(len, ids), map(zlib.crc32, map(as_bytes, ids)), strict=True
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    assert report(queries.stored_token_ids, schema) == list(expected)


def test_quality_verdicts(report, texts):
    count_schema = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    actual = report(
        queries.quality_verdicts,
        f"doc_id bigint, {count_schema}, base_failed boolean, kept boolean",
    )
    for (_, n_words, _, _, _, n_repeat_words, base_failed, kept), text in zip(
        actual, texts.values(), strict=True
    ):
        words = split_words(text)
        assert (n_words, n_repeat_words) == (
            len(words),
            len(find_repeated_word_indices(words, 3)),
        )
        assert base_failed == (n_words < 50 or 2 * n_repeat_words > n_words)
        is_repetitive = len(
            find_repeated_word_indices(words, 10)
        ) > 0.3 * n_words or bool(find_repeated_word_indices(words, 201))
        assert kept != (base_failed or is_repetitive)


def test_sentence_piece_round_trip(report, texts):
    processor = SentencePieceProcessor(
        model_file=tokenizer_file(queries.SENTENCEPIECE_MODEL)
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(processor.decode(ids)),
        )
        for doc_id, ids in zip(
            texts, map(processor.encode, texts.values()), strict=True
        )
    ]
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert report(queries.sentence_piece_round_trip, schema) == expected


def test_near_duplicate_groups(report, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    roots = reference_connected_components(fingerprints, edges)
    actual = report(
        queries.near_duplicate_groups,
        "doc_id bigint, fingerprint string, component_id bigint",
    )
    assert edges and actual == [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]


def test_url_verdicts(report, pages):
    actual = report(
        queries.url_verdicts,
        "page_id bigint, host string, path string, rule string, verdict string",
    )
    verdicts = {rule.name: rule.verdict for rule in queries.LISTED_URL_RULES}
    for (page_id, host, path, rule, verdict), page in zip(actual, pages, strict=True):
        assert (page_id, host + path) == (
            page["page_id"],
            re.split("://|[?#]", page["url"])[1],
        )
        matching_rules = [
            name
            for name in verdicts
            if re.match(rf"([^/]*\.)?{re.escape(name)}", host + path)
        ]
        assert rule == max(matching_rules, key=len, default=None)
        assert verdict == verdicts[rule] if rule else verdict in ("allow", "block")


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = generate_text(1, 300)
    long = generate_text(2, 3000)
    # The password is a fake test value.
    secret = f"{generate_text(3, 80)} password = made-up-value end"
    texts = [
        None,
        "",
        "too short",
        "again and " * 99,
        clean,
        clean + " \n",
        long,
        long + " more",
        secret,
        generate_text(4, 60),
    ]
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = create_small_df(
        spark,
        [*rows, rows[9], (None, generate_text(5, 60), "en", "web", None)],
        DOCUMENTS_SCHEMA,
    )
    docs_df.withColumn("row_key", docs_df.lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    docs_df, ids_by_stage = queries.read_table(spark, str(tmp_path), "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, str(tmp_path))
        )
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(
            sorted(
                -1 if doc_id is None else doc_id for doc_id, *_ in collect_rows(docs_df)
            )
        )
    assert ids_by_stage == [
        [-1, 4, 5, 6, 7, 8, 9, 9],
        [-1, 5, 6, 7, 8, 9],
        [-1, 5, 6, 8, 9],
        [-1, 5, 6, 8, 9],
    ]
    masked = secret.replace("made-up-value", "[REDACTED]")
    assert collect_rows(docs_df.filter("doc_id = 8").select("text", "n_chars")) == [
        (masked, len(masked))
    ]

    packed_lengths_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    expected = {
        doc_id: len(library_ids(queries.BYTE_TOKENIZER, text)) + 1
        for doc_id, text, *_ in collect_rows(docs_df)
    }
    assert dict(collect_rows(packed_lengths_df)) == expected


def test_resume_runs_only_missing_or_stale_stages(spark, tmp_path, monkeypatch):
    def increment_id(spark, docs_df, data_dir):
        return materialize(docs_df.selectExpr("id + 1 AS id"))

    def resume_pipeline():
        corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out", "--resume"])
        tables = [StoredTable(spark, f"{tmp_path}/out/{name}") for name in stage_names]
        return [table.version for table in tables], sorted(
            collect_rows(tables[-1].read())
        )

    stage_names = ["early", "middle", "late"]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, increment_id) for name in stage_names]
    )
    spark.range(1).selectExpr("id", "0 AS _metadata").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    initial_scratch_entries = os.listdir(get_shared_dir(spark))
    with stop_before_commit("/out/middle"), pytest.raises(Stopped):
        resume_pipeline()
    assert resume_pipeline() == resume_pipeline() == ([1, 1, 1], [(3,)])

    spark.range(5, 6).write.parquet(f"{tmp_path}/documents.parquet", mode="append")
    assert resume_pipeline() == ([2, 2, 2], [(3,), (8,)])
    with stop_before_commit("/out/middle"), pytest.raises(Stopped):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert resume_pipeline() == ([3, 3, 3], [(3,), (8,)])
    assert os.listdir(get_shared_dir(spark)) == initial_scratch_entries


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_small_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
