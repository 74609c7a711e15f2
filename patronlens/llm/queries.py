"""Queries that run each corpus operator with production settings on the tables in a folder.

Large outputs are replaced with digests so that results can be compared across runs or systems.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    reverse,
    sha2,
    size,
    transform,
)

from patronlens.llm.exact_dedup import exact_duplicates
from patronlens.llm.packing import cut_pieces, pack_pieces
from patronlens.llm.quality import judge_quality
from patronlens.llm.secret_scan import find_secrets
from patronlens.llm.sentence_pieces import encode_pieces
from patronlens.llm.simhash import near_duplicates
from patronlens.llm.texts import text_or_empty
from patronlens.llm.token_counts import (
    longest_prefix_within,
    prefix_token_counts,
    total_tokens,
)
from patronlens.llm.token_files import read_token_files, write_token_files
from patronlens.llm.tokenizing import tokenizer_file
from patronlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    judge_urls,
    match_listed_rule,
    mine_url_rules,
    extract_url_part,
)
from patronlens.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from patronlens.operators.joins import lookup_join
from patronlens.scratch import materialize, resolve_output_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
END_ID = 2

BASE_SECRET_KINDS = ("assign", "access", "hex")
BASE_REJECTIONS = ("too_short", "repeated_phrases")
LISTED_URL_RULES = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its group's canonical document and the SHA-256 of its text without whitespace."""
    groups_df = exact_duplicates(read_table(spark, folder, "documents"))
    return groups_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def document_token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the context, and how many code points fit."""
    prefix_counts = prefix_token_counts(
        "text", tokenizer_file(BYTE_TOKENIZER, tokenizers)
    )
    n_bytes = octet_length(text_or_empty("text")).cast("bigint")
    counts_df = read_table(spark, folder, "documents").select(
        "doc_id", n_bytes.alias("n_bytes"), prefix_counts.alias("counts")
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        total_tokens("counts").alias("n_tokens"),
        (total_tokens("counts") > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix_within("counts", CONTEXT_TOKENS).alias("fitting_chars"),
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, make the archives seekable, and read back each record's metadata."""
    output = resolve_output_dir(spark, output)
    archives = write_archives(
        read_table(spark, folder, "pages"), f"{output}/whole_stream"
    )
    normalise_archives(archives, f"{output}/seekable")
    records_df = read_records(read_index(spark, f"{output}/seekable"))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_documents(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into context-length sequences and return each piece's position."""
    return build_packing_layout(read_table(spark, folder, "documents"), tokenizers)


def build_packing_layout(
    documents_df: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Return the documents' packed pieces, each with the CRC-32 of its token ids."""
    pieces_df = cut_pieces(
        documents_df, tokenizer_file(BYTE_TOKENIZER, tokenizers), CONTEXT_TOKENS, END_ID
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def stored_token_ids(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read them back, replacing the token ids with their CRC-32."""
    output = resolve_output_dir(spark, output)
    documents_df = read_table(spark, folder, "documents")
    write_token_files(
        documents_df, output, tokenizer_file(WORD_TOKENIZER, tokenizers), END_ID
    )
    return (
        read_token_files(spark, output)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, whether it fails on length or repeated phrases, and whether it is kept."""
    quality_df = judge_quality(read_table(spark, folder, "documents"))
    base_failed = coalesce(
        col("rejected_for").isin(*BASE_REJECTIONS), lit(False)
    ).alias("base_failed")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_df.select(
        "doc_id",
        *count_columns,
        base_failed,
        "kept",
        "n_passage_words",
        "longest_repeat",
        "rejected_for",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest for the three base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_SECRET_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def sentence_piece_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model_path = tokenizer_file(SENTENCEPIECE_MODEL, tokenizers)
    return encode_pieces(
        read_table(spark, folder, "documents"), model_path, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicates(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL with the listed rules, falling back to rules mined from ``label_urls``."""
    pages_df = read_table(spark, folder, "pages")
    mined_rules = mine_url_rules(
        label_urls(pages_df, read_table(spark, folder, "labels"))
    )
    return judge_urls(pages_df, LISTED_URL_RULES, mined_rules)


def label_urls(pages_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Label each ``url`` with whether it should be ``blocked``, or null if unknown.

    A matching listed rule takes precedence. Otherwise the last number in the path is the page's
    ``doc_id``, and the page should be blocked if that document is labelled as toxic or low quality.
    """
    is_bad = F.max(expr("toxic = 1 OR quality = 0")).alias("is_bad")
    path = extract_url_part("url", "path")
    urls_df = pages_df.select(
        "url",
        match_listed_rule(extract_url_part("url", "host"), path, LISTED_URL_RULES)[
            "verdict"
        ].alias("verdict"),
        reverse(regexp_extract(reverse(path), r"\d+", 0))
        .try_cast("bigint")
        .alias("doc_id"),
    )
    joined_df = lookup_join(
        urls_df,
        materialize(labels_df.groupBy("doc_id").agg(is_bad)),
        ["doc_id"],
        "left",
    )
    return joined_df.select(
        "url", coalesce(col("verdict") == BLOCK, "is_bad").alias("blocked")
    )
