"""Prepare text corpora for training language models: cleaning, tokenizing, packing and archiving."""

from patronlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from patronlens.llm.packing import assemble_sequences, cut_pieces, pack_pieces
from patronlens.llm.quality import QualityRules, drop_low_quality, judge_quality
from patronlens.llm.secret_scan import SecretRule, find_secrets, mask_secrets
from patronlens.llm.sentence_pieces import decode_pieces, encode_pieces
from patronlens.llm.simhash import drop_near_duplicates, near_duplicates
from patronlens.llm.token_counts import (
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
    total_tokens,
    truncate_to_budget,
)
from patronlens.llm.token_files import read_token_files, write_token_files
from patronlens.llm.tokenizing import token_ids, tokenizer_file
from patronlens.llm.url_filter import ListedRule, judge_urls, mine_url_rules
from patronlens.llm.warc import (
    list_archives,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)

__all__ = [
    "ListedRule",
    "QualityRules",
    "SecretRule",
    "assemble_sequences",
    "cut_pieces",
    "decode_pieces",
    "drop_exact_duplicates",
    "drop_low_quality",
    "drop_near_duplicates",
    "encode_pieces",
    "exact_duplicates",
    "find_secrets",
    "judge_quality",
    "judge_urls",
    "list_archives",
    "longest_prefix_within",
    "mask_secrets",
    "mine_url_rules",
    "near_duplicates",
    "normalise_archives",
    "pack_pieces",
    "prefix_token_counts",
    "read_index",
    "read_records",
    "read_token_files",
    "token_ids",
    "tokenizer_file",
    "tokens_in_prefix",
    "total_tokens",
    "truncate_to_budget",
    "write_archives",
    "write_token_files",
]
