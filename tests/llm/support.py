"""Small test corpora and reference implementations of the corpus operators."""

from __future__ import annotations

import random
import re
import struct
from collections import Counter, defaultdict
from functools import cache

import xxhash
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronlens.llm import tokenizer_file
from patronlens.operators.frames import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "word",
    "  two   words \n\n",
    "It's what we'll do, isn't it?  They'VE 12,345.6 more...",
    "naïve Éclair à la crème\u00a0brûlée\u2003 ×, ÷. ǅ İstanbul ΣΑΣ e\u0301.",
    "日本語\u3000のテキスト 😀👩\u200d👩\u200d👧 \u0085 end",
    "a<|endoftext|>b <|startoftext|> <|endoftext| <s></s>",
    "\x00nul\x1c \x7f ▁marker ▁▁ \ufffd",
    "line\r\nline\r\n\r\nline",
    "x" * 3000,
]

FRAGMENTS = [
    *" \n\t\r'.,;:!?-<|>0\u00a0\u2003\u3000\u0085\u0301▁×éÉßÿǅİ日。…😀",
    *(
        "  ",
        "\n\n",
        "'ll",
        "'re",
        "'s",
        "l",
        "the",
        "The",
        "ing",
        "tion",
        "123",
        "<|endoftext|>",
    ),
]
edge_case_texts_strategy = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
    max_size=6,
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "run digest best kept row row_key fingerprint root key salt profile spans ids length order words".split()


def make_documents_df(spark, texts, ids=None, partitions=3):
    """Build a documents DataFrame with extra columns that collide with the operators' internal names."""
    rows = list(zip(ids or range(len(texts)), texts, strict=True))
    df = create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )
    return df.selectExpr("*", *[f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS])


def make_edge_case_rows(texts):
    """Return IDs and texts, adding a duplicate row, a duplicate ID and two rows with null IDs."""
    return [*range(len(texts)), 4, 4, None, None], [
        *texts,
        texts[4],
        "same id",
        "no id",
        texts[5],
    ]


def generate_text(seed, n_words):
    rng = random.Random(seed)
    syllables = ["th", "er", "on", "an", "re", "ing", "tion", "ble", "é", "ou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_file(name))


def library_ids(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def as_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def nulls_last(value):
    return value is None, value or 0


def reference_fingerprint(text, shingle_size=4):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size, 0) + 1)
        if words
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours, roots = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def find_repeated_word_indices(words, ngram_size):
    """Return the indices of words covered by an n-gram that occurs more than once."""
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def assert_contiguous(placements, capacity):
    """Assert that (sequence_id, offset, length) rows fill each sequence contiguously from 0, within capacity.

    Returns the number of sequences.
    """
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
