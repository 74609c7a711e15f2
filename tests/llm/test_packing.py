from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.errors import SettingsError
from patronlens.llm import assemble_sequences, cut_pieces, pack_pieces, tokenizer_file
from patronlens.llm.packing_plan import (
    PackingPattern,
    best_fit_decreasing,
    fix_dominant_sets,
    plan_sequences,
)
from patronlens.llm.queries import BYTE_TOKENIZER
from patronlens.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_bytes,
    assert_contiguous,
    make_edge_case_rows,
    make_documents_df,
    library_ids,
    generate_text,
)
from tests.support import collect_rows


@cache
def fewest_sequences(lengths, capacity, rooms=()):
    """Return the minimum number of sequences needed to pack the pieces, using exhaustive search."""
    if not lengths:
        return len(rooms)
    choices = [(*rooms, capacity - lengths[0])]
    choices += [
        (*rooms[:i], free - lengths[0], *rooms[i + 1 :])
        for i, free in enumerate(rooms)
        if free >= lengths[0]
    ]
    return min(
        fewest_sequences(lengths[1:], capacity, tuple(sorted(choice)))
        for choice in choices
    )


def expand_patterns(patterns):
    return [
        list(Counter(dict(pattern.pieces)).elements())
        for pattern in patterns
        for _ in range(pattern.sequences)
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(1, 30), max_size=9) | st.lists(st.integers(7, 16), max_size=9)
)
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    fixed, remaining = fix_dominant_sets(Counter(lengths), 30)
    assert all(sum(sequence) <= 30 for sequence in expand_patterns(fixed))
    assert sum(map(Counter, expand_patterns(fixed)), remaining) == Counter(lengths)
    optimum = fewest_sequences(tuple(sorted(lengths, reverse=True)), 30)
    assert (
        len(expand_patterns(fixed))
        + fewest_sequences(tuple(sorted(remaining.elements(), reverse=True)), 30)
        == optimum
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_best_fit_matches_naive_best_fit(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 20), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    sequences = expand_patterns(best_fit_decreasing(Counter(lengths), 20))
    assert sorted(map(sum, sequences)) == sorted(bin_loads)
    assert sum(map(Counter, sequences), Counter()) == Counter(lengths)


def test_dominance_reduction_fixes_singles_pairs_and_triples():
    fixed, remaining = fix_dominant_sets(Counter([99, 70, 30, 50, 26, 22]), 100)
    assert (expand_patterns(fixed), remaining) == (
        [[99], [70, 30], [50, 26, 22]],
        Counter(),
    )


def test_plan_stays_compact_for_trillions_of_pieces():
    assert plan_sequences({600: 10**12, 424: 10**12}, 1024) == [
        PackingPattern(((600, 1), (424, 1)), 10**12)
    ]
    histogram = {length: 10**12 // (50 + length) for length in range(1, 1025)}
    plan = plan_sequences(histogram, 1024)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert len(plan) < 4 * 1024
    assert sum(pattern.sequences for pattern in plan) < 1.001 * total_tokens / 1024


def test_splits_packs_and_assembles_documents(spark):
    ids, texts = make_edge_case_rows(
        [*EDGE_CASE_TEXTS, " a" * 15, " a" * 16, " a" * 31, generate_text(1, 2000)]
    )
    expected = Counter()
    for doc_id, text in zip(ids, texts, strict=True):
        tokens = [*library_ids(BYTE_TOKENIZER, text), 2]
        for piece, end in enumerate(reversed(range(len(tokens), 0, -16))):
            start = max(end - 16, 0)
            expected[
                doc_id, piece, start, end - start, as_bytes(tokens[start:end])
            ] += 1

    pieces_df = cut_pieces(
        make_documents_df(spark, texts, ids),
        tokenizer_file(BYTE_TOKENIZER),
        16,
        end_id=2,
    )
    packed_df = materialize(pack_pieces(pieces_df, 16))
    rows = collect_rows(packed_df)
    assert Counter(row[:5] for row in rows) == expected
    n_sequences = assert_contiguous(
        [(sequence, offset, length) for _, _, _, length, _, sequence, offset in rows],
        16,
    )
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert sorted(sequences) == list(range(n_sequences))
    assert all(
        sequences[sequence][4 * offset :].startswith(piece)
        for *_, piece, sequence, offset in rows
    )


def test_handles_skewed_lengths_duplicate_rows_and_column_name_collisions(
    spark, no_broadcasts
):
    length_expr = "if(id % 3 = 0, 7, 1 + id * 7919 % 50) AS length"
    pieces_df = spark.range(0, 6000, numPartitions=12).selectExpr(
        length_expr, "1 AS offset", "2 AS rank", "3 AS row"
    )
    packed_df = pack_pieces(pieces_df, 50)
    assert packed_df.columns == ["length", "rank", "row", "sequence_id", "offset"]
    rows = collect_rows(packed_df.select("sequence_id", "offset", "length"))
    assert len(rows) == 6000
    assert assert_contiguous(rows, 50) == len(
        expand_patterns(plan_sequences(Counter(row[2] for row in rows), 50))
    )


@pytest.mark.parametrize("length", ["0", "17", "int(NULL)"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(SettingsError, match="1 pieces"):
        pack_pieces(spark.range(1).selectExpr(f"{length} AS length"), 16)


def test_handles_empty_input(spark):
    pieces_df = cut_pieces(
        make_documents_df(spark, []), tokenizer_file(BYTE_TOKENIZER), 16, end_id=2
    )
    assert collect_rows(assemble_sequences(pack_pieces(pieces_df, 16))) == []
