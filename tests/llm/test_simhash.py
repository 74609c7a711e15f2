import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pytest

from patronlens.errors import SettingsError
from patronlens.llm import drop_near_duplicates, hamming, near_duplicates
from patronlens.llm.components import connected_components
from patronlens.llm.golay import (
    SEGMENTS,
    decoding_table,
    explode_fuzzy_keys,
    explode_key_prefixes,
)
from patronlens.llm.hamming import group_fingerprints
from patronlens.operators.frames import create_small_df
from patronlens.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_documents_df,
    nulls_last,
    reference_connected_components,
    reference_fingerprint,
    generate_text,
)
from tests.support import collect_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def make_fingerprints_df(spark, values):
    return create_small_df(spark, [(value,) for value in values], "fingerprint bigint")


def brute_force_groups(values, max_distance=4):
    return reference_connected_components(
        values,
        [
            pair
            for pair in combinations(set(values), 2)
            if distance(*pair) <= max_distance
        ],
    )


def test_golay_code_is_perfect_and_yields_one_or_six_indices():
    assert [syndrome for syndrome, _ in decoding_table()] == list(range(2048))
    assert Counter(len(corrections) for _, corrections in decoding_table()) == {
        1: 1 + 23 + 253,
        6: 1771,
    }


def test_similar_fingerprints_share_key_for_any_bit_error_distribution(spark):
    rng, pairs = random.Random(1), []
    for errors in product(range(5), repeat=3):
        for _ in range(25 * (sum(errors) <= 4)):
            flipped = [
                rng.sample(range(low, low + width), n)
                for (low, width), n in zip(SEGMENTS, errors, strict=True)
            ]
            value = rng.getrandbits(64)
            pairs.append(
                (
                    to_signed_int64(value),
                    to_signed_int64(
                        value ^ sum(1 << bit for bits in flipped for bit in bits)
                    ),
                )
            )
    keys = defaultdict(set)
    for key, value in collect_rows(
        explode_fuzzy_keys(
            make_fingerprints_df(spark, {*sum(pairs, ())}), "fingerprint"
        )
    ):
        keys[value].add(key)
    assert all(keys[left] & keys[right] for left, right in pairs)
    unrelated_key_counts = Counter(key for left, _ in pairs for key in keys[left])
    assert unrelated_key_counts.total() - len(unrelated_key_counts) < 30


def test_similar_fingerprints_share_key_with_bit_errors_in_every_segment(spark):
    rng, pairs = random.Random(5), []
    for bits in product(*[range(low, low + width) for low, width in SEGMENTS]):
        value = rng.getrandbits(64)
        pairs.append(
            (
                to_signed_int64(value),
                to_signed_int64(
                    value ^ sum(1 << bit for bit in {*bits, rng.randrange(64)})
                ),
            )
        )
    pairs_df = create_small_df(spark, pairs, "one bigint, other bigint")
    shared_keys_df = explode_fuzzy_keys(pairs_df, "one").intersect(
        explode_fuzzy_keys(pairs_df, "other")
    )
    assert shared_keys_df.drop("key").distinct().count() == len(pairs)


def test_unrelated_fingerprints_have_low_key_fanout_and_collision_rate(spark):
    count = 20_000
    buckets_df = (
        explode_fuzzy_keys(
            spark.range(count).selectExpr("xxhash64(id) AS value"), "value"
        )
        .groupBy("key")
        .count()
    )
    n_keys, n_collisions = buckets_df.selectExpr(
        "sum(count)", "sum(count * (count - 1))"
    ).first()
    assert n_keys / count < 120
    assert n_collisions / (count * (count - 1)) < 1e-6


@pytest.mark.parametrize(("part_size", "most"), [(1000, 4), (5, 4), (5, 2)])
def test_fingerprint_groups_match_brute_force_with_and_without_tiling(
    spark, no_broadcasts, part_size, most
):
    rng = random.Random(2)
    values = {0, -1, 2**63 - 1, -(2**63)}
    for size, n_variable_bits in [(150, 16), (60, 24), (20, 64)]:
        centre, bits = rng.getrandbits(64), rng.sample(range(64), n_variable_bits)
        flip_masks = [
            sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))
            for _ in range(size)
        ]
        values |= {to_signed_int64(centre ^ mask) for mask in flip_masks}
    grouped_df = group_fingerprints(
        make_fingerprints_df(spark, values), most, part_size
    )
    assert sorted(collect_rows(grouped_df)) == sorted(
        brute_force_groups(values, most).items()
    )


def test_dense_group_does_not_emit_all_pairs(spark, monkeypatch):
    edge_counts = []

    def record_edge_count(edges_df):
        edges_df = materialize(edges_df)
        edge_counts.append(edges_df.count())
        return connected_components(edges_df)

    monkeypatch.setattr(hamming, "connected_components", record_edge_count)
    # Each of these fingerprints is within Hamming distance 4 of 561 others.
    grouped_df = group_fingerprints(
        spark.range(2048).selectExpr("id AS fingerprint"), part_size=200
    )
    assert collect_rows(grouped_df.groupBy("root").count()) == [(0, 2048)]
    assert sum(edge_counts) < 8 * 2048


def test_shuffles_key_prefixes_instead_of_full_keys(spark, monkeypatch):
    plans = []

    def record_plan(edges_df):
        plans.append(edges_df._jdf.queryExecution().executedPlan().toString())
        return connected_components(edges_df)

    monkeypatch.setattr(hamming, "connected_components", record_plan)
    df = spark.range(300).selectExpr("xxhash64(id) AS fingerprint")
    group_fingerprints(df)
    assert re.findall(r"Exchange hashpartitioning\((\w+)", "".join(plans)) == [
        "node",
        "stem",
        "fingerprint",
    ]
    assert (
        5 * explode_key_prefixes(df, "fingerprint").count()
        < explode_fuzzy_keys(df, "fingerprint").count()
    )


def test_splits_skewed_prefix_of_small_buckets_without_losing_edges(spark):
    # All fingerprints share the lowest segment; in the remaining bits, only the two values of each pair are similar.
    rng, values = random.Random(4), []
    for _ in range(500):
        value = rng.getrandbits(42) << 22
        values += [
            to_signed_int64(value),
            to_signed_int64(
                value ^ sum(1 << bit for bit in rng.sample(range(22, 64), 4))
            ),
        ]
    df = make_fingerprints_df(spark, values)
    part_size = 100
    assert (
        max(
            count
            for _, count in collect_rows(
                explode_fuzzy_keys(df, "fingerprint").groupBy("key").count()
            )
        )
        < part_size
    )
    assert hamming._find_skewed_buckets(df, part_size).count() == 1
    assert dict(
        collect_rows(group_fingerprints(df, part_size=part_size))
    ) == brute_force_groups(values)


def test_connected_components_across_multiple_tasks_and_iterations(spark):
    rng = random.Random(3)
    path = rng.sample(range(-100, 100), 40)
    edges = [
        *pairwise(path),
        *[(500, leaf) for leaf in range(400, 440)],
        (900, 901),
        (901, 900),
        (7000, 7000),
    ]
    result_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), links_per_task=25
    )
    roots = reference_connected_components({*sum(edges, ())}, edges)
    assert sorted(collect_rows(result_df)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus of edge-case rows, a very long text, and a chain of cumulative single-word edits."""
    words = generate_text(1, 400).split()
    edited_texts = []
    for step in range(30):
        words[step * 13] = f"edit{step}"
        edited_texts.append(" ".join(words))
    ids, texts = make_edge_case_rows(
        [
            *EDGE_CASE_TEXTS,
            "WORD",
            "ÉCLAIR",
            "éclair",
            "a b c d e",
            generate_text(2, 60_000),
            *edited_texts,
        ]
    )
    fingerprints = [to_signed_int64(reference_fingerprint(text)) for text in texts]
    roots = brute_force_groups(fingerprints)
    members = defaultdict(list)
    for doc_id, value in zip(ids, fingerprints, strict=True):
        members[roots[value]].append(doc_id)
    assert any(distance(value, root) > 4 for value, root in roots.items())
    return (
        ids,
        texts,
        fingerprints,
        [min(members[roots[value]], key=nulls_last) for value in fingerprints],
        members,
    )


def test_near_duplicate_groups_match_brute_force(spark, no_broadcasts, corpus):
    ids, texts, fingerprints, component_ids, _ = corpus
    result_df = near_duplicates(make_documents_df(spark, texts, ids))
    assert Counter(collect_rows(result_df)) == Counter(
        zip(ids, fingerprints, component_ids, strict=True)
    )


def test_deduplication_keeps_one_full_row_per_group(spark, corpus):
    ids, texts, _, _, members = corpus
    docs_df = make_documents_df(spark, texts, ids)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row[0] for row in collect_rows(deduped_df)) == Counter(
        min(ids, key=nulls_last) for ids in members.values()
    )


def test_output_includes_blank_texts_null_ids_and_duplicate_rows(spark):
    texts = [None, " ", "one two", "one two", "three", "four"]
    result_df = near_duplicates(
        make_documents_df(spark, texts, [5, None, 7, 7, 7, None])
    )
    expected = [(5, 5), (None, 5), (7, 7), (7, 7), (7, 7), (None, None)]
    assert Counter(collect_rows(result_df.drop("fingerprint"))) == Counter(expected)


def test_handles_empty_input(spark):
    assert collect_rows(near_duplicates(make_documents_df(spark, []))) == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(SettingsError, match="max_distance"):
        group_fingerprints(make_fingerprints_df(spark, [1]), 5)
