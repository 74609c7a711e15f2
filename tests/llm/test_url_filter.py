"""Tests for URL filtering and rule mining. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from patronlens.llm import ListedRule, judge_urls, mine_url_rules
from patronlens.llm.queries import LISTED_URL_RULES
from patronlens.operators.frames import create_small_df
from tests.llm.support import physical_plan
from tests.support import collect_rows


def make_pages_df(spark, urls, ids=None):
    pages_df = create_small_df(
        spark,
        list(zip(ids or range(len(urls)), urls, strict=True)),
        "page_id bigint, url string",
    )
    return pages_df.selectExpr(
        "*", "1 AS host", "2 AS words", "3 AS rule", "4 AS count"
    )


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "url string, blocked boolean")


def generate_labelled_urls(seed, count):
    """Yield (url, blocked) pairs with 2% label noise. Apart from one host, no single token implies a block."""
    rng = random.Random(seed)
    for _ in range(count):
        prefix = rng.choice(["free", "daily", "city"])
        suffix = rng.choice(["bets", "news", "maps"])
        site = "casino" if rng.random() < 0.05 else f"{prefix}-{suffix}"
        section = rng.choice(["win", "about", "shop"])
        is_blocked = site in ("casino", "free-bets") or (
            site.endswith("maps") and section == "win"
        )
        yield f"https://{site}.example/{section}/{rng.randrange(999)}", is_blocked != (
            rng.random() < 0.02
        )


def reference_rules(rows, min_count, min_confidence):
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in rows:
        host, path = url.removeprefix("https://").split("/", 1)
        tokens = [f"host:{word}" for word in re.findall("[a-z]+", host)] + [
            f"path:{path.partition('/')[0]}"
        ]
        itemsets = [
            frozenset(itemset)
            for size in range(1, 5)
            for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    rules = {
        itemset
        for itemset, count in blocked_counts.items()
        if count >= min_count and count / total_counts[itemset] >= min_confidence
    }
    minimal_rules = [rule for rule in rules if not any(other < rule for other in rules)]
    return {
        rule: pytest.approx(
            (
                blocked_counts[rule] / len(rows),
                blocked_counts[rule] / total_counts[rule],
            )
        )
        for rule in minimal_rules
    }


def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(
    spark, no_broadcasts
):
    train_rows = list(generate_labelled_urls(1, 3000))
    holdout_rows = list(generate_labelled_urls(2, 1000))
    rules_df = mine_url_rules(
        make_labelled_df(spark, [*train_rows, ("https://casino.example/", None)]),
        min_support=0.01,
    )
    actual = {
        frozenset(tokens): (support, confidence)
        for tokens, _, support, confidence in collect_rows(rules_df)
    }
    assert actual == reference_rules(train_rows, 30, 0.9)
    assert sorted(map(sorted, actual)) == [
        ["host:bets", "host:free"],
        ["host:casino"],
        ["host:maps", "path:win"],
    ]

    urls = [url for url, _ in holdout_rows] + ["https://casino.example/help"]
    verdicts_df = judge_urls(
        make_pages_df(spark, urls),
        [ListedRule("allow", "casino.example", "/help")],
        rules_df,
    )
    *verdicts, allowlisted_verdict = [
        verdict
        for _, verdict in sorted(collect_rows(verdicts_df.select("page_id", "verdict")))
    ]
    assert (
        sum(
            (verdict == "block") == label
            for verdict, (_, label) in zip(verdicts, holdout_rows, strict=True)
        )
        > 960
    )
    assert allowlisted_verdict == "allow"
    assert "Python" not in physical_plan(verdicts_df)


@pytest.mark.parametrize("rule_tokens", [1, 2, 3])
def test_mines_long_overlapping_urls_without_truncation(spark, rule_tokens):
    """Each URL contains about 32 of 36 tokens, which produces billions of frequent itemsets."""
    rng = random.Random(3)
    word_probs = {f"w{i:02d}": 0.97 for i in range(30)} | dict.fromkeys("abcxyz", 0.5)
    samples = [
        [word for word, prob in word_probs.items() if rng.random() < prob]
        for _ in range(300)
    ]
    labels = [
        {"a", "z"} <= {*words} or {"b", "c", "y"} <= {*words} for words in samples
    ]
    total_counts = Counter()
    blocked_counts = Counter()
    for words, is_blocked in zip(samples, labels, strict=True):
        tokens = [f"path:{word}" for word in words]
        itemsets = [
            frozenset(itemset)
            for size in range(rule_tokens)
            for itemset in combinations(tokens, size + 1)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    rules = {
        itemset
        for itemset, count in blocked_counts.items()
        if count >= 10 and count == total_counts[itemset]
    }
    expected = {
        rule: (blocked_counts[rule] / 300, 1)
        for rule in rules
        if not any(other < rule for other in rules)
    }

    rows = [
        ("file:///" + "/".join(words), is_blocked)
        for words, is_blocked in zip(samples, labels, strict=True)
    ]
    rules_df = mine_url_rules(
        make_labelled_df(spark, rows), min_confidence=1, rule_tokens=rule_tokens
    )
    assert {
        frozenset(tokens): tuple(metrics)
        for tokens, _, *metrics in collect_rows(rules_df)
    } == expected
    assert len(expected) == rule_tokens - 1


def test_frequent_url_with_many_tokens_yields_single_rule(spark, no_broadcasts):
    frequent_url = "http://spam.example/" + "/".join(f"word{i}" for i in range(20_000))
    rules_df = mine_url_rules(
        make_labelled_df(
            spark,
            [(frequent_url, True)] * 50
            + [("http://fine.example/", False), (None, False)] * 50,
        )
    )
    assert [
        (len(tokens), *metrics) for tokens, _, *metrics in collect_rows(rules_df)
    ] == [(20_001, 1 / 3, 1)]
    assert collect_rows(
        judge_urls(make_pages_df(spark, [frequent_url]), [], rules_df).select("verdict")
    ) == [("block",)]


def test_longest_matching_listed_rule_takes_precedence(spark):
    long_path = "/en/" + "x/" * 50_000
    cases = {
        "http://WWW.Example.COM/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://net/es/\n://org#/fr/": ("net", "/es/\n://org", "net/es/", "block"),
        "http://É.net/fr/": ("É.net", "/fr/", "net/fr/", "block"),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = [*cases, "", ""]
    ids = [*range(len(cases)), None, None]
    empty_rules_df = mine_url_rules(make_labelled_df(spark, []))
    verdicts_df = judge_urls(
        make_pages_df(spark, urls, ids), LISTED_URL_RULES, empty_rules_df
    ).drop("mined_tokens", "confidence")
    assert Counter(collect_rows(verdicts_df)) == Counter(
        (page_id, *cases[url]) for page_id, url in zip(ids, urls, strict=True)
    )


def test_handles_no_blocked_urls_and_empty_input(spark):
    rules_df = mine_url_rules(
        make_labelled_df(spark, [("http://fine.example/", False)] * 20)
    )
    assert (
        collect_rows(rules_df)
        == collect_rows(judge_urls(make_pages_df(spark, []), [], rules_df))
        == []
    )
