"""Classify URLs by allowlist and blocklist rules, falling back to association rules mined from labelled URLs.

Spark's FP-growth finds frequent token itemsets among the blocked URLs. An inverted index then counts each
itemset across all labelled URLs, and those with enough support and confidence become rules. The same kind
of index matches the rules against new URLs. Everything except FP-growth uses built-in Spark SQL functions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_sort,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    forall,
    greatest,
    isnull,
    least,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from patronlens.errors import SettingsError
from patronlens.functions.columns import alias_columns
from patronlens.operators.frames import get_parallelism, create_small_df
from patronlens.operators.joins import lookup_join
from patronlens.scratch import materialize

ALLOW, BLOCK = "allow", "block"
ITEMS_PER_RUN = 3

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_URL_PART_GROUPS = {"host": 1, "path": 2, "query": 3}
_MINED_RULE_SCHEMA = (
    "tokens array<string>, anchor string, support double, confidence double"
)


@dataclass(frozen=True)
class ListedRule:
    """A ``verdict`` for a lower-case ``host`` and all its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise SettingsError("verdict", f"must be '{ALLOW}' or '{BLOCK}'")

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_url_part(url: Column | str, part: str) -> Column:
    """Extract the ``host`` (ASCII lower-cased), ``path`` or ``query``; empty if the URL is null or lacks ``://``."""
    text = coalesce(regexp_extract(url, _URL_PATTERN, _URL_PART_GROUPS[part]), lit(""))
    return (
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
        if part == "host"
        else text
    )


def extract_url_tokens(url: Column | str) -> Column:
    """Extract a URL's distinct lower-case tokens, such as ``host:casino`` or ``path:en``, excluding numbers."""

    def tokenize_part(part: str) -> Column:
        terms = regexp_extract_all(
            lower(extract_url_part(url, part)), lit(r"[\p{L}\p{N}]+"), 0
        )
        words = F.filter(terms, lambda term: term.rlike(r"\p{L}"))
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_sort(array_distinct(concat(*map(tokenize_part, _URL_PART_GROUPS))))


def match_listed_rule(
    host: Column, path: Column, rules: Sequence[ListedRule]
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. List order breaks ties."""
    cases = []
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        cases.append(
            when(
                is_match,
                struct(
                    lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
                ),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))


def mine_url_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.9,
    min_urls: int = 10,
    rule_tokens: int = 3,
) -> DataFrame:
    """Mine all minimal sets of up to ``rule_tokens`` tokens in ``url`` that predict the ``blocked`` label.

    A rule's ``support`` is the fraction of all labelled rows that contain its ``tokens`` and are blocked.
    Its ``confidence`` is the fraction of rows containing its tokens that are blocked. Both must meet their
    threshold, at least ``min_urls`` rows must support the rule, and no proper subset may itself be a rule.
    Tokens that always co-occur count as one. ``anchor`` is the rule's rarest token. All tokens of every URL
    are used. Rows with a null label are skipped, duplicate rows all count, and empty input yields no rules.
    """
    if rule_tokens < 1:
        raise SettingsError("rule_tokens", "must be at least 1")
    by_tokens = labelled.filter("blocked IS NOT NULL").groupBy(
        extract_url_tokens("url").alias("tokens")
    )
    examples = by_tokens.agg(
        count("*").alias("urls"), count_if("blocked").alias("blocked_urls")
    )
    examples = materialize(
        examples.withColumn("example", monotonically_increasing_id())
    )
    (total,) = examples.agg(F.sum("urls")).first()
    min_count = max(1, min_urls, math.ceil(min_support * (total or 0) - 1e-9))
    if min_count > (total or 0):
        return create_small_df(labelled.sparkSession, [], _MINED_RULE_SCHEMA)

    n_blocked = col("blocked_urls")
    metrics = {"support": n_blocked / total, "confidence": n_blocked / col("urls")}
    is_rule = (n_blocked >= min_count) & (metrics["confidence"] >= min_confidence)
    occurrences = examples.withColumn("token", explode("tokens")).drop("tokens")
    items = materialize(_find_frequent_items(occurrences, min_count))
    # An item that is a rule by itself cannot be part of another minimal rule.
    baskets = materialize(_build_baskets(occurrences, items.filter(~is_rule)))
    itemsets = _count_itemset_support(
        _mine_candidate_itemsets(baskets, min_count, rule_tokens), baskets
    )
    singletons = items.selectExpr("array(item) AS antecedent", "urls", "blocked_urls")
    rules = (
        singletons.unionByName(itemsets)
        .filter(is_rule)
        .select("antecedent", *alias_columns(metrics))
    )
    return materialize(
        _prune_redundant_rules(
            materialize(_expand_items_to_tokens(materialize(rules), items))
        )
    )


def judge_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, listed ``rule``, ``verdict`` and best mined rule.

    A matching listed rule takes precedence. Otherwise a URL is blocked if it contains all tokens of a mined
    rule, reported as ``mined_tokens`` with its ``confidence``. All other URLs, including null or malformed
    ones, are allowed. Duplicate rows are kept, other columns are ignored, and empty input yields no rows.
    """
    urls = pages.select(
        col(id_column).alias("page_id"),
        extract_url_part(url_column, "host").alias("host"),
        extract_url_part(url_column, "path").alias("path"),
        extract_url_tokens(url_column).alias("tokens"),
    )
    urls = materialize(_with_set_id(urls))
    token_sets = materialize(urls.groupBy("set_id", "tokens").count())
    best_rule = F.max(struct("rule.confidence", "rule.support", "rule.tokens")).alias(
        "mined"
    )
    matched_sets = materialize(
        _matches(token_sets, mined_rules).groupBy("set_id", "count").agg(best_rule)
    )
    joined = lookup_join(
        urls.drop("tokens"), matched_sets, ["set_id"], "left", key_size="count"
    )
    listed_rule = match_listed_rule(col("host"), col("path"), listed_rules)
    return joined.withColumn("listed", listed_rule).select(
        "page_id",
        "host",
        "path",
        col("listed.name").alias("rule"),
        coalesce("listed.verdict", when(isnull("mined"), ALLOW).otherwise(BLOCK)).alias(
            "verdict"
        ),
        array_join("mined.tokens", " ").alias("mined_tokens"),
        "mined.confidence",
    )


def _sum_url_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("urls", "blocked_urls")]


def _find_frequent_items(occurrences: DataFrame, min_count: int) -> DataFrame:
    """Find the ``tokens`` in at least ``min_count`` blocked URLs, keyed by an ``item`` that sorts rarest first.

    Tokens that always co-occur share an item. Otherwise one frequent URL with n tokens would yield n rules.
    """
    tokens = occurrences.groupBy("token").agg(
        *_sum_url_counts(), bit_xor(xxhash64("example")).alias("company")
    )
    frequent = tokens.filter(col("blocked_urls") >= min_count).groupBy(
        "urls", "blocked_urls", "company"
    )
    groups = frequent.agg(sort_array(collect_list("token")).alias("tokens"))
    return groups.selectExpr(
        "format_string('%016x %s', urls, tokens[0]) AS item",
        "tokens",
        "urls",
        "blocked_urls",
    )


def _build_baskets(occurrences: DataFrame, items: DataFrame) -> DataFrame:
    """Count the URLs for each distinct basket of two or more ``items``, with items sorted most frequent first."""
    joined = lookup_join(
        occurrences, items.select(explode("tokens").alias("token"), "item"), ["token"]
    )
    basket = sort_array(collect_set("item"), asc=False).alias("items")
    by_example = joined.groupBy("example", "urls", "blocked_urls").agg(basket)
    return by_example.filter("size(items) > 1").groupBy("items").agg(*_sum_url_counts())


def _mine_candidate_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Find every ``antecedent`` of two to ``max_size`` items that occurs in at least ``min_count`` blocked URLs.

    The result may also include less frequent itemsets.
    """
    tiles = _tile_baskets(baskets.filter("blocked_urls > 0"), max_size).groupBy("items")
    transactions = materialize(
        _replicate_transactions(
            tiles.agg(least(F.sum("blocked_urls"), lit(min_count)).alias("copies"))
        )
    )
    n_transactions = transactions.count()
    if n_transactions < min_count:
        return create_small_df(baskets.sparkSession, [], "antecedent array<string>")
    miner = FPGrowth(
        minSupport=(min_count - 0.5) / n_transactions,
        numPartitions=get_parallelism(baskets.sparkSession),
    )
    itemsets = miner.fit(transactions).freqItemsets.filter(
        size("items").between(2, max_size)
    )
    return materialize(itemsets.select(array_sort("items").alias("antecedent")))


def _tile_baskets(baskets: DataFrame, max_size: int) -> DataFrame:
    """Split each basket into runs of ``ITEMS_PER_RUN`` items and emit a tile per combination of ``max_size`` runs.

    FP-growth enumerates all 2**n subsets of a frequent itemset of size n. Tiling bounds n while ensuring
    that any ``max_size`` items of a basket co-occur in at least one tile. A short basket is a single tile.
    """
    n_runs = greatest(ceil(size("items") / ITEMS_PER_RUN).cast("int"), lit(max_size))
    tiles = baskets.withColumns({"run": lit(-1), "tile": F.slice("items", 1, 0)})
    for remaining_runs in range(max_size, 0, -1):
        # Repartition to distribute the many tiles of a long basket across tasks.
        repartitioned = tiles.repartition(
            get_parallelism(baskets.sparkSession), "items", "tile"
        )
        exploded = repartitioned.withColumn(
            "run", explode(sequence(col("run") + 1, n_runs - remaining_runs))
        )
        tiles = exploded.withColumn(
            "tile",
            concat(
                "tile", F.slice("items", col("run") * ITEMS_PER_RUN + 1, ITEMS_PER_RUN)
            ),
        )
    return tiles.select(col("tile").alias("items"), "blocked_urls")


def _replicate_transactions(tiles: DataFrame, batch_size: int = 10_000) -> DataFrame:
    """Repeat each row's ``items`` ``copies`` times, since FP-growth does not support weights.

    Large counts are split into batches and distributed across tasks.
    """
    batches = tiles.withColumn(
        "first", explode(sequence(lit(1), "copies", lit(batch_size)))
    )
    copy_indices = sequence("first", least("copies", col("first") + batch_size - 1))
    repartitioned = batches.repartition(
        get_parallelism(tiles.sparkSession), "items", "first"
    )
    return repartitioned.withColumn("copy", explode(copy_indices)).select("items")


def _count_itemset_support(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Compute exact URL counts for each ``antecedent``, using an inverted index keyed by its rarest item."""
    index = itemsets.withColumn("anchor", array_min("antecedent"))
    candidates = lookup_join(
        baskets.withColumn("anchor", explode("items")), index, ["anchor"]
    )
    is_subset = forall("antecedent", lambda item: array_contains("items", item))
    return candidates.filter(is_subset).groupBy("antecedent").agg(*_sum_url_counts())


def _expand_items_to_tokens(rules: DataFrame, items: DataFrame) -> DataFrame:
    by_item = lookup_join(
        rules.withColumn("item", explode("antecedent")), items, ["item"]
    )
    expanded = by_item.groupBy(*rules.columns).agg(
        array_sort(flatten(collect_list("tokens"))).alias("tokens"),
        min_by(col("tokens")[0], "item").alias("anchor"),
    )
    return expanded.select("tokens", "anchor", "support", "confidence")


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    supersets = _matches(_with_set_id(rules.select("tokens")), rules).filter(
        "size(rule.tokens) < size(tokens)"
    )
    return rules.join(supersets.select("tokens").distinct(), "tokens", "left_anti")


def _with_set_id(df: DataFrame) -> DataFrame:
    return df.withColumn("set_id", unhex(sha2(array_join("tokens", " "), 256)))


def _matches(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each distinct token set to every ``rule`` that is a subset of its ``tokens``.

    The inverted index keys each rule by its rarest token only, so common tokens produce few candidates.
    """
    index = rules.select(
        "anchor", struct("tokens", "support", "confidence").alias("rule")
    )
    candidates = lookup_join(
        token_sets.select("set_id", explode("tokens").alias("anchor")),
        index,
        ["anchor"],
    )
    return candidates.join(token_sets, "set_id").filter(
        size(array_except("rule.tokens", "tokens")) == 0
    )
