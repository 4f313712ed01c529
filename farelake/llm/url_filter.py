"""Allow or block URLs using a curated site list, falling back to association rules mined from labelled examples.

FP-growth finds the combinations of URL tokens associated with a block label. It runs one itemset length at a
time over conditional pattern bases, because Spark's ``FPGrowth`` cannot stop at a confident itemset and would
enumerate every subset of a long URL. Itemsets with enough support and confidence become rules. Each rule is keyed
by its rarest token in an inverted index, so a URL is only checked against rules that it could match.
No Python runs on the executors.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from farelake.llm.frames import deduplicate_by_key, store, store_summary
from farelake.operators.joins import broadcast_if_small
from farelake.session import empty_dataframe

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULE_SCHEMA = "token string, tokens array<string>, confidence double"


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds that a combination of tokens must meet to become a rule.

    The blocked URLs containing it must number at least ``min_examples``, and make up at least ``min_support`` of
    all URLs and ``min_confidence`` of the URLs containing it. All counts are per URL.
    """

    min_examples: int = 10
    min_support: float = 0.002
    min_confidence: float = 0.9


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract ``host`` (ASCII-lowercased), ``path`` and ``query``. All are empty if the URL is null or lacks ``://``."""
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
        "query": query,
    }


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct alphanumeric tokens, lowercased and prefixed with their URL part, e.g. ``host:shop``."""

    def tokenize_part(name: str, part: Column) -> Column:
        tokens = regexp_extract_all(lower(part), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{name}:"), token))

    return array_distinct(
        concat(
            *(tokenize_part(name, part) for name, part in parse_url_parts(url).items())
        )
    )


def _totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("seen", "blocked")]


def _map_tokens_to_items(postings: DataFrame) -> DataFrame:
    """Map each ``token`` to its ``item``: the smallest of the tokens that occur in exactly the same URLs."""
    peer_groups = postings.groupBy("basket", "holders").agg(
        sort_array(collect_list("token")).alias("peers")
    )
    return (
        peer_groups.groupBy("peers", "holders")
        .count()
        .withColumn("token", explode("peers"))
        .withColumn("peer", explode("peers"))
        .groupBy("token", "peer", "holders")
        .agg(F.sum("count").alias("together"))
        .filter("together = holders")
        .groupBy("token")
        .agg(F.min("peer").alias("item"))
    )


def _extend_itemsets(pattern_bases: DataFrame) -> DataFrame:
    """Emit one row per item in ``rest``, appending it to ``items`` and keeping the items after it as ``rest``."""
    updated_columns = {
        "items": array_append("items", col("item")),
        "rest": F.slice("rest", col("at") + 2, size("rest")),
    }
    return (
        pattern_bases.select("*", posexplode("rest").alias("at", "item"))
        .withColumns(updated_columns)
        .drop("at", "item")
    )


def _mine_minimal_itemsets(
    paths: DataFrame, frontier: DataFrame, is_frequent: Column, is_confident: Column
) -> DataFrame:
    """Find the frequent, confident sets of two or more ``items`` that have no frequent, confident proper subset.

    A path holds the sorted items (``rest``) of a group of URLs, with their ``seen`` and ``blocked`` counts. Growth
    starts from the single items in ``frontier`` and stops at infrequent or confident itemsets. It also prunes two kinds
    that no rule can contain: itemsets with an item that excludes no ``allowed`` URL, since any superset is as confident
    without that item, and itemsets on no confident path, since a superset only covers a subset of their paths.
    """
    pattern_bases = _extend_itemsets(
        paths.withColumns(
            {"items": array().cast("array<string>"), "hopeful": is_confident}
        )
    )
    minimal_itemsets = empty_dataframe(
        paths.sparkSession, "items array<string>, seen bigint, blocked bigint"
    )
    while True:
        extended = _extend_itemsets(pattern_bases)
        itemset_counts = extended.groupBy("items").agg(
            *_totals(), bool_or("hopeful").alias("hopeful")
        )
        candidates = store_summary(
            itemset_counts.filter(is_frequent & col("hopeful"))
            .withColumn(
                "subset",
                explode(
                    transform("items", lambda item: array_except("items", array(item)))
                ),
            )
            .join(frontier.toDF("subset", "allowed"), "subset")
            .filter("seen - blocked < allowed")
            .groupBy(*minimal_itemsets.columns)
            .count()
            .filter(col("count") == size("items"))
            .drop("count"),
            "itemsets",
        )
        minimal_itemsets = minimal_itemsets.union(candidates.filter(is_confident))
        frontier = candidates.filter(~is_confident).selectExpr(
            "items", "seen - blocked AS allowed"
        )
        if frontier.isEmpty():
            return minimal_itemsets
        pattern_bases = extended.filter(size("rest") > 0).join(
            broadcast_if_small(frontier), "items", "left_semi"
        )
        pattern_bases = store(
            pattern_bases.groupBy("items", "rest", "hopeful").agg(*_totals()),
            "pattern-bases",
        )


def _expand_itemsets_to_tokens(itemsets: DataFrame, items: DataFrame) -> DataFrame:
    """Expand each itemset into every combination of ``tokens``, one per item, with the rarest as ``token``."""

    def extend_combinations(acc: Column, options: Column) -> Column:
        return flatten(
            transform(
                acc,
                lambda prefix: transform(
                    options, lambda option: array_append(prefix, option)
                ),
            )
        )

    tokens_by_item = items.groupBy("item").agg(
        collect_list(struct("seen", "token")).alias("options")
    )
    initial_combinations = array(array()).cast(
        "array<array<struct<seen: bigint, token: string>>>"
    )
    return (
        itemsets.withColumn("item", explode("items"))
        .join(tokens_by_item, "item")
        .groupBy(*itemsets.columns)
        .agg(collect_list("options").alias("choices"))
        .withColumn(
            "chosen",
            explode(aggregate("choices", initial_combinations, extend_combinations)),
        )
        .selectExpr(
            "array_min(chosen).token AS token",
            "sort_array(chosen.token) AS tokens",
            "seen",
            "blocked",
        )
    )


def mine_rules(
    examples: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Mine an inverted index of blocking rules from examples with a ``url`` and a boolean ``blocked`` label.

    Each rule has its ``tokens``, its ``confidence`` and the ``token`` it is indexed by. Rules that are supersets of
    another rule are pruned. Each row counts as one example regardless of its token count; rows without a label or
    without tokens are ignored. Tokens that always co-occur are mined as a single item.
    """
    labelled = examples.filter("blocked IS NOT NULL").select(
        tokenize_url(col("url")).alias("held"), "blocked"
    )
    count_columns = {"seen": lit(1), "blocked": col("blocked").cast("int")}
    baskets = store(
        labelled.withColumns(
            {"basket": monotonically_increasing_id(), **count_columns}
        ),
        "baskets",
    )
    example_count = baskets.filter(size("held") > 0).count()
    if example_count < max(thresholds.min_examples, 1):
        return empty_dataframe(examples.sparkSession, _RULE_SCHEMA)
    is_frequent = col("blocked") >= max(
        thresholds.min_examples, math.ceil(thresholds.min_support * example_count), 1
    )
    confidence = col("blocked") / col("seen")
    is_confident = confidence >= thresholds.min_confidence

    postings = baskets.withColumn("token", explode("held")).drop("held")
    frequent_tokens = store_summary(
        postings.groupBy("token").agg(*_totals()).filter(is_frequent), "tokens"
    )
    low_confidence_tokens = frequent_tokens.filter(~is_confident)
    postings = postings.join(
        broadcast_if_small(
            low_confidence_tokens.selectExpr("token", "seen AS holders")
        ),
        "token",
    )
    items = store_summary(
        _map_tokens_to_items(postings).join(low_confidence_tokens, "token"), "items"
    )
    representatives = items.filter("token = item")
    paths = (
        postings.join(broadcast_if_small(representatives), "token", "left_semi")
        .groupBy("basket", *count_columns)
        .agg(
            sort_array(collect_list(struct("holders", "token")))["token"].alias("rest")
        )
        .groupBy("rest")
        .agg(*_totals())
    )
    singletons = representatives.selectExpr(
        "array(item) AS items", "seen - blocked AS allowed"
    )
    multi_token_rules = _expand_itemsets_to_tokens(
        _mine_minimal_itemsets(
            store(paths, "paths"), singletons, is_frequent, is_confident
        ),
        items,
    )
    rules = (
        frequent_tokens.filter(is_confident)
        .withColumn("tokens", array("token"))
        .unionByName(multi_token_rules)
    )
    return store(
        rules.select("token", "tokens", confidence.alias("confidence")), "rules"
    )


def _match_site_list(pages: DataFrame, site_list: DataFrame) -> DataFrame:
    """For each page that matches the site list, return the longest matching ``rule`` and its verdict as ``listed``."""
    site_list = (
        site_list.select("host", "path", "verdict")
        .dropna()
        .filter(col("verdict").isin(ALLOW, BLOCK))
    )
    max_depth = (
        site_list.select(F.max(regexp_count("host", lit(r"\.")))).first()[0] or 0
    )
    domains = array_distinct(
        array(
            *(
                substring_index("host", ".", -depth - 1)
                for depth in range(max_depth + 1)
            )
        )
    )
    rule = concat("domain", "prefix")
    candidate = struct(
        length(rule),
        length("domain"),
        col("verdict").alias("listed"),
        rule.alias("rule"),
    )
    return (
        pages.select("page_id", "path", explode(domains).alias("domain"))
        .join(
            broadcast_if_small(site_list.toDF("domain", "prefix", "verdict")), "domain"
        )
        .filter(col("path").startswith(col("prefix")))
        .groupBy("page_id")
        .agg(F.max(candidate).alias("best"))
        .select("page_id", "best.rule", "best.listed")
    )


def apply_site_list(pages: DataFrame, site_list: DataFrame) -> DataFrame:
    """Return each ``page_id`` and ``url`` with its ``host``, ``path``, matching ``rule`` and verdict as ``listed``.

    An entry (``host, path, verdict``) matches URLs on its host or any subdomain whose path starts with its path. The
    longest match wins; ties go to the longer host, then to a block. ``rule`` and ``listed`` are null if none matches.
    Incomplete entries never match, ids are deduplicated with ``deduplicate_by_key``, and other columns are ignored.
    """
    parts = parse_url_parts(col("url"))
    pages = deduplicate_by_key(pages.select("page_id", "url"), "page_id", "url")
    pages = pages.withColumns({"host": parts["host"], "path": parts["path"]})
    return store(
        pages.join(_match_site_list(pages, site_list), "page_id", "left"), "listed"
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the final ``verdict`` to the result of ``apply_site_list``.

    The site list's verdict takes precedence. Otherwise a URL containing all tokens of one of the ``rules`` is
    blocked, and the highest-confidence match is returned as ``mined_rule`` and ``confidence``. All other URLs are
    allowed, including null and malformed ones.
    """
    unlisted = pages.filter("listed IS NULL").select(
        "page_id", tokenize_url(col("url")).alias("held")
    )
    matched = (
        unlisted.select("page_id", explode("held").alias("token"))
        .join(broadcast_if_small(rules), "token")
        .join(unlisted, "page_id")
        .filter(size(array_except("tokens", "held")) == 0)
        .groupBy("page_id")
        .agg(
            F.max(
                struct("confidence", concat_ws(" & ", "tokens").alias("mined_rule"))
            ).alias("best")
        )
        .select("page_id", "best.mined_rule", "best.confidence")
    )
    verdict = coalesce(
        "listed", when(col("mined_rule").isNotNull(), BLOCK).otherwise(ALLOW)
    )
    return pages.join(matched, "page_id", "left").select(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "mined_rule",
        "confidence",
    )
