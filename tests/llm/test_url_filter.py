"""Tests for site list matching and rule mining against pure-Python references. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from farelake.llm.jobs import SITE_LIST, url_verdicts
from farelake.llm.url_filter import (
    RuleThresholds,
    apply_site_list,
    apply_rules,
    mine_rules,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import sample_rows, with_clashing_columns


def reference_blocklist_match(url: str | None) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_entries = [
        (site + prefix, verdict)
        for site, prefix, verdict in SITE_LIST
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_entries, key=lambda entry: len(entry[0]), default=(None, None)),
    )


def listed(spark, rows, entries=SITE_LIST):
    pages_df = with_clashing_columns(
        spark.createDataFrame(list(rows), "page_id long, url string")
    )
    return apply_site_list(
        pages_df,
        spark.createDataFrame(
            list(entries), "host string, path string, verdict string"
        ),
    )


def labelled_urls(count: int, seed: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs with 2% label noise.

    The "casino" host is blocked. The "free" host and "pills" path are blocked only in combination.
    """
    rng, rows = random.Random(seed), []
    for _ in range(count):
        site = rng.choice(["free", "news", "shop", "casino"])
        topic = rng.choice(["pills", "books", "maps", "tea"])
        blocked = site == "casino" or (site, topic) == ("free", "pills")
        rows.append(
            (
                f"http://{site}.test/{topic}/{rng.randrange(10**9)}",
                blocked != (rng.random() < 0.02),
            )
        )
    return rows


def examples(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "url string, blocked boolean")
    )


def test_verdicts_match_reference_on_sample_pages(spark, sample_dir):
    expected = {
        row["page_id"]: reference_blocklist_match(row["url"])
        for row in sample_rows(sample_dir, "pages")
    }
    rows = url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(expected)
    for row in rows:
        host, path, rule, verdict = expected[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (verdict or ("block" if row.mined_rule else "allow"))


def test_site_list_handles_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "x://com/",
            "x://com",
            "x://.com/",
            "x://telecom/",
            "x://a.com:80/",
        ),
        *(
            "x://WWW.Example.COM/en/1",
            "x://awww.example.com/en/",
            "x://example.com/EN/",
            "x://example.com/en",
        ),
        *(
            "x://É.net/es/\n?q#f",
            "x://net?/es/",
            "x://net#/es/",
            "a?b=x://net/fr/y://com/",
        ),
        f"x://{'a.' * 50_000}net/fr/",
    ]
    result_df = listed(
        spark,
        [*enumerate(urls), (4, urls[4]), (None, urls[4])],
        [*SITE_LIST, (None, "/", "block")],
    )
    expected = [
        (page_id, *reference_blocklist_match(url)) for page_id, url in enumerate(urls)
    ]
    assert_same_rows(
        result_df.select("page_id", "host", "path", "rule", "listed"), expected
    )


def test_mines_minimal_itemsets_meeting_support_and_confidence(spark):
    rows = labelled_urls(800, 1)
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in rows:
        site, topic = re.match(r"http://(\w+)\.test/(\w+)", url).groups()
        tokens = sorted([f"host:{site}", "host:test", f"path:{topic}"])
        for itemset in (
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ):
            total_counts[itemset] += 1
            blocked_counts[itemset] += is_blocked
    rules = {
        itemset
        for itemset in total_counts
        if blocked_counts[itemset] >= 10
        and blocked_counts[itemset] >= 0.9 * total_counts[itemset]
    }
    minimal_rules = [
        rule for rule in rules if rules.isdisjoint(combinations(rule, len(rule) - 1))
    ]
    mined_rules = mine_rules(
        examples(spark, [*rows, (None, True), ("no scheme", True), (rows[0][0], None)])
    ).collect()
    confidences = {
        rule: blocked_counts[rule] / total_counts[rule] for rule in minimal_rules
    }
    assert {tuple(row.tokens): row.confidence for row in mined_rules} == confidences
    assert sorted(minimal_rules) == [("host:casino",), ("host:free", "path:pills")]


def test_rules_classify_unseen_urls_and_site_list_takes_precedence(spark):
    holdout = labelled_urls(300, 2)
    urls = [*(url for url, _ in holdout), "http://casino.com/", None]
    classified_df = apply_rules(
        listed(spark, enumerate(urls)),
        mine_rules(examples(spark, labelled_urls(800, 1))),
    )
    verdicts = [row.verdict for row in classified_df.orderBy("page_id").collect()]
    assert sum(
        (verdict == "block") == blocked
        for verdict, (_, blocked) in zip(verdicts, holdout)
    ) > 0.95 * len(holdout)
    assert verdicts[len(holdout) :] == ["allow", "allow"]


def test_mines_frequent_url_with_many_tokens(spark):
    url = "http://spam.test/" + "/".join(f"word{index}" for index in range(200))
    rules_df = mine_rules(examples(spark, [(url, True)] * 30))
    assert rules_df.count() == 202


def slug(prefix: str, num_words: int) -> str:
    return "-".join(f"{prefix}{index}" for index in range(num_words))


def test_trailing_token_in_negative_examples_lowers_rule_confidence(spark):
    rows = [("http://free.test/pills", True)] * 10 + [
        (f"http://free.test/{slug('w', 10)}/pills", False)
    ] * 1000
    assert mine_rules(examples(spark, rows)).isEmpty()


def test_rules_combine_tokens_from_both_ends_of_long_urls(spark):
    prefix_pairs = [(head, tail) for head in "ab" for tail in "cd"] * 12
    rows = [
        (f"http://x.test/{slug(head, 30)}?{slug(tail, 20)}", head + tail == "ac")
        for head, tail in prefix_pairs
    ]
    expected = [
        (f"path:a{a}", [f"path:a{a}", f"query:c{c}"], 1.0)
        for a in range(30)
        for c in range(20)
    ]
    assert sorted(map(tuple, mine_rules(examples(spark, rows)).collect())) == sorted(
        expected
    )


def test_rules_match_brute_force_on_long_urls(spark):
    rng = random.Random(3)
    words = "abcdefghi"
    baskets = []
    for _ in range(600):
        items = {word for word in words[:-1] if rng.random() < 0.55}
        items |= {"i"} if "a" in items else set()
        baskets.append(
            (
                items,
                (items >= set("ab") or items >= set("cde")) != (rng.random() < 0.05),
            )
        )
    expected = {}
    for itemset in (
        frozenset(subset)
        for size in range(1, 10)
        for subset in combinations(words, size)
    ):
        labels = [blocked for items, blocked in baskets if items >= itemset]
        if (
            sum(labels) >= 10
            and sum(labels) / len(labels) >= 0.9
            and not any(rule < itemset for rule in expected)
        ):
            expected[itemset] = sum(labels) / len(labels)
    rows = [
        (f"http://x.test/{slug('w', 8)}/{'/'.join(sorted(items))}", blocked)
        for items, blocked in baskets
    ]
    mined_rules = mine_rules(examples(spark, rows), RuleThresholds()).collect()
    assert len(mined_rules) == len(expected)
    assert {
        frozenset(token.removeprefix("path:") for token in row.tokens): row.confidence
        for row in mined_rules
    } == expected


@pytest.mark.parametrize("rows", [[], [(1, "http://a.test/")]])
def test_allows_all_urls_without_examples_or_site_list_entries(spark, rows):
    classified_df = apply_rules(
        listed(spark, rows, []), mine_rules(examples(spark, []))
    )
    assert [row.verdict for row in classified_df.collect()] == ["allow"] * len(rows)
