import random
import re
from collections import Counter
from itertools import combinations

import pytest

from riskloom.llm.queries import url_verdicts
from riskloom.llm.settings import URL_LIST
from riskloom.llm.url_filter import judge_urls, mine_rules
from tests.llm.corpora import WORDS, read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_sorted_tuples

LABELLED = "url string, blocked boolean"
PAGE = "page_id bigint, url string"


def brute_force_match_url(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in URL_LIST
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return (
        host,
        path,
        longest_rule and longest_rule.name,
        longest_rule.verdict if longest_rule else "allow",
    )


def generate_labelled_urls(seed, count):
    """Yield (url, blocked, tokens), labelling `pills` paths and `bets` paths on a `free` host as blocked."""
    rng = random.Random(seed)
    for _ in range(count):
        host = rng.choice(["free", "news", "shop"])
        tld = rng.choice(["test", "invalid"])
        topic = rng.choice(["bets", "pills", "maps", "books"])
        tokens = {f"host:{host}", f"host:{tld}", f"path:{topic}", "path:0"}
        blocked = topic == "pills" or (host, topic) == ("free", "bets")
        yield f"https://{host}.{tld}/{topic}/{rng.randrange(999)}", blocked, tokens


def test_mines_minimal_high_confidence_rules_that_classify_unseen_urls(
    spark, many_partitions
):
    training = list(generate_labelled_urls(1, 600))
    rows = [
        *(row[:2] for row in training),
        (None, True),
        ("https://news.test/maps", None),
    ]
    rules_df = mine_rules(
        with_conflicting_columns(create_df(spark, rows, LABELLED)), min_support=0.02
    )

    total_counts = Counter()
    blocked_counts = Counter()
    for _, blocked, tokens in training:
        for combination in (
            itemset
            for size in (1, 2, 3)
            for itemset in combinations(sorted(tokens), size)
        ):
            total_counts[combination] += 1
            blocked_counts[combination] += blocked
    confident_itemsets = [
        tokens
        for tokens in total_counts
        if blocked_counts[tokens] >= 12
        and blocked_counts[tokens] >= 0.95 * total_counts[tokens]
    ]
    minimal_itemsets = [
        tokens
        for tokens in confident_itemsets
        if not any(set(other) < set(tokens) for other in confident_itemsets)
    ]
    assert sorted(minimal_itemsets) == [("host:free", "path:bets"), ("path:pills",)]
    assert_same_rows(
        rules_df.drop("rarest"),
        [(itemset, blocked_counts[itemset] / 600, 1.0) for itemset in minimal_itemsets],
    )

    unseen_urls = list(generate_labelled_urls(2, 200))
    verdicts_df = judge_urls(
        create_df(
            spark, [(page_id, row[0]) for page_id, row in enumerate(unseen_urls)], PAGE
        ),
        [],
        rules_df,
    )
    expected = [
        (page_id, "block" if blocked else "allow")
        for page_id, (_, blocked, _) in enumerate(unseen_urls)
    ]
    assert collect_sorted_tuples(verdicts_df, "page_id", "verdict") == expected


@pytest.mark.parametrize("basket_size, max_tokens", [(12, 3), (2, 4)])
def test_mines_all_rules_when_token_count_exceeds_basket_size(
    spark, basket_size, max_tokens
):
    rng = random.Random(3)
    words = list("abcdefghijklmnopqr")
    paths = [sorted(rng.sample(words, rng.choice([3, 8, 15]))) for _ in range(120)]
    labelled_paths = [
        (path, {"a", "b"} <= {*path} or {"p", "q", "r"} <= {*path}) for path in paths
    ]
    labelled_paths += [(sorted(f"only{word}" for word in words), True)] * 5

    total_counts = Counter()
    blocked_counts = Counter()
    for path, blocked in labelled_paths:
        for size in range(1, max_tokens + 1):
            for combination in combinations([f"path:{word}" for word in path], size):
                total_counts[combination] += 1
                blocked_counts[combination] += blocked
    confident_itemsets = {
        tokens
        for tokens in total_counts
        if blocked_counts[tokens] >= 5
        and blocked_counts[tokens] / total_counts[tokens] >= 0.95
    }
    minimal_itemsets = [
        tokens
        for tokens in confident_itemsets
        if confident_itemsets.isdisjoint(combinations(tokens, len(tokens) - 1))
    ]
    assert {*map(len, minimal_itemsets)} == {*range(1, max_tokens + 1)}

    labelled_df = create_df(
        spark,
        [("file:///" + "/".join(path), blocked) for path, blocked in labelled_paths],
        LABELLED,
    )
    rules_df = mine_rules(labelled_df, max_tokens=max_tokens, basket_size=basket_size)
    assert_same_rows(
        rules_df.drop("rarest"),
        [
            (
                itemset,
                blocked_counts[itemset] / 125,
                blocked_counts[itemset] / total_counts[itemset],
            )
            for itemset in minimal_itemsets
        ],
    )


def test_frequent_long_url_avoids_itemset_explosion_and_url_list_overrides_mined_rules(
    spark,
):
    rows = [("http://spam.test/" + "/".join(WORDS[:200]), True)] * 50 + [
        ("http://fine.test/", False)
    ] * 100
    pages_df = create_df(
        spark, [(1, "http://spam.example.com/"), (2, "http://spam.example.org/")], PAGE
    )
    verdicts_df = judge_urls(
        pages_df, URL_LIST, mine_rules(create_df(spark, rows, LABELLED))
    )
    assert collect_sorted_tuples(verdicts_df, "page_id", "verdict", "mined_rule") == [
        (1, "allow", "host:spam"),
        (2, "block", "host:spam"),
    ]


def test_longest_matching_list_rule_applies_without_labels(spark):
    urls = [None, "", "example.com/en/", "://", "x://com", "x://com/"]
    urls += ["http://example.com?/en/", "http://example.com/en"]
    urls += [
        "HTTP://A.WWW.Example.COM/en/x#y",
        "http://wwww.example.com/en/?a://b",
        "http://notexample.com/en/",
    ]
    urls += [
        "http://example.com:80/en/",
        "http://É.net/es/\n",
        "http://a.net/ES/",
        "http://a.net/fr/" + "x/" * 100_000,
    ]
    rows = [*enumerate(urls), (None, urls[-2]), (8, urls[8]), (8, urls[9])]
    pages_df = with_conflicting_columns(create_df(spark, rows, PAGE))
    empty_rules_df = mine_rules(create_df(spark, [], LABELLED))
    verdicts_df = judge_urls(pages_df, URL_LIST, empty_rules_df).drop(
        "mined_rule", "confidence"
    )
    assert_same_rows(
        verdicts_df, [(page_id, *brute_force_match_url(url)) for page_id, url in rows]
    )
    assert judge_urls(pages_df.limit(0), URL_LIST, empty_rules_df).collect() == []


def test_query_applies_url_list_and_falls_back_to_mined_rules(spark, medium_dir):
    urls = dict(read_table_rows(medium_dir, "pages", "page_id", "url"))
    verdict_rows = url_verdicts(spark, medium_dir).collect()
    assert sorted(row.page_id for row in verdict_rows) == sorted(urls)
    for row in verdict_rows:
        host, path, rule, verdict = brute_force_match_url(urls[row.page_id])
        assert row[1:5] == (
            host,
            path,
            rule,
            "block" if row.mined_rule and not rule else verdict,
        )
