"""All URLs here are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.support import make_conflicting_columns
from tests.support import make_df, collect_sorted_tuples
from tillhouse.llm import queries
from tillhouse.llm.urls import MinedRule, classify_urls, mine_rules


def test_uses_longest_matching_static_rule_and_falls_back_to_mined_rules(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/casino": ("", "", None, "allow"),
        "http://A.Example.COM/en/x?q=1#top": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/casino": (
            "notexample.com",
            "/en/casino",
            "com/",
            "allow",
        ),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?to=/en/": ("example.com", "", None, "allow"),
        "x://net/fr/a\nb://c": ("net", "/fr/a\nb://c", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "http://a.org/Casino#x": ("a.org", "/Casino", None, "block"),
        "http://a.org/"
        + "y/" * 100_000: ("a.org", "/" + "y/" * 100_000, None, "allow"),
    }
    pages_df = make_df(
        spark,
        url=[*cases, *cases],
        **make_conflicting_columns(2 * len(cases), "host", "rule", "verdict", "tokens"),
    )
    classified_df = classify_urls(
        pages_df, queries.STATIC_URL_RULES, [MinedRule(("path:casino",), 9, 1.0)]
    )
    actual = collect_sorted_tuples(
        classified_df, "url", "host", "path", "rule", "verdict"
    )
    assert Counter(actual) == {(url, *expected): 2 for url, expected in cases.items()}
    assert collect_sorted_tuples(classify_urls(pages_df.limit(0))) == []


def test_mined_rules_match_brute_force_and_generalise(spark):
    rng = random.Random(0)
    words = "free casino news cheap pills shop blog art".split()

    def generate_page():
        host, *path = rng.sample(words, 3)
        tokens = sorted(
            ["host:org", f"host:{host}", *(f"path:{word}" for word in path)]
        )
        is_blocked = host == "casino" or {*path} == {"cheap", "pills"}
        return f"http://{host}.org/{'/'.join(path)}", tokens, is_blocked

    training_rows = [
        (url, tokens, is_blocked or rng.random() < 0.02)
        for url, tokens, is_blocked in (generate_page() for _ in range(3000))
    ]
    total_counts = Counter()
    blocked_counts = Counter()
    for _, tokens, is_blocked in training_rows:
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    candidates = {
        tokens
        for tokens, count in blocked_counts.items()
        if count >= 20 and count / total_counts[tokens] >= 0.95
    }
    expected = {
        (tokens, blocked_counts[tokens])
        for tokens in candidates
        if not any({*other} < {*tokens} for other in candidates)
    }

    urls, _, labels = zip(
        *training_rows, (None, [], True), ("http://casino.org/", [], None)
    )
    rules = mine_rules(make_df(spark, url=urls, blocked=labels), min_count=20)
    assert {rule[:2] for rule in rules} == expected and len(rules) == 2
    urls, _, labels = zip(*(generate_page() for _ in range(300)))
    classified_df = classify_urls(make_df(spark, url=urls, is_bad=labels), mined=rules)
    assert set(collect_sorted_tuples(classified_df, "is_bad", "verdict")) == {
        (False, "allow"),
        (True, "block"),
    }


def test_mined_rule_combines_host_with_token_at_end_of_long_url(spark):
    hosts = ("shop", "news")
    path = "/".join("abcdefghijkl")
    urls = [
        f"https://{host}.example.org/{path}?{key}=1"
        for host in hosts
        for key in ("aff", "page")
    ]
    pages_df = make_df(spark, url=urls * 5, blocked=[True, False, False, False] * 5)
    rules = mine_rules(pages_df)
    assert rules == [MinedRule(("host:shop", "query:aff"), 5, 1.0)]
    assert set(
        collect_sorted_tuples(
            classify_urls(pages_df, mined=rules), "blocked", "verdict"
        )
    ) == {(False, "allow"), (True, "block")}


def test_mined_rules_match_brute_force_for_mixed_length_urls(spark):
    rng = random.Random(0)
    urls = []
    labels = []
    total_counts = Counter()
    blocked_counts = Counter()
    for _ in range(400):
        host = rng.choice(["shop", "news"])
        key = rng.choice(["aff", "page"])
        path = rng.sample("abcdefghijklmnopqrstuvwx", rng.choice([3, 7, 14]))
        is_blocked = (
            host == "shop" and key == "aff" and "a" in path
        ) or rng.random() < 0.4
        tokens = sorted(
            [
                "host:org",
                f"host:{host}",
                f"query:{key}",
                *(f"path:{word}" for word in path),
            ]
        )
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
        urls.append(f"http://{host}.org/{'/'.join(path)}?{key}")
        labels.append(is_blocked)
    candidates = {
        tokens
        for tokens, count in blocked_counts.items()
        if count >= 20 and count / total_counts[tokens] >= 0.65
    }
    expected = {
        (tokens, blocked_counts[tokens])
        for tokens in candidates
        if not any({*other} < {*tokens} for other in candidates)
    }

    rules = mine_rules(
        make_df(spark, url=urls, blocked=labels), min_count=20, min_confidence=0.65
    )
    assert {rule[:2] for rule in rules} == expected and {
        len(rule.tokens) for rule in rules
    } == {2, 3}


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    long_url = "http://a.org/" + "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    labelled_df = make_df(
        spark, url=[long_url, "http://a.org/"] * 50, blocked=[True, False] * 50
    )
    assert len(mine_rules(labelled_df)) == 64
    assert mine_rules(labelled_df.limit(0)) == []
    with pytest.raises(ValueError, match="min_support"):
        mine_rules(labelled_df, max_candidates=10)


def test_every_page_gets_a_verdict(spark, data_dir):
    rows = queries.url_verdicts(spark, data_dir).collect()
    assert (
        len({row.page_id for row in rows})
        == len(rows)
        == queries.read_table(spark, data_dir, "pages").count()
    )
    static_verdicts = {
        rule.host + rule.path: rule.verdict for rule in queries.STATIC_URL_RULES
    }
    assert all(
        row.verdict
        == static_verdicts.get(row.rule, "block" if row.mined_rule else "allow")
        for row in rows
    )
