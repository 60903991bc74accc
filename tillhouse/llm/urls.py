"""URL filtering with static allow/block rules, falling back to association rules mined from labelled URLs.

FP-growth finds frequent itemsets of URL tokens among blocked examples; itemsets in long URLs are mined with Apriori,
up to the maximum rule length. Each candidate is counted against all examples, and kept if it meets the support and
confidence thresholds and is not implied by a simpler rule. An inverted index from tokens to rules then classifies a
URL in time that scales with its length, not with the number of rules.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence, Sized
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
)

from tillhouse.llm.texts import sanitize_text
from tillhouse.operators.projection import aggregate
from tillhouse.operators.skew import get_shuffle_partitions
from tillhouse.runtime import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# FP-growth enumerates every subset of a frequent basket, so baskets with more tokens than this use Apriori.
_BASKET_TOKENS = 10


class StaticRule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


class MinedRule(NamedTuple):
    """Blocks URLs that contain all `tokens`.

    `support` is the number of matching examples labelled as blocked, and `confidence` their fraction of all matches.
    """

    tokens: tuple[str, ...]
    support: int
    confidence: float


class TokenIndex:
    """An inverted index of token itemsets, each keyed by its least frequent token across all itemsets."""

    def __init__(self, itemsets: Sequence[Sequence[str]]):
        token_counts = Counter(token for tokens in itemsets for token in tokens)
        self._filed = defaultdict(list)
        for idx, tokens in enumerate(itemsets):
            self._filed[min(tokens, key=token_counts.get)].append(
                (idx, frozenset(tokens))
            )

    def matches(self, tokens: Iterable[str]) -> list[int]:
        """Return the indices of the itemsets that are subsets of `tokens`."""
        token_set = frozenset(tokens)
        return [
            idx
            for token in token_set
            for idx, itemset in self._filed.get(token, ())
            if itemset <= token_set
        ]


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(url, r"://([^/?#]*)([^?#]*)([^#]*)", group)


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, with A-Z lowercased. Empty if there is no `://`."""
    return translate(_url_part(url, 1), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Split a URL into distinct lowercase tokens prefixed with host, path or query. Each run of digits becomes 0."""

    def extract_tokens(group: int, prefix: str) -> Column:
        words = regexp_extract_all(
            regexp_replace(lower(_url_part(url, group)), "[0-9]+", "0"),
            lit(r"[\p{L}\p{N}]+"),
            0,
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            extract_tokens(1, "host"),
            extract_tokens(2, "path"),
            extract_tokens(3, "query"),
        )
    )


def _explode_matches(
    candidates: Sequence[tuple[str, ...]], tokens_column: str
) -> Column:
    """Explode to one row per candidate that is a subset of `tokens_column`, with its index as `number`."""
    index = TokenIndex(candidates)

    def find_matches(tokens: pa.Array) -> pa.Array:
        return pa.array(map(index.matches, tokens.to_pylist()), pa.list_(pa.int32()))

    return explode(arrow_udf(find_matches, "array<int>")(tokens_column)).alias("number")


def _check_candidate_limit(candidates: Sized, max_candidates: int) -> None:
    if len(candidates) > max_candidates:
        raise ValueError(
            f"Over {max_candidates} token combinations are frequent; raise min_support or max_candidates."
        )


def _mine_fp_growth(
    baskets: DataFrame, min_count: int, max_tokens: int, max_candidates: int
) -> list[tuple[str, ...]]:
    if (num_baskets := baskets.count()) < min_count:
        return []
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / num_baskets,
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(
        f"size(items) <= {max_tokens}"
    )
    return [
        tuple(sorted(tokens))
        for (tokens,) in itemsets.select("items").take(max_candidates + 1)
    ]


def _mine_apriori(
    baskets: DataFrame,
    tokens: list[str],
    min_count: int,
    max_tokens: int,
    max_candidates: int,
) -> list[tuple[str, ...]]:
    """Mine frequent itemsets of two or more `tokens` by extending each frequent prefix with a token that sorts later."""
    filtered = baskets.select(
        array_sort(F.filter("items", lambda token: token.isin(tokens))).alias("items")
    )
    basket_counts = aggregate(filtered, "items", copies="count(*)").repartition(
        get_shuffle_partitions(baskets.sparkSession)
    )
    itemsets, prefixes = [], [(token,) for token in tokens]
    while prefixes and len(prefixes[0]) < max_tokens:
        last_tokens = pa.table(
            {
                "number": range(len(prefixes)),
                "last": [prefix[-1] for prefix in prefixes],
            }
        )
        matched = basket_counts.select("*", _explode_matches(prefixes, "items"))
        matched = matched.join(
            broadcast(baskets.sparkSession.createDataFrame(last_tokens)), "number"
        )
        extensions = matched.withColumn("token", explode("items")).filter(
            "token > last"
        )
        counts = aggregate(extensions, "number", "token", support="sum(copies)").filter(
            f"support >= {min_count}"
        )
        prefixes = [
            (*prefixes[idx], token) for idx, token, _ in counts.take(max_candidates + 1)
        ]
        itemsets += prefixes
        _check_candidate_limit(itemsets, max_candidates)
    return itemsets


def _find_frequent_itemsets(
    examples: DataFrame,
    min_count: int,
    min_confidence: float,
    max_tokens: int,
    max_candidates: int,
) -> list[tuple[str, ...]]:
    """Find the itemsets in at least `min_count` blocked examples, excluding those implied by a single-token rule."""
    tokens = examples.select(explode("tokens").alias("token"), "blocked")
    counts = aggregate(tokens, "token", support="count_if(blocked)", seen="count(*)")
    frequent_tokens = counts.filter(f"support >= {min_count}").take(max_candidates + 1)
    _check_candidate_limit(frequent_tokens, max_candidates)
    itemsets = {(token,) for token, _, _ in frequent_tokens}
    low_confidence_tokens = [
        token
        for token, support, total in frequent_tokens
        if support / total < min_confidence
    ]
    items = F.filter("tokens", lambda token: token.isin(low_confidence_tokens)).alias(
        "items"
    )
    baskets = examples.filter("blocked").select(items)
    is_long = F.size("items") > _BASKET_TOKENS
    # Itemsets absent from long baskets get all their support from short ones. The rest are counted over all baskets.
    itemsets.update(
        _mine_fp_growth(baskets.filter(~is_long), min_count, max_tokens, max_candidates)
    )
    long_basket_tokens = [
        token
        for (token,) in baskets.filter(is_long)
        .select(explode("items"))
        .distinct()
        .collect()
    ]
    itemsets.update(
        _mine_apriori(
            baskets, long_basket_tokens, min_count, max_tokens, max_candidates
        )
    )
    _check_candidate_limit(itemsets, max_candidates)
    return sorted(itemsets)


def _count_matches(
    examples: DataFrame, candidates: Sequence[tuple[str, ...]]
) -> list[MinedRule]:
    matched = examples.select(_explode_matches(candidates, "tokens"), "blocked")
    counts = aggregate(
        matched, "number", support="count_if(blocked)", seen="count(*)"
    ).collect()
    return [
        MinedRule(candidates[idx], support, support / total)
        for idx, support, total in counts
    ]


def mine_rules(
    labelled_urls: DataFrame,
    *,
    min_support: float = 0.005,
    min_count: int = 5,
    min_confidence: float = 0.95,
    max_tokens: int = 3,
    max_candidates: int = 200_000,
    url_column: str = "url",
    label_column: str = "blocked",
) -> list[MinedRule]:
    """Mine blocking rules of up to `max_tokens` tokens from all labelled URLs, sorted by descending confidence.

    A rule must match at least a `min_support` fraction of the blocked examples, and at least `min_count` of them.
    Support bounds the number of candidates; exceeding `max_candidates` raises ValueError instead of truncating. Null
    labels are ignored, duplicate rows are each counted, and too few blocked examples yield no rules.
    """
    tokens = url_tokens(sanitize_text(url_column)).alias("tokens")
    with scratch_scope():
        examples = materialize(
            labelled_urls.select(
                tokens, col(label_column).cast("boolean").alias("blocked")
            ).dropna()
        )
        support_threshold = max(
            1,
            min_count,
            math.ceil(
                min_support * (num_blocked := examples.filter("blocked").count())
            ),
        )
        if num_blocked < support_threshold or max_tokens < 1:
            return []
        candidates = _find_frequent_itemsets(
            examples, support_threshold, min_confidence, max_tokens, max_candidates
        )
        candidate_rules = _count_matches(examples, candidates)
    strong_rules = {
        rule.tokens: rule
        for rule in candidate_rules
        if rule.support >= support_threshold and rule.confidence >= min_confidence
    }

    def is_redundant(rule: MinedRule) -> bool:
        return any(
            subset in strong_rules
            for size in range(len(rule.tokens))
            for subset in combinations(rule.tokens, size)
        )

    minimal_rules = [rule for rule in strong_rules.values() if not is_redundant(rule)]
    return sorted(
        minimal_rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def apply_static_rules(
    pages: DataFrame, static_rules: Sequence[StaticRule], *, url_column: str = "url"
) -> DataFrame:
    """Add `host`, `path`, and the matching `rule` and its `verdict` (both null if no rule matches).

    The longest rule takes precedence. Ties are broken by the longer host, then by block over allow.
    """
    url = sanitize_text(url_column)
    host = col("host")
    path = col("path")
    best_match = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        static_rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict == ALLOW,
        ),
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        outcome = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(is_match, outcome)
    parsed = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def classify_urls(
    pages: DataFrame,
    static_rules: Sequence[StaticRule] = (),
    mined: Sequence[MinedRule] = (),
    *,
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the matching static `rule`, the `verdict`, and the first matching `mined_rule`.

    The longest matching static rule takes precedence. If there is none, a URL is blocked when a mined rule matches and
    allowed otherwise. Requires no shuffle.

    A URL that is null or has no `://` has an empty host and path, and is allowed. All rows are preserved, including
    duplicates, and existing columns with the same names as the output columns are overwritten.
    """
    index = TokenIndex([rule.tokens for rule in mined])
    rule_names = [" ".join(rule.tokens) for rule in mined]

    def find_first_match(tokens: pa.Array) -> pa.Array:
        matches = map(index.matches, tokens.to_pylist())
        return pa.array(
            [rule_names[min(indices)] if indices else None for indices in matches],
            pa.string(),
        )

    mined_rule = arrow_udf(find_first_match, "string")(
        url_tokens(sanitize_text(url_column))
    )
    annotated = apply_static_rules(
        pages.withColumn("mined_rule", mined_rule), static_rules, url_column=url_column
    )
    mined_verdict = when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return annotated.withColumn("verdict", coalesce("verdict", mined_verdict))
