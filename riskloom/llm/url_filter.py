"""URL filtering with a manual allow/block list, falling back to association rules mined from labelled URLs.

An association rule blocks URLs that contain all of its tokens. FP-growth generates candidate itemsets, and an inverted
index from tokens to rules finds the rules that match a URL. When a URL exceeds the FP-growth basket size, itemsets
containing the overflow tokens are grown one token at a time, so no rule is missed.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import DOC_KEY, doc_key, text_or_empty
from riskloom.llm.expressions import ascii_lower
from riskloom.operators.skew import broadcast_or_salted_join
from riskloom.storage.workspace import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class ListRule:
    """An allow or block rule for paths starting with `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and `/`, `?` or `#`. Empty if there is no `://`."""
    return ascii_lower(F.regexp_extract(url, _URL_PARTS, 1))


def url_path(url: Column) -> Column:
    """Extract the path between the host and `?` or `#`."""
    return F.regexp_extract(url, _URL_PARTS, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct host, path and query tokens, such as `path:casino`. Numbers are normalized to `0`."""

    def tokenize_part(part: str, group: int) -> Column:
        normalized = F.regexp_replace(
            F.lower(F.regexp_extract(url, _URL_PARTS, group)), r"\b\d+\b", "0"
        )
        words = F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]{1,64}"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def match_list_rule(url: Column, rules: Sequence[ListRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. Ties go to the first rule listed."""
    host, path = url_host(url), url_path(url)
    match_exprs = (
        F.when(
            rule.fits(host, path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _match_mined_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every materialized rule whose tokens are all in its `basket`, keyed on the rarest token."""
    probes = baskets.withColumn("rarest", F.explode_outer("basket"))
    candidates = broadcast_or_salted_join(
        probes, rules, ["rarest"], baskets.columns, rules.count()
    )
    return candidates.filter(F.size(F.array_except("tokens", "basket")) == 0)


def _count_urls(baskets: DataFrame, group_col: str) -> DataFrame:
    return baskets.groupBy(group_col).agg(
        F.count("*").alias("urls"), F.count_if("blocked").alias("blocked_urls")
    )


def _grow_itemsets(
    seeds: DataFrame, basket_counts: DataFrame, min_urls: int, max_tokens: int
) -> Iterator[DataFrame]:
    """Yield frequent itemsets containing a seed `token`, level by level, counted on untruncated baskets.

    An itemset found only in blocked URLs is already a rule and makes its supersets redundant, so it is not extended.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("urls", "blocked_urls")]
    level = seeds.select(
        F.array("token").alias("tokens"),
        F.col("token").alias("rarest"),
        "urls",
        "blocked_urls",
    )
    yield level.select("tokens")
    for _ in range(1, max_tokens):
        extendable = level.filter(F.col("urls") > F.col("blocked_urls")).select(
            "tokens", "rarest"
        )
        if extendable.isEmpty():
            return
        extensions = _match_mined_rules(basket_counts, extendable).withColumn(
            "token", F.explode(F.array_except("basket", "tokens"))
        )
        counts = (
            extensions.groupBy("tokens", "rarest", "token")
            .agg(*sum_exprs)
            .filter(F.col("blocked_urls") >= min_urls)
        )
        by_itemset = counts.groupBy(
            F.sort_array(F.array_append("tokens", F.col("token"))).alias("tokens")
        )
        level = materialize_as_parquet(
            by_itemset.agg(*(F.min(name).alias(name) for name in level.columns[1:])),
            "grown-rules",
        )
        yield level.select("tokens")


def _mine_candidate_itemsets(
    baskets: DataFrame,
    basket_counts: DataFrame,
    min_urls: int,
    max_tokens: int,
    basket_size: int,
) -> DataFrame:
    """Return candidate itemsets (`tokens`) that are frequent among blocked URLs, each with its `rarest` token.

    FP-growth counts an itemset exactly unless one of its tokens is truncated from a basket. The remaining itemsets
    are grown from those overflow tokens.
    """
    occurrences = baskets.select(
        "number", "blocked", F.explode("basket").alias("token")
    )
    frequent_tokens = materialize_as_parquet(
        _count_urls(occurrences, "token").filter(F.col("blocked_urls") >= min_urls),
        "frequent-tokens",
    )
    frequent_count = frequent_tokens.count()

    sort_key = F.struct(
        (F.col("urls") / F.col("blocked_urls")).alias("dilution"), "token"
    )
    by_basket = broadcast_or_salted_join(
        occurrences.filter("blocked"),
        frequent_tokens,
        ["token"],
        ["number"],
        frequent_count,
    ).groupBy("number")
    sorted_baskets = materialize_as_parquet(
        by_basket.agg(F.sort_array(F.collect_list(sort_key))["token"].alias("items")),
        "blocked-baskets",
    )
    truncated_baskets = sorted_baskets.select(
        F.slice("items", 1, basket_size).alias("items")
    )
    # FP-growth measures support relative to its input baskets and rounds the minimum count up.
    min_support = min((min_urls - 0.5) / max(truncated_baskets.count(), 1), 1.0)
    itemsets = (
        FPGrowth(minSupport=min_support)
        .fit(truncated_baskets)
        .freqItemsets.filter(F.size("items") <= max_tokens)
    )

    overflow_tokens = sorted_baskets.select(
        F.explode(F.slice("items", basket_size + 1, F.size("items"))).alias("token")
    ).distinct()
    seeds = materialize_as_parquet(
        frequent_tokens.join(overflow_tokens, "token", "semi"), "overflowing-tokens"
    )
    overflow_itemsets = _grow_itemsets(seeds, basket_counts, min_urls, max_tokens)
    candidates = reduce(
        DataFrame.union,
        overflow_itemsets,
        itemsets.select(F.sort_array("items").alias("tokens")),
    )

    candidate_tokens = candidates.withColumn("token", F.explode("tokens"))
    candidate_tokens = broadcast_or_salted_join(
        candidate_tokens, frequent_tokens, ["token"], ["tokens"], frequent_count
    )
    return candidate_tokens.groupBy("tokens").agg(
        F.min(F.struct("urls", "token"))["token"].alias("rarest")
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.95,
    min_urls: int = 5,
    max_tokens: int = 3,
    basket_size: int = 12,
) -> DataFrame:
    """Mine blocking rules from `url` and the boolean label `blocked`, skipping rows where either is null.

    Returns a materialized table of `tokens`, their `rarest` token, `support` (the fraction of all rows that match and
    are blocked, covering at least `min_urls` rows) and `confidence` (the fraction of matching rows that are blocked).
    A rule is pruned as redundant if it still qualifies with one token removed. Duplicate rows are counted separately.

    FP-growth may enumerate all 2 ** n subsets of an n-token basket, so its input is capped at `basket_size` tokens per
    URL. Itemsets with overflow tokens are counted level by level. The cap affects how work is split, not the result.
    """
    valid_rows = labelled_urls.select(
        F.col("url").cast("string"), F.col("blocked").cast("boolean")
    ).dropna()
    baskets = valid_rows.select("blocked", url_tokens(F.col("url")).alias("basket"))
    baskets = materialize_as_parquet(
        baskets.withColumn("number", F.monotonically_increasing_id()), "baskets"
    )
    total_urls = max(baskets.count(), 1)
    min_count = max(math.ceil(min_support * total_urls), min_urls, 1)
    basket_counts = _count_urls(baskets, "basket")
    candidates = materialize_as_parquet(
        _mine_candidate_itemsets(
            baskets, basket_counts, min_count, max_tokens, basket_size
        ),
        "proposed-rules",
    )

    rule_metrics = (
        _match_mined_rules(basket_counts, candidates)
        .groupBy("tokens", "rarest")
        .agg(
            (F.sum("blocked_urls") / total_urls).alias("support"),
            (F.sum("blocked_urls") / F.sum("urls")).alias("confidence"),
        )
    )
    confident_rules = materialize_as_parquet(
        rule_metrics.filter(F.col("confidence") >= min_confidence), "confident-rules"
    )
    leave_one_out = F.transform("tokens", lambda token: F.array_remove("tokens", token))
    subsets = confident_rules.select("tokens", F.explode(leave_one_out).alias("part"))
    redundant_rules = subsets.join(
        confident_rules.select(F.col("tokens").alias("part")), "part", "semi"
    )
    return materialize_as_parquet(
        confident_rules.join(redundant_rules, "tokens", "anti"), "url-rules"
    )


def judge_urls(
    pages: DataFrame, list_rules: Sequence[ListRule], mined_rules: DataFrame
) -> DataFrame:
    """Assign each page a `verdict`: that of a list rule, else `block` if a mined rule matches `url`, else `allow`.

    Also returns `page_id`, `host`, `path`, the list `rule` name, and the highest-confidence matching `mined_rule` with
    its `confidence`. Ties are broken by higher support, then by name. A null URL, or one without `://`, has an empty
    host and path and is allowed. Rows with a null or duplicate `page_id` are preserved.
    """
    page_id = F.col("page_id").cast("long")
    url = text_or_empty("url")
    urls = pages.select(
        *doc_key(page_id, url), page_id.alias("page_id"), url.alias("url")
    )
    matches = _match_mined_rules(
        urls.select(*DOC_KEY, url_tokens(F.col("url")).alias("basket")), mined_rules
    )
    rule_name = F.array_join("tokens", " ").alias("name")
    sort_key = F.struct(
        -F.col("confidence"), -F.col("support"), rule_name, "confidence"
    )
    with_best_rule = urls.join(
        matches.groupBy(DOC_KEY).agg(F.min(sort_key).alias("mined")), DOC_KEY, "left"
    )
    return with_best_rule.withColumn(
        "listed", match_list_rule(F.col("url"), list_rules)
    ).select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.col("listed.name").alias("rule"),
        F.coalesce("listed.verdict", F.nvl2("mined", F.lit(BLOCK), F.lit(ALLOW))).alias(
            "verdict"
        ),
        F.col("mined.name").alias("mined_rule"),
        "mined.confidence",
    )
