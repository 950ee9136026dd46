"""Classify URLs with a list of host and path rules, falling back to association rules mined from labelled URLs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.llm.frames import ascii_lower, pack_passthrough_columns, let, stored
from lowrank.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"

_BLOCKED_ITEM = "verdict=block"
_MINED_RULES_SCHEMA = (
    "tokens array<string>, confidence double, support double, index_token string"
)
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "mined_rule", "confidence")


def create_rules_df(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Create a DataFrame (``host``, ``path``, ``verdict``) from rules like ``("block", "example.org/es/")``."""
    parts = [(*rule.partition("/"), verdict) for verdict, rule in rules]
    rows = [
        (host.lower(), slash + path, verdict) for host, slash, path, verdict in parts
    ]
    return spark.createDataFrame(rows, "host string, path string, verdict string")


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return ascii_lower(_extract_url_part(url, r"://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)


def url_tokens(url: Column) -> Column:
    """Return the distinct words in the host, path and query, prefixed with their URL part, as in ``host=casino``."""

    def tokenize_part(part: str, text: Column) -> Column:
        words = F.regexp_extract_all(ascii_lower(text), F.lit(r"\p{L}[\p{L}\p{N}]*"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}="), word))

    parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "query": _extract_url_part(url, r"://[^?#]*\??([^#]*)"),
    }
    return F.array_distinct(
        F.concat(*(tokenize_part(part, text) for part, text in parts.items()))
    )


def _distinct_urls(pages: DataFrame) -> DataFrame:
    return pages.select("url").filter(F.col("url").isNotNull()).distinct()


def match_listed_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``verdict`` for each distinct URL that matches ``rules`` from ``create_rules_df``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule
    takes precedence; ties prefer the longer host, then block over allow. Rules are matched by joining on
    host suffixes, so there is no limit on the number of rules.
    """
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    url = F.col("url")
    suffixes = let(
        extract_host(url),
        lambda host: F.array(
            *(F.substring_index(host, ".", -n) for n in range(1, depth + 1))
        ),
    )
    hosts = _distinct_urls(pages).select(
        "url", F.explode(F.array_distinct(suffixes)).alias("host")
    )
    host_matches = join_lookup(hosts, rules.select("host", "path", "verdict"), ["host"])
    rule = F.concat("host", "path")
    best_rule = F.max(
        F.struct(F.length(rule), F.length("host"), "verdict", rule.alias("rule"))
    ).alias("best")
    best_matches = (
        host_matches.filter(extract_path(url).startswith(F.col("path")))
        .groupBy("url")
        .agg(best_rule)
    )
    return best_matches.select("url", "best.rule", "best.verdict")


def mine_block_rules(
    labelled: DataFrame,
    *,
    min_support: float = 0.002,
    min_confidence: float = 0.95,
    alpha: float = 0.01,
) -> DataFrame:
    """Use FP-growth to find all token combinations that predict a block ``verdict`` for a ``url``.

    At least ``min_confidence`` of the URLs matching a rule must be blocked. The blocked matches must make up
    at least ``min_support`` of all labelled URLs, and be numerous enough that random labels would yield any
    rule with probability at most ``alpha``. No rules are returned if the base rate of blocked URLs already
    reaches ``min_confidence``, or if the input is empty. A rule is dropped if a proper subset is also a rule.
    URLs are deduplicated and count as blocked if any of their rows is. Rows with a null URL or verdict are ignored.

    All tokens of all URLs are mined, with no limit on rule length. FP-growth enumerates all frequent
    itemsets, whose number doubles with each token that many URLs share. To limit this, tokens that always
    co-occur are merged into one item, and a rule containing that item requires all of them.
    """
    examples = stored(
        labelled.select("url", "verdict")
        .dropna()
        .groupBy("url")
        .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocked"))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "blocked",
            url_tokens(F.col("url")).alias("held"),
        )
    )
    n_urls, n_blocked = examples.agg(F.count("*"), F.count_if("blocked")).first()
    empty_rules = labelled.sparkSession.createDataFrame([], _MINED_RULES_SCHEMA)
    if not 0 < n_blocked < min_confidence * n_urls:
        return empty_rules

    def get_min_blocked(n_items: int) -> int:
        log_trials = math.log(n_urls / alpha) + n_items * math.log(2)
        return math.ceil(
            max(
                min_support * n_urls,
                min_significant_count(n_blocked / n_urls, min_confidence, log_trials),
            )
        )

    url_items = examples.select("row", "blocked", F.explode("held").alias("item"))
    items = _frequent_items(url_items, get_min_blocked(0))
    transactions = _build_transactions(url_items, items, min_confidence)
    n_transactions, max_items = transactions.agg(
        F.count("*"), F.max(F.size(F.array_remove("items", _BLOCKED_ITEM)))
    ).first()
    if n_transactions < (min_blocked := get_min_blocked(max_items or 0)):
        return empty_rules

    fp_growth = FPGrowth(
        minSupport=(min_blocked - 0.5) / n_transactions, minConfidence=min_confidence
    )
    block_rules = fp_growth.fit(transactions).associationRules.filter(
        F.col("consequent")[0] == _BLOCKED_ITEM
    )
    support = (F.round(F.col("support") * n_transactions) / n_urls).alias("support")
    indexed_rules = _index_rules(
        stored(block_rules.select("antecedent", "confidence", support)), items
    )
    redundant_rules = _match_rules(
        indexed_rules.select(F.col("tokens").alias("held")), indexed_rules
    ).filter("held != tokens")
    return stored(
        indexed_rules.join(
            redundant_rules.select(F.col("held").alias("tokens")), "tokens", "anti"
        )
    )


def min_significant_count(
    base_rate: float, confidence: float, log_trials: float
) -> float:
    """Return the blocked URL count at which P(reaching ``confidence`` by chance) <= exp(-``log_trials``) (Chernoff bound)."""
    rate_pairs = (confidence, base_rate), (1 - confidence, 1 - base_rate)
    return (
        confidence
        * log_trials
        / sum(
            target * math.log(target / baseline)
            for target, baseline in rate_pairs
            if target
        )
    )


def _frequent_items(url_items: DataFrame, min_blocked: int) -> DataFrame:
    """Group frequent ``tokens`` that occur in the same URLs, with their counts. ``item`` is each group's minimum token."""
    counts = F.count("*").alias("n_urls"), F.count_if("blocked").alias("n_blocked")
    url_set_hash = F.bit_xor(F.xxhash64("row")).alias("holders")
    frequent = (
        url_items.groupBy("item")
        .agg(*counts, url_set_hash)
        .filter(F.col("n_blocked") >= min_blocked)
    )
    by_url_set = frequent.groupBy("n_urls", "n_blocked", "holders")
    return stored(
        by_url_set.agg(
            F.min("item").alias("item"), F.collect_list("item").alias("tokens")
        )
    )


def _build_transactions(
    url_items: DataFrame, items: DataFrame, min_confidence: float
) -> DataFrame:
    """Build transactions of each URL's ``items`` and label. Single-item rules get their own, as supersets are redundant."""
    standalone_item = F.when(
        F.col("n_blocked") / F.col("n_urls") >= min_confidence, F.col("item")
    ).alias("alone")
    grouped = join_lookup(
        url_items, items.select("item", standalone_item), ["item"]
    ).groupBy("row", "blocked", "alone")
    label = F.when(F.col("blocked"), F.array(F.lit(_BLOCKED_ITEM))).otherwise(F.array())
    return stored(
        grouped.agg(F.concat(F.collect_list("item"), label).alias("items")).select(
            "items"
        )
    )


def _index_rules(rules: DataFrame, items: DataFrame) -> DataFrame:
    """Expand each rule into its ``tokens`` and index it by the rarest one to minimize candidate matches."""
    rule_items = join_lookup(
        rules.withColumn("item", F.explode("antecedent")), items, ["item"]
    )
    tokens = F.sort_array(F.flatten(F.collect_list("tokens"))).alias("tokens")
    rarest_token = F.min(F.struct("n_urls", "item"))["item"].alias("index_token")
    expanded_rules = rule_items.groupBy(*rules.columns).agg(tokens, rarest_token)
    return stored(
        expanded_rules.select("tokens", "confidence", "support", "index_token")
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are a subset of its ``held`` array, using the inverted index."""
    candidates = join_lookup(
        df.withColumn("index_token", F.explode("held")), rules, ["index_token"]
    )
    return candidates.filter(F.size(F.array_except("tokens", "held")) == 0)


def classify_urls(
    pages: DataFrame, listed_matches: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` to ``pages`` based on ``url``.

    ``listed_matches`` is the output of ``match_listed_rules`` and takes precedence. Any other URL is blocked
    if it matches one of ``mined_rules``, and is assigned the highest-confidence match (ties go to the rule
    whose tokens sort last). A null URL, or one without ``://``, has an empty host and path and is allowed.
    Each distinct URL is classified once and the verdict is joined back to all of its rows. URLs are never
    truncated, and empty input returns an empty result.
    """
    unmatched_urls = (
        _distinct_urls(pages)
        .join(listed_matches, "url", "anti")
        .withColumn("held", url_tokens(F.col("url")))
    )
    best_rule = F.max(
        F.struct("confidence", F.col("tokens").alias("mined_rule"))
    ).alias("best")
    mined_matches = (
        _match_rules(unmatched_urls, mined_rules)
        .groupBy("url")
        .agg(best_rule)
        .select("url", F.lit(BLOCK).alias("verdict"), "best.*")
    )
    verdicts = stored(
        listed_matches.unionByName(mined_matches, allowMissingColumns=True)
    )
    url = F.col("url")
    return join_lookup(
        pages.select(pack_passthrough_columns(pages, *_OUTPUT_COLUMNS), "url"),
        verdicts,
        ["url"],
        "left",
    ).select(
        "carried.*",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
        "mined_rule",
        "confidence",
    )
