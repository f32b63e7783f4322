"""URL filtering with allow and block rules, indexed by their rarest literal token.

A rule has a `host` pattern, a `path` pattern and a `verdict`. It matches URLs on its host or any
subdomain whose path starts with the path pattern. `*` is a wildcard, an empty host matches any
host, and a trailing `$` anchors the pattern to the end of the URL's path.

A token is a maximal run of ASCII letters and digits. A rule can only match URLs that contain all of
its literal tokens, so it is indexed by the one that is least frequent among the URLs. Joining on
token gives each URL's candidate rules, and regular expressions are evaluated only for those.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
    struct,
    when,
)

from riskframe.llm.columns import lower_ascii, text_or_empty
from riskframe.operators.frames import create_small_df
from riskframe.operators.lookups import prepare_lookup_table
from riskframe.storage import materialize

ALLOW, BLOCK = "allow", "block"

# Catch-all token added to every URL. It is the join key for rules with no complete literal token.
_ANY_TOKEN = ""


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small DataFrame of rules from (verdict, host, path) tuples."""
    return create_small_df(spark, rules, "verdict string, host string, path string")


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path from a URL.

    The host runs from the first `://` to the next `/`, `?` or `#`. Both values are empty if the URL
    is null or has no `://`.
    """
    url, pattern = text_or_empty(url), r"://([^/?#]*)([^?#]*)"
    return lower_ascii(regexp_extract(url, pattern, 1)), regexp_extract(url, pattern, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, `rule` (the matched host and path pattern) and `verdict` based on `url`.

    The longest matching rule takes precedence; ties go to block rules, then to the rule that sorts
    last. If no rule matches, as for a null URL, `rule` is null and the verdict is `default`. A null
    host or path in a rule is treated as empty, and rules with a verdict other than allow or block
    are ignored. All input rows are preserved, including duplicates.
    """
    host, path = parse_host_and_path("url")
    pages = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    urls_df = materialize(
        pages.select("host", "path").filter(_concat_host_path() != "").distinct()
    )
    priority = struct(length("rule"), "verdict", "rule")
    best_matches_df = (
        find_candidate_rules(urls_df, rules)
        .filter(regexp_like(_concat_host_path(), "regex"))
        .groupBy("host", "path")
        .agg(F.max(priority).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    joined_df = pages.join(
        prepare_lookup_table(best_matches_df), ["host", "path"], "left"
    )
    return joined_df.withColumn("verdict", coalesce("verdict", lit(default)))


def find_candidate_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each `host` and `path` to its candidate rules (`rule`, `verdict`, `regex`) on token."""
    tokens = array_union(
        split(_concat_host_path(), "[^A-Za-z0-9]+"), array(lit(_ANY_TOKEN))
    )
    url_tokens_df = urls.withColumn("token", explode(tokens))
    return url_tokens_df.join(
        prepare_lookup_table(_build_rule_index(rules, url_tokens_df)), "token"
    )


def _concat_host_path() -> Column:
    return concat("host", "path")


def _build_rule_index(rules: DataFrame, url_tokens_df: DataFrame) -> DataFrame:
    """Index each distinct rule by its `token` that occurs in the fewest URLs."""
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        "verdict",
        lower_ascii(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
    )
    # Skip tokens next to a wildcard or at the unanchored end of the path: they may match only part
    # of a URL's token.
    full_pattern = concat("host", lit("/"), "path", lit("*"))
    literal_tokens = regexp_extract_all(
        full_pattern, lit(r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"), 0
    )
    rule_tokens_df = rules.select(
        _concat_host_path().alias("rule"),
        "verdict",
        _build_rule_regex().alias("regex"),
        explode_outer(literal_tokens).alias("token"),
    ).fillna(_ANY_TOKEN, "token")
    distinct_tokens_df = prepare_lookup_table(rule_tokens_df.select("token").distinct())
    token_counts_df = (
        url_tokens_df.join(distinct_tokens_df, "token", "semi").groupBy("token").count()
    )
    sort_key = struct(coalesce("count", lit(0)), "token")
    return (
        rule_tokens_df.join(prepare_lookup_table(token_counts_df), "token", "left")
        .groupBy("rule", "verdict", "regex")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _build_rule_regex() -> Column:
    """Convert a rule to a regular expression that matches the concatenated host and path."""
    host, path = col("host"), col("path")
    host_regex = concat(lit(r"(?:[^/]*\.)?"), _wildcards_to_regex(host, "[^/]*"))
    return concat(
        lit("(?s)^"),
        when(host == "", "[^/]*").otherwise(host_regex),
        lit("(?![^/])"),
        _wildcards_to_regex(regexp_replace(path, r"\$\z", ""), ".*"),
        when(path.endswith("$"), r"\z").otherwise(""),
    )


def _wildcards_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)
