"""Judge URLs by many pattern rules, of which few run on each URL.

A rule can only match a URL that holds all of the rule's literal tokens. So each
rule is filed under the one of its tokens that is rarest among the URLs; a URL's
tokens fetch the rules filed under them, and only those run as regular expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.frames import table
from tarmac.operators.sizing import broadcast_if_small

_TOKEN = "[A-Za-z0-9]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``action`` (allow or block) for addresses that fit ``pattern``.

    A pattern is a host and the beginning of a path, like ``example.com/en/``,
    and fits the host's subdomains too. With ``*`` in it, it is looked for
    anywhere in the address, and ``*`` stands for any characters.
    """

    action: str
    pattern: str

    @property
    def anywhere(self) -> bool:
        return "*" in self.pattern

    @property
    def regex(self) -> str:
        if self.anywhere:
            return "(?s)" + ".*".join(map(re.escape, self.pattern.strip("*").split("*")))
        return r"(?s)^(?:[^/]*\.)?" + re.escape(self.pattern)

    @property
    def tokens(self) -> list[str]:
        """Tokens that every fitting address holds as a whole."""
        literal = self.pattern if self.anywhere else f".{self.pattern}"
        return sorted(set(re.findall(rf"(?<=[^*A-Za-z0-9]){_TOKEN}(?=[^*A-Za-z0-9])", literal)))


HOST_RULES = [
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
]
# Sections of sites that hold advertising, gambling, pornography or no text.
SECTION_RULES = [
    Rule("block", f"*/{word}/*")
    for word in ("ads", "banner", "betting", "cart", "casino", "checkout", "login", "poker", "porn", "tracking", "xxx")
]


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting host rule decides (of equals, the one last in the
    alphabet), then the longest rule with ``*``, then ``default``; ``rule`` names
    host rules only. A URL that is null or has no ``://`` has an empty host and
    path and gets ``default``. Every row is judged for itself, repeated or not.
    Columns of the pages named like results are replaced.
    """
    spark = pages.sparkSession
    tokens = lambda column: F.array_distinct(F.regexp_extract_all(column, F.lit(f"({_TOKEN})"), 1))
    pages = pages.drop("host", "path", "rule", "verdict")
    addresses = pages.select(
        F.struct("*").alias("page"), F.monotonically_increasing_id().alias("row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")
    ).withColumn("address", F.concat("host", "path"))
    listed = spark.createDataFrame(
        [(r.pattern, r.action, r.regex, not r.anywhere, r.tokens) for r in rules],
        "rule string, action string, regex string, by_host boolean, tokens array<string>",
    )
    literals = listed.select(F.explode("tokens").alias("token")).distinct()
    frequencies = (
        addresses.select(F.explode(tokens(F.col("address"))).alias("token"))
        .join(broadcast_if_small(literals), "token")
        .groupBy("token")
        .count()
    )
    # A rule without a whole token is filed under the empty one, which every URL has.
    index = (
        listed.select("*", F.explode_outer("tokens").alias("token"))
        .join(broadcast_if_small(frequencies), "token", "left")
        .groupBy("rule", "action", "regex", "by_host")
        .agg(F.min_by(F.coalesce("token", F.lit("")), F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    )
    candidates = addresses.withColumn("token", F.explode(F.array_append(tokens(F.col("address")), F.lit("")))).join(
        broadcast_if_small(index), "token", "left"
    )
    fits = F.expr("regexp_like(address, regex)")
    best = F.max(F.when(fits, F.struct("by_host", F.length("rule").alias("size"), "rule", "action")))
    return (
        candidates.groupBy("row", "page", "host", "path")
        .agg(best.alias("best"))
        .select(
            "page.*",
            "host",
            "path",
            F.when(F.col("best.by_host"), F.col("best.rule")).alias("rule"),
            F.coalesce("best.action", F.lit(default)).alias("verdict"),
        )
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every URL of ``pages`` judged by the host and section rules."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, HOST_RULES + SECTION_RULES).drop("url")


# What the host rules say, for comparison.
HOST_RULE_SQL = r"""
WITH parts AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)', 1, 's'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '^.*?://[^/?#]*([^?#]*)', 1, 's') AS path
  FROM pages),
rules(rule_host, rule_path) AS (
  VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/'))
SELECT page_id, host, path,
       (SELECT arg_max(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
        WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)) AS rule
FROM parts
"""
