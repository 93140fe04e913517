"""Judge URLs by pattern rules that are indexed by their rarest literal token.

A rule is a regular expression over host and path. Its literal tokens, whole runs of letters and
digits, must occur in any URL that it fits. Each rule is filed under the one that is rarest in
the URLs at hand. A URL's own tokens fetch the rules filed under them, and only those run their
regular expression. All work is DataFrame operations.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.llm.components import stored


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path together; ``tokens`` are literals it needs.

    Of the rules that fit a URL, those with the higher ``rank`` win, then the longer ``name``.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 0


def prefix_rule(verdict: str, name: str) -> UrlRule:
    """A rule like ``example.net/en/``: the host, its subdomains, and paths that start so."""
    host, slash, path = name.partition("/")
    literal = host.lower() + slash + path
    pieces = re.findall(r"[A-Za-z0-9]+|[^A-Za-z0-9]+", literal)
    whole = pieces if not pieces[-1].isalnum() else pieces[:-1]
    return UrlRule(name, verdict, r"^([^/]*\.)?" + re.escape(literal).replace("/", r"\/"), tuple(p for p in whole if p.isalnum()), rank=1)


def path_word_rule(word: str) -> UrlRule:
    """Block URLs with a path segment of this name, such as ``/login/``."""
    return UrlRule(f"*/{word}", "block", rf"/{re.escape(word)}(/|\.|$)", (word,))


def host_word_rule(word: str) -> UrlRule:
    """Block hosts with this word in their name, such as ``ads-track.example.org``."""
    return UrlRule(f"{word}.*", "block", rf"^(?:[^/]*[.-])?{re.escape(word)}[.-]", (word,))


#: Advertising hosts, and path segments of pages without text worth keeping.
SERVICE_PAGES = (
    *(host_word_rule(w) for w in ("ads", "adserver", "tracker")),
    *(path_word_rule(w) for w in ("login", "signup", "cart", "checkout", "search", "ads", "tracking")),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages`` as struct ``judged``.

    ``rule`` names the winning rule, else it is NULL and the verdict is ``default``. Each different
    address is judged once, so repeated URLs cost one look-up. NULL, malformed and empty URLs have
    an empty host and path, fit no rule and get the default. An empty table gives no rows.
    """
    host, path = url_parts(F.col(url_col).cast("string"))
    parts = pages.withColumns({"judged_host": host, "judged_path": path}).withColumn("judged_key", F.concat("judged_host", "judged_path"))
    words = (
        parts.select(F.col("judged_key").alias("key"))
        .distinct()
        .withColumn("token", F.explode(F.array_union(F.split("key", "[^A-Za-z0-9]+"), F.array(F.lit("")))))
    )
    table = spark.createDataFrame([(r.name, r.verdict, r.pattern, list(r.tokens), r.rank) for r in rules], "rule string, verdict string, pattern string, tokens array<string>, rank int")
    # Every address has the empty token, which fetches the rules without a literal one.
    literals = table.withColumn("token", F.explode_outer("tokens")).drop("tokens").fillna("", "token")
    known = words.join(F.broadcast(literals.select("token").distinct()), "token").groupBy("token").agg(F.count("*").alias("uses"))
    rarest = Window.partitionBy("rule", "pattern").orderBy(F.coalesce("uses", F.lit(0)), "token")
    index = stored(spark, literals.join(known, "token", "left").withColumn("nth", F.row_number().over(rarest)).filter("nth = 1").drop("nth", "uses"), "url-rules")
    order = F.struct("rank", F.length("rule"), "rule")
    found = (
        words.join(index, "token")
        .filter(F.rlike("key", F.col("pattern")))
        .groupBy("key")
        .agg(F.max_by(F.struct("rule", "verdict"), order).alias("hit"))
    )
    judged = F.struct(F.col("judged_host").alias("host"), F.col("judged_path").alias("path"), F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit(default)).alias("verdict"))
    return parts.join(found, parts["judged_key"] == found["key"], "left").withColumn("judged", judged).select(*[pages[c] for c in pages.columns], "judged")
