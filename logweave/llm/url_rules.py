"""URL filters: allow and block rules on hosts and their paths.

Each URL is expanded into the host suffixes and folder prefixes under which a
rule for it could be filed. URLs and rules meet on the first digits of the
digest of such an expression; the full digest and the rule's whole path confirm
the match, and the most specific rule decides.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT_DIGEST = 8    # hex digits of the join key


def url_host(url: Column) -> Column:
    """The host: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path: what follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _expressions(host: Column, path: Column, labels: int, shallow: int, deep: int) -> Column:
    """Host suffixes of up to ``labels`` labels, each with the path's folders of the given depths."""
    names, folders = F.split(host, r"\."), F.split(path, "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
                           lambda n: F.array_join(F.slice(names, -n, n), "."))
    last = F.least(F.size(folders) - 1, F.lit(deep))
    prefixes = F.when(last >= shallow, F.transform(
        F.sequence(F.lit(shallow), last),
        lambda n: F.concat(F.array_join(F.slice(folders, 1, n), "/"), F.when(n > 0, "/").otherwise("")))
    ).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Decide for each URL whether it is allowed or blocked.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains if the URL's path starts with the
    rule's path. The longest fitting rule wins (host and path together, then
    the longer host); between equal rules, ``block`` wins. Rules with a null
    are ignored.

    Returns one row per row of ``urls``, repeats included: the id, ``host``,
    ``path``, ``rule`` (null if none fits) and ``verdict`` (``default`` if
    none fits). A null URL, or one without ``://``, has an empty host and path.
    Other columns are not carried along.

    Only narrow expressions are joined. The rules are broadcast if they are
    small enough by Spark's own threshold and shuffled otherwise.
    """
    rules = rules.select(F.translate("host", ascii_uppercase, ascii_lowercase).alias("rule_host"),
                         F.col("path").alias("rule_path"),
                         (F.col("verdict") == "block").alias("blocks")).dropna()
    folder = F.regexp_extract("rule_path", r"^([^/]*/)*", 0)
    depth = F.size(F.split("rule_path", "/")) - 1
    # no URL needs to be expanded further than the deepest rule
    labels, shallow, deep = rules.agg(F.max(F.size(F.split("rule_host", r"\."))), F.min(depth), F.max(depth)).first()
    filed = rules.select("*", F.sha2(F.concat("rule_host", folder), 256).alias("rule_digest")) \
        .withColumn("short", F.substring("rule_digest", 1, SHORT_DIGEST))

    pages = urls.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path")) \
        .groupBy("id", "host", "path").agg(F.count("*").alias("copies"))
    probes = pages.select("*", F.explode_outer(
        _expressions(F.col("host"), F.col("path"), labels or 1, shallow or 0, deep or 0)).alias("expression")) \
        .withColumn("digest", F.sha2("expression", 256)).drop("expression") \
        .withColumn("short", F.substring("digest", 1, SHORT_DIGEST))
    fits = (F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))
    rule = F.struct((F.length("rule_host") + F.length("rule_path")).alias("length"),
                    F.length("rule_host").alias("host_length"), "blocks",
                    F.concat("rule_host", "rule_path").alias("rule"))
    best = probes.join(filed, (probes["short"] == filed["short"]) & fits, "left") \
        .groupBy("id", "host", "path", "copies") \
        .agg(F.max(F.when(F.col("rule_path").isNotNull(), rule)).alias("best"))
    verdict = F.when(F.col("best").isNull(), default).when(F.col("best.blocks"), "block").otherwise("allow")
    return best.select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                       verdict.alias("verdict"),
                       F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")
