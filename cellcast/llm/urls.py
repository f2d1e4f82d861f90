"""Page filter: which URLs a list of URLs blocks, and rules on hosts and paths block or allow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of the filter per listed URL or rule, and bits that each sets.
BITS_PER_ENTRY = 16
BITS_SET = 3

#: Query parameters that don't change a page.
TRACKING = "^(utm_[^=]*|ref|fbclid|gclid)(=|$)"

#: Stands before blocked URLs among the entries; no host begins with it.
URL_MARK = "/"

#: Words of 64 bits that the filter has at most (it is sent to all machines). A longer list gets more
#: false hits, which the exact join removes.
MOST_WORDS = 1 << 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (
        F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower()),
        F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1),
    )


def canonical_url(url: Column) -> Column:
    """One form for URLs of the same page, or null for URLs without a host.

    Scheme, default port, fragment, tracking parameters and closing slashes don't count, nor does the order of parameters.
    """
    host, path = host_and_path(url)
    query = F.regexp_extract(url, "^[^?#]*\\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    page = F.concat(F.regexp_replace(host, ":(80|443)?$", ""), F.regexp_replace(path, "/+$", ""))
    return F.when(host != "", F.concat(page, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A rule table from host, path and verdict of each rule."""
    rows = [F.struct(*(F.lit(x).alias(n) for x, n in zip(r, ("host", "path", "verdict"), strict=True))) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _word(key: str, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words))


def _bits(key: str) -> Column:
    """The bits of an entry within its word of the filter."""
    bits = F.lit(0).cast("long")
    for k in range(BITS_SET):
        bits = bits.bitwiseOR(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({key}, 1), {6 * k}) & 63 as int))"))
    return bits


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame | None = None, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the
    URL's path starts with the rule's; the longest rule that fits decides, of equally long ones the
    first by text, and ``rule`` is its host and path. Where no rule fits, ``rule`` is null and ``verdict`` is
    ``block`` if the URL's canonical form is that of a ``url`` of ``blocked``, else ``default``. Null
    URLs and those without ``://`` have an empty host and path, which no rule fits and no list holds. Rules with a null
    or an empty host and blocked URLs without a host are left out. Rows keep their other columns; columns of the four names are replaced.

    The canonical form of each URL, and every part of it that could be a rule, are looked up in a blocked Bloom
    filter of all blocked URLs and rules, each of which sets its bits in one word. Only hits go to the exact join.
    """
    listed = (
        rules.where("host is not null and host != ''")
        .select(F.concat("host", F.lit(" "), F.coalesce("path", F.lit(""))).alias("key"), "verdict", F.coalesce("path", F.lit("")).alias("path"))
        .groupBy("key", "path")
        .agg(F.min("verdict").alias("listed"))
    )
    if blocked is not None:
        urls = blocked.select(F.concat(F.lit(URL_MARK), canonical_url(F.col("url"))).alias("key")).where("key is not null").distinct()
        listed = listed.unionByName(urls.withColumn("listed", F.lit("block")), allowMissingColumns=True)
    # Path lengths that occur in rules (null for blocked URLs): no more of them than the longest path has characters.
    known = listed.agg(F.count("*").alias("n"), F.collect_set(F.length("path")).alias("lengths")).first()
    words = min(MOST_WORDS, max(1, known["n"] * BITS_PER_ENTRY // 64 + 1))
    bloom = (
        listed.select(_word("key", words).alias("word"), _bits("key").alias("bits"))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("filter"))
    )
    url = F.col(url_col)
    host, path = host_and_path(url)
    labels = F.split("host", "\\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )
    lengths = F.filter(F.array(*map(F.lit, sorted(known["lengths"]))).cast("array<int>"), lambda n: n <= F.length("path"))
    parts = F.flatten(F.transform(suffixes, lambda s: F.transform(lengths, lambda n: F.concat(s, F.lit(" "), F.substring("path", F.lit(1), n)))))
    hits = (
        pages.select(url.alias("url"), host.alias("host"), path.alias("path"))
        .where("host != ''")
        .select("url", F.explode(F.array_append(parts, F.concat(F.lit(URL_MARK), canonical_url(F.col("url"))))).alias("key"))
        .withColumn("word", _word("key", words))
        .withColumn("bits", _bits("key"))
        .join(F.broadcast(bloom), "word")
        .where(F.col("bits").bitwiseAND(F.col("filter")) == F.col("bits"))
        .select("url", "key")
    )
    decided = (
        hits.join(listed.hint("shuffle_hash"), "key")
        .groupBy(F.col("url").alias("_url"))
        .agg(F.min(F.struct(F.col("path").isNull().alias("by_url"), -F.length("key"), F.col("key"), F.col("listed"))).alias("_best"))
    )
    return (
        pages.withColumns({"host": host, "path": path})
        .drop("rule", "verdict")
        .join(decided, url == F.col("_url"), "left")
        .withColumns({"rule": F.when(~F.col("_best.by_url"), F.replace("_best.key", F.lit(" "), F.lit(""))), "verdict": F.coalesce("_best.listed", F.lit(default))})
        .drop("_url", "_best")
    )
