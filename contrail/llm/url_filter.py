"""URL rules looked up exactly in a Bloom filter cascade, without joining the URLs.

A Bloom filter says yes to all it was given and, now and then, to others. But
a corpus has a known set of keys, so its false positives can be listed and
given to a second filter, whose own false positives among the listed keys go
to a third, and so on until none are left. For every key of the corpus the
first filter that says no then settles the matter: in place of a join, a URL
costs a few looks into small bit arrays that travel with the query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.corpus import table

BITS_PER_KEY, HASHES = 10, 4

# Rules as host and path: what they allow or block holds for the host, its subdomains, and paths that start so.
ALLOWED = ("org/", "com/fr/")
BLOCKED = ("example.org/es/", "example.org/en/1", "com/de/")
# Hosts, with their subdomains, blocked where no rule speaks: sellers of pills, link farms, gambling, trackers and adult pages.
BLOCKED_HOSTS = tuple(f"{name}.example.{ending}/" for name in ("cheap-pills", "spam-farm", "casino-win", "free-bets", "ads-track", "adult-x")
                      for ending in ("com", "net", "org"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _places(key: Column, level: int, bits: int) -> Column:
    """The bits of a key in the filter of a level."""
    return F.array(*(F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)))


def _filter(keys: DataFrame, level: int, count: int) -> Callable[[Column], Column]:
    """Membership test of a Bloom filter over the column ``key``; its bit array grows with the number of keys only."""
    bits = 64 * (count * BITS_PER_KEY // 64 + 1)
    words = dict(keys.select(F.explode(_places(F.col("key"), level, bits)).alias("bit"))
                 .groupBy(F.floor(F.col("bit") / 64).cast("int").alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("set")).collect())
    array = F.lit([words.get(i, 0) for i in range(bits // 64)]).cast("array<bigint>")
    return lambda key: F.forall(_places(key, level, bits), lambda bit: F.getbit(
        F.get(array, F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1)


def cascade(listed: DataFrame, universe: DataFrame) -> Callable[[Column], Column]:
    """Exact test of membership in ``listed`` for every key of ``universe`` (both: one column, ``key``).

    Levels alternate: listed keys, other keys that pass, listed keys that pass
    those, until nobody is let through in error.
    """
    listed = listed.where("key is not null").distinct()
    others = universe.where("key is not null").distinct().join(F.broadcast(listed), "key", "left_anti")
    levels, inside, outside = [], listed, others
    while count := inside.count():
        passes = _filter(inside, len(levels), count)
        levels.append(passes)
        inside, outside = outside.where(passes(F.col("key"))), inside

    def contains(key: Column) -> Column:
        verdict = F.lit(len(levels) % 2 == 1)
        for level in range(len(levels) - 1, -1, -1):
            verdict = F.when(~levels[level](key), F.lit(level % 2 == 1)).otherwise(verdict)
        return verdict

    return contains


def rule_keys(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """What a rule fitting the URL would have to be: one key for each number of host labels and path length in ``rules``."""
    shapes = {(rule.partition("/")[0].count(".") + 1, len(rule) - rule.index("/")) for rule in rules}
    labels = F.size(F.split(host, r"\."))
    keys = [F.when((host != "") & (labels >= n) & (F.length(path) >= length),
                   F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, length))) for n, length in sorted(shapes)]
    return F.filter(F.array(*keys), lambda key: key.isNotNull()) if keys else F.array().cast("array<string>")


def judge(pages: DataFrame, allowed: Iterable[str], blocked: Iterable[str], blocked_hosts: Iterable[str] = ()) -> DataFrame:
    """(page_id, host, path, rule, verdict) per row of ``pages``.

    The longest fitting rule decides (of equally long ones, the last by
    alphabet; a rule both allowed and blocked blocks). Without one, hosts in
    ``blocked_hosts`` and their subdomains are blocked and the rest allowed.
    Rules are written ``host/path``. Null urls have no host and are allowed.
    """
    spark, allowed, blocked, blocked_hosts = pages.sparkSession, tuple(allowed), tuple(blocked), tuple(blocked_hosts)
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    rules = (*allowed, *blocked)
    keyed = parts.select("*", rule_keys(F.col("host"), F.col("path"), rules).alias("keys"),
                         rule_keys(F.col("host"), F.lit("/"), blocked_hosts).alias("host_keys"))
    keys = lambda listed: spark.createDataFrame([(key,) for key in listed], "key string")
    universe = keyed.select(F.explode("keys").alias("key"))
    is_rule, is_blocked = cascade(keys(rules), universe), cascade(keys(blocked), universe)
    on_list = cascade(keys(blocked_hosts), keyed.select(F.explode("host_keys").alias("key")))
    fitting = F.array_max(F.transform(F.filter("keys", is_rule), lambda key: F.struct(F.length(key).alias("length"), key.alias("key"))))
    ruled = keyed.select("page_id", "host", "path", "host_keys", fitting["key"].alias("rule"))
    blocks = F.when(F.col("rule").isNotNull(), is_blocked(F.col("rule"))).otherwise(F.exists("host_keys", on_list))
    return ruled.select("page_id", "host", "path", "rule", F.when(blocks, "block").otherwise("allow").alias("verdict"))


def url_verdicts(spark: SparkSession, tables_dir: str, blocked_hosts: Iterable[str] = BLOCKED_HOSTS) -> DataFrame:
    """Verdict on every page's URL by the library's rules and a list of blocked hosts."""
    return judge(table(spark, tables_dir, "pages"), ALLOWED, BLOCKED, blocked_hosts)
