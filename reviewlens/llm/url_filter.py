"""Allowing or blocking URLs by a list of hosts and path beginnings.

An entry ``(host, path, verdict)`` fits its host and all subdomains where the URL's path starts
with the entry's path; the longest fitting entry decides.  A URL is turned into the entries that
could fit it, and a blocked Bloom filter of the listed ones drops nearly all of these before an
exact hash join with the list, which removes the filter's false positives.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each listed entry, bits set for each, and the most 512-bit blocks (8 MB).
BITS_PER_ENTRY, PROBES, MOST_BLOCKS = 16, 8, 1 << 17
BLOCK_WORDS = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null URL or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def _probes(key: Column, blocks: int) -> list[tuple[Column, Column]]:
    """The words of the filter, and the bit in each, that stand for ``key``: all in one block."""
    block = F.pmod(F.xxhash64(key), F.lit(blocks)) * BLOCK_WORDS
    spread = F.xxhash64(key, F.lit("bits"))
    return [((block + i).cast("int"), F.pmod(F.shiftright(spread, 6 * i), F.lit(64)).cast("int")) for i in range(PROBES)]


def _bit(n: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), n)


def _bloom(keys: DataFrame) -> tuple[Column, int]:
    """The filter as one array value of bounded size, and its number of blocks."""
    blocks = max(1, min(MOST_BLOCKS, keys.count() * BITS_PER_ENTRY // 512 + 1))
    probes = F.array(*[F.struct(w.alias("word"), b.alias("bit")) for w, b in _probes(F.col("key"), blocks)])
    bits = keys.select(F.explode(probes).alias("p")).select("p.word", _bit(F.col("p.bit")).alias("bits"))
    every = keys.sparkSession.range(blocks * BLOCK_WORDS).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = bits.union(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]).scalar(), blocks


def filter_urls(pages: DataFrame, listed: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """``key, host, path, rule, verdict`` for every row of ``pages``.

    ``rule`` is the deciding entry as host and path, null where none fits; the verdict is then
    ``default``.  Entries with a null part are ignored; of entries repeated with different
    verdicts, ``block`` wins.  Rows that repeat ``key`` are judged by their own URL.  Other
    columns are ignored, whatever their names.
    """
    entries = listed.where("host is not null and path is not null and verdict is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    entries = entries.withColumn("key", F.concat_ws("\n", "host", "path"))
    bloom, blocks = _bloom(entries.select("key"))
    lengths = entries.agg(F.collect_set(F.length("path"))).scalar()

    host, path = url_parts(F.col(url).cast("string"))
    parts = pages.select(F.col(key).alias("page"), host.alias("host"), path.alias("path"))
    # Each distinct host and path is judged once: hosts and pages repeat.
    asked = parts.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    could = asked.withColumn("n", F.explode(lengths)).where("n <= length(path)").withColumn("h", F.explode(hosts))
    could = could.select("host", "path", F.concat_ws("\n", "h", F.expr("substring(path, 1, n)")).alias("key"))
    hits = [F.get(bloom, word).bitwiseAND(_bit(bit)) != 0 for word, bit in _probes(F.col("key"), blocks)]
    possible = could.where(reduce(and_, hits))
    exact = possible.join(entries.select("key", F.col("host").alias("listed_host"), F.col("path").alias("listed_path"), "verdict"), "key")
    rule = F.concat("listed_host", "listed_path")
    longest = exact.groupBy("host", "path").agg(F.max(F.struct(F.length(rule).alias("n"), rule.alias("rule"), "verdict")).alias("best"))
    return parts.join(longest, ["host", "path"], "left").select(
        F.col("page").alias(key), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
