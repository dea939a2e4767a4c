"""Judge URLs by a few prefix rules and a list of blocked URLs of any size.

Listed URLs are compared in canonical form.  A blocked Bloom filter of the
list, one table row per block of 512 bits, is broadcast; it lets URLs through
that are surely not listed, where they stand.  Only possible hits are shuffled
to an exact hash join with the list, which removes the false positives.  The
filter has a largest size: a longer list makes it pass more rows on, never
decide otherwise.

All of it is DataFrame functions.  The URLs are read twice, once for each way.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.llm.tables import looked_up, stored

WORDS = 8  # of 64 bits in a block; a key sets one bit in each
KEYS_PER_BLOCK = 32
MAX_BLOCKS = 1 << 20  # 64 MB of bits

ALLOW, BLOCK = "allow", "block"

# Query parameters that tell where a visitor came from, not what the page is.
TRACKING = r"^(utm_[^=]*|gclid|fbclid|ref)(=|$)"


@dataclass(frozen=True)
class Rule:
    """A verdict on a host, its subdomains included, below a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column | str) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column | str) -> Column:
    """Text between the host and the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column | str) -> Column:
    """One text for all spellings of a URL; null without a host.

    Scheme, default port, a final slash, fragment and tracking parameters
    make no difference, nor does the order of the other parameters.
    """
    host = F.regexp_replace(host_of(url), r"\.?(:80|:443)?$", "")
    path = F.regexp_replace(path_of(url), "/+$", "")
    sent = F.split(F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_sort(F.filter(sent, lambda p: (p != "") & ~p.rlike(TRACKING)))
    query = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&")))
    return F.when(host != "", F.concat(host, path, F.coalesce(query, F.lit(""))))


def rule_of(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of name and verdict; null if none does.

    Of rules of one length the one with the longer host wins, then a block.
    """
    order = sorted(rules, key=lambda r: (-len(r.name), -len(r.host), r.verdict != BLOCK))
    return F.coalesce(F.lit(None).cast("struct<name:string,verdict:string>"), *[
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")))
        for r in order])


def _with_place(rows: DataFrame, blocks: int) -> DataFrame:
    """Add the ``block`` of each row's ``key`` and the key's ``bit0``, ``bit1``... in its words."""
    spread = rows.withColumns({"block": F.pmod(F.xxhash64("key"), F.lit(blocks)),
                               "_spread": F.xxhash64(F.lit(WORDS), "key")})
    one = F.lit(1).cast("long")
    return spread.withColumns({
        f"bit{i}": F.call_function("shiftleft", one, F.shiftright("_spread", 6 * i)
                                   .bitwiseAND(F.lit(63)).cast("int"))
        for i in range(WORDS)}).drop("_spread")


def filter_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The Bloom filter of a table of ``key``: ``block`` and its words; empty blocks are absent."""
    return _with_place(listed, blocks).groupBy("block").agg(
        *[F.bit_or(f"bit{i}").alias(f"word{i}") for i in range(WORDS)])


def judge(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = (),
          url_col: str = "url") -> DataFrame:
    """Verdict on every row of ``pages``: ``row`` (the row itself), host, path, rule, verdict.

    ``listed`` has one column of URLs to block, in any spelling.  A rule that
    fits decides; without one a listed URL is blocked and any other allowed.
    A null or empty URL, or one without ``://``, has an empty host and path
    and is allowed, and such entries of the list are ignored.  Repeated rows
    each get their verdict; empty tables give no rows, an empty list blocks
    nothing.
    """
    keys = stored(listed.select(canonical(F.col(listed.columns[0])).alias("key"))
                  .where("key IS NOT NULL").distinct(), "listed-urls")
    blocks = min(MAX_BLOCKS, keys.count() // KEYS_PER_BLOCK + 1)
    rows = pages.select(F.struct("*").alias("row"), host_of(url_col).alias("host"),
                        path_of(url_col).alias("path"), canonical(url_col).alias("key"))
    rows = rows.withColumn("fits", rule_of(F.col("host"), F.col("path"), rules))
    # The number of blocks, and so what is broadcast, has a fixed limit.
    met = _with_place(rows, blocks).join(F.broadcast(filter_blocks(keys, blocks)), "block", "left")
    has_all = F.lit(True)
    for i in range(WORDS):
        has_all &= F.col(f"word{i}").bitwiseAND(F.col(f"bit{i}")) == F.col(f"bit{i}")
    possible = F.col("fits").isNull() & F.col("key").isNotNull() & F.coalesce(has_all, F.lit(False))
    out = ["row", "host", "path", F.col("fits.name").alias("rule")]
    passed = met.where(~possible).select(
        *out, F.coalesce("fits.verdict", F.lit(ALLOW)).alias("verdict"))
    found = looked_up(met.where(possible).select("row", "host", "path", "fits", "key"),
                      keys.withColumn("hit", F.lit(True)), ["key"], "left")
    return passed.unionByName(found.select(
        *out, F.when(F.col("hit"), BLOCK).otherwise(ALLOW).alias("verdict")))
