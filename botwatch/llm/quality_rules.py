"""Quality rules: a ledger of failure bits and measurements per document.

``ledger`` measures every text once, evaluates every rule on the
measurements and stores one bit per failed rule.  Policies are versioned
sets of rules: applying another one, or asking what a rule alone rejects,
works on the stored bits and never reads a text again.

Only built-in Spark functions are used.  Words are runs of characters other
than space, tab and the line-break characters.  A null or empty text has no
words, so it fails ``too_few_words``.  Every input row gives one ledger row,
repeated rows included.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_capitals")


@dataclass(frozen=True)
class Rule:
    """A rule fails a document when ``fails`` holds on its measurements."""

    name: str
    fails: Callable[[], Column]


# The bit of a rule is its place in this list: add rules at the end only.
RULES = (
    Rule("too_few_words", lambda: F.col("n_words") < 10),
    Rule("repeated_windows", lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    Rule("many_symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    # A few repeated lines in a short text are common and harmless.
    Rule("repeated_lines", lambda: (100 * F.col("n_dup_lines") > 30 * F.col("n_lines"))
         & (F.col("n_dup_lines") >= 5)),
    Rule("odd_word_length", lambda: (F.col("word_chars") < 2 * F.col("n_words"))
         | (F.col("word_chars") > 20 * F.col("n_words"))),
    Rule("mostly_capitals", lambda: 2 * F.col("n_capitals") > F.col("word_chars")),
)

BASE_RULES = ("too_few_words", "repeated_windows")

# Versioned policies: a document is rejected when it fails any of the rules.
POLICIES = {
    "base": BASE_RULES,
    "v1": (*BASE_RULES, "many_symbols", "repeated_lines"),
    "v2": tuple(r.name for r in RULES),
}


def mask(rules: Sequence[str]) -> int:
    """The bits of the named rules."""
    places = {r.name: i for i, r in enumerate(RULES)}
    return sum(1 << places[name] for name in set(rules))


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def _measured(docs: DataFrame, text_col: str) -> DataFrame:
    """``row`` (all input columns) and the measurements.

    Each step is a projection of its own, so a long array is computed once.
    """
    df = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("t"))
    lines = F.filter(F.split("t", "\n", -1), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
    df = df.select(
        "row",
        F.array_remove(F.split(F.translate("t", BLANKS, " " * len(BLANKS)), " ", -1), "")
        .alias("words"),
        lines.alias("lines"),
        F.char_length("t").alias("chars"),
        _without(F.col("t"), BLANKS).alias("word_chars"),
        _without(F.col("t"), SYMBOLS).alias("plain_chars"),
        _without(F.col("t"), CAPITALS).alias("small_chars"))
    # One hash per window of words, in order; equal hashes within a text are equal windows.
    windows = F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))
    df = df.select(
        "row", F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        (F.col("chars") - F.col("plain_chars")).cast("long").alias("n_symbols"),
        (F.col("chars") - F.col("small_chars")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= WINDOW, windows)
        .otherwise(F.array().cast("array<bigint>")).alias("windows"))
    # Only texts with a repeated window are sorted: equal hashes then lie side by side.
    kept = [c for c in df.columns if c != "windows"]
    df = df.select(*kept, F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ).alias("sorted"))
    repeated = F.array_sort(F.filter(F.transform("sorted", lambda s, k: F.when(
        (s["h"] == F.when(k > 0, F.get("sorted", k - 1)["h"]))
        | (s["h"] == F.get("sorted", k + 1)["h"]), s["i"])), lambda i: i.isNotNull()))
    covered = F.aggregate(
        repeated, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + WINDOW).alias("end"),
                              (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n")))["n"]
    return df.select(*[c for c in kept],
                     F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _with_bits(docs: DataFrame, text_col: str) -> DataFrame:
    bits = F.lit(0).cast("long")
    for place, rule in enumerate(RULES):
        bits = bits + F.when(rule.fails(), F.lit(1 << place)).otherwise(F.lit(0)).cast("long")
    return _measured(docs, text_col).select("row", *MEASURES, bits.alias("failed_rules"))


def ledger(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: its id, the measurements and ``failed_rules`` (one bit per rule)."""
    return (_with_bits(docs.select(id_col, text_col), text_col)
            .select(F.col("row")[id_col].alias(id_col), *MEASURES, "failed_rules"))


def passes(policy: str, bits: str = "failed_rules") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(bits).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def keep_passing(docs: DataFrame, policy: str = "v2", text_col: str = "text") -> DataFrame:
    """The documents that pass a policy, with all their columns.

    Rows are dropped by a generator: the optimizer would copy a filter's
    condition, measurements and all, below every step that they build on.
    """
    kept = F.when(passes(policy), F.array("row"))
    return _with_bits(docs, text_col).select(F.inline(kept))


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does, from the ledger alone.

    Per rule: ``failed`` documents, and ``failed_alone``, those that the
    policy would keep without the rule.  The ledger is first reduced to one
    row per combination of bits, so its size does not matter afterwards.
    """
    all_bits = mask(POLICIES[policy])
    combos = (rows.select(F.col("failed_rules").bitwiseAND(F.lit(all_bits)).alias("bits"))
              .groupBy("bits").agg(F.count("*").alias("n")))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask([name])).alias("bit"))
                                for name in POLICIES[policy]])).alias("r")
    return (combos.select("bits", "n", rules)
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))
                       .otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))
                       .otherwise(0)).alias("failed_alone")))
