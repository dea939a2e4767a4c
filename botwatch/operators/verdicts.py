"""Analyst verdicts: conflicts, agreement with the rule, a learned bot score
and rule limits fitted to the verdicts.

Daily profiles are per (ip, UTC day of event time) over timed events with
an IP.  A verdict label is the majority of an IP-day's decided verdicts;
ties and undecided IP-days have no label.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.times import day_of_seconds, epoch_seconds, ts_lit
from botwatch.operators.blacklist import DEFAULT_TTL, keyed_at, mark_blocked
from botwatch.operators.joins import broadcast_if_small
from botwatch.operators.profiles import profile
from botwatch.operators.ranking import global_rank
from botwatch.operators.windows import passing_runs
from botwatch.rules import DEFAULT_RULES, BotRules

PROFILE_METRICS = ["events", "views", "clicks", "categories"]


def daily_profiles(events: DataFrame) -> DataFrame:
    """Per (ip, day): events, views, clicks, categories and views / (clicks + 1)."""
    timed = events.where((F.col("unix_time") > 0) & F.col("ip").isNotNull()).withColumn(
        "day", day_of_seconds("unix_time"))
    prof = profile(timed, ["ip", "day"])
    return prof.select("ip", "day", *PROFILE_METRICS,
                       (F.col("views") / (F.col("clicks") + 1)).alias("views_per_click1"))


def labels(verdicts: DataFrame) -> DataFrame:
    """Per (ip, day) the majority verdict; ties and undecided IP-days are absent."""
    votes = verdicts.where(F.col("is_bot").isNotNull()).groupBy(
        "ip", F.col("review_day").alias("day")).agg(
        F.count_if(F.col("is_bot") == 1).alias("_bot"),
        F.count_if(F.col("is_bot") == 0).alias("_human"))
    return votes.where(F.col("_bot") != F.col("_human")).select(
        "ip", "day", (F.col("_bot") > F.col("_human")).cast("int").alias("label"))


def labelled_profiles(events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Labelled IP-days with their profile; an IP-day without events has zeros."""
    prof = daily_profiles(events)
    joined = labels(verdicts).join(prof, ["ip", "day"], "left")
    return joined.select("ip", "day", "label",
                         *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                           for c in PROFILE_METRICS],
                         F.coalesce("views_per_click1", F.lit(0.0)).alias("views_per_click1"))


def predicted_bot(rules: BotRules = DEFAULT_RULES) -> Column:
    """The rule on a profile, with at least one view and one click."""
    return ((F.col("views") >= 1) & (F.col("clicks") >= 1)
            & (F.col("events") > rules.events_limit)
            & (F.col("categories") > rules.categories_limit)
            & (F.try_divide(F.col("views").cast("double"), F.col("clicks").cast("double"))
               > rules.ratio_limit))


def conflicts(verdicts: DataFrame) -> DataFrame:
    """IP-days with at least one bot and one human verdict, and their distinct reviewers."""
    return (verdicts.groupBy("ip", "review_day")
            .agg(F.count_if(F.col("is_bot") == 1).alias("bot_votes"),
                 F.count_if(F.col("is_bot") == 0).alias("human_votes"),
                 F.count_distinct("reviewer").alias("reviewers"))
            .where((F.col("bot_votes") >= 1) & (F.col("human_votes") >= 1)))


def agreement(events: DataFrame, verdicts: DataFrame, rules: BotRules = DEFAULT_RULES
              ) -> DataFrame:
    """Per review day: true/false positives and negatives of the rule against the labels."""
    lp = labelled_profiles(events, verdicts).withColumn("_pred", predicted_bot(rules))
    pos, pred = F.col("label") == 1, F.col("_pred")
    return lp.groupBy("day").agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn"))


def rule_set_precision(events: DataFrame, verdicts: DataFrame, rule_sets: list[dict]) -> DataFrame:
    """How well each rule set tells bots from humans, by the analysts' labels.

    A labelled IP-day is predicted bot when a window over its own events
    passes; only events of labelled IP-days are put into windows.  Columns:
    rule_id, rule_name, tp, fp, fn, tn, precision, recall, f1 (null where undefined).
    """
    marked = labels(verdicts)
    timed = events.where(F.col("unix_time") > 0).withColumn("day", day_of_seconds("unix_time"))
    own = timed.join(broadcast_if_small(marked.select("ip", "day")), ["ip", "day"])
    found = passing_runs(own, rule_sets, ["ip", "day"]).select("rule_id", "ip", "day").distinct()
    hits = found.join(marked, ["ip", "day"]).groupBy("rule_id").agg(
        F.count_if(F.col("label") == 1).alias("tp"), F.count_if(F.col("label") == 0).alias("fp"))
    names = events.sparkSession.createDataFrame(
        [(int(r["rule_id"]), str(r["rule_name"])) for r in rule_sets], "rule_id bigint, rule_name string")
    bots, humans = marked.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    counted = names.join(hits, "rule_id", "left").fillna(0, ["tp", "fp"]).withColumns(
        {"fn": F.lit(bots) - F.col("tp"), "tn": F.lit(humans) - F.col("fp")})
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    return counted.select(
        "rule_id", "rule_name", *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
        F.try_divide(tp, tp + fp).alias("precision"), F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"))


def releases(blacklisted: DataFrame, verdicts: DataFrame, as_of: datetime) -> DataFrame:
    """Blacklist entries with their IP's latest ``verdict`` and whether it releases them.

    A human verdict releases an entry written before it; an IP detected again
    after the verdict stays blocked.
    """
    latest = (verdicts.where(F.col("is_bot").isNotNull() & (F.col("reviewed_at") <= ts_lit(as_of)))
              .groupBy("ip").agg(F.max_by(F.struct("is_bot", "reviewed_at"),
                                          F.struct("reviewed_at", "review_id")).alias("_v")))
    freed = (F.col("_v.is_bot") == 0) & (F.col("_v.reviewed_at") > F.col("written_at"))
    return blacklisted.join(latest, "ip", "left").select(
        *blacklisted.columns, F.col("_v.is_bot").alias("verdict"),
        F.coalesce(freed, F.lit(False)).alias("released"))


FEATURES = ["f_events", "f_views", "f_clicks", "f_categories", "f_ratio"]


def _features(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.log1p(F.col(c).cast("double")).alias(f"f_{c}") for c in PROFILE_METRICS],
        F.log1p(F.col("views_per_click1")).alias("f_ratio"))


def _holdout(ip: str = "ip") -> Column:
    return F.crc32(F.col(ip).cast("binary")) % 2 == 1


def bot_scores(events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Learn a bot score from labelled IP-days with even crc32 of the IP; score all IP-days.

    A logistic regression on log-scaled profile metrics; the score is the
    predicted probability of a bot, in [0, 1].
    """
    train = _features(labelled_profiles(events, verdicts)).where(~_holdout())
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           maxIter=100),
    ])
    model = pipe.fit(train)
    scored = model.transform(_features(daily_profiles(events)))
    return scored.select("ip", "day", vector_to_array("probability")[1].alias("score"))


EVENTS_GRID = (1, 30)
CATEGORIES_GRID = (1, 20)
RATIO_GRID = [1.0 + 0.5 * k for k in range(15)]


def fit_rule_limits(events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The limit triple of the grid with the best F1 against the labels.

    A profile is predicted bot under (e, c, r) when it has a view and a click
    and events > e, categories > c, views / clicks > r.  Each profile passes
    exactly the triples below its own cell (largest e, c and r it exceeds),
    so profiles are counted per cell (at most 30 x 20 x 15 cells) and true
    and predicted positives of every triple are suffix sums over the cells.
    """
    spark = events.sparkSession
    e_lo, e_hi = EVENTS_GRID
    c_lo, c_hi = CATEGORIES_GRID
    lp = labelled_profiles(events, verdicts).where(F.col("events") > 0)
    ratio = F.try_divide(F.col("views").cast("double"), F.col("clicks").cast("double"))
    r_idx = sum((F.when(ratio > r, 1).otherwise(0) for r in RATIO_GRID), F.lit(0)) - 1
    cells = (lp.where((F.col("views") >= 1) & (F.col("clicks") >= 1))
             .select(F.least(F.col("events") - 1, F.lit(e_hi)).alias("e"),
                     F.least(F.col("categories") - 1, F.lit(c_hi)).alias("c"),
                     r_idx.alias("r"), "label")
             .where((F.col("e") >= e_lo) & (F.col("c") >= c_lo) & (F.col("r") >= 0))
             .groupBy("e", "c", "r").agg(F.count(F.lit(1)).alias("n"),
                                         F.sum("label").alias("p")))
    positives = lp.agg(F.sum("label")).first()[0] or 0
    n_e, n_c, n_r = e_hi - e_lo + 1, c_hi - c_lo + 1, len(RATIO_GRID)
    cell = F.col("id")
    grid = spark.range(n_e * n_c * n_r).select(
        (F.floor(cell / (n_c * n_r)) + e_lo).alias("e"),
        (F.floor(cell / n_r) % n_c + c_lo).alias("c"),
        (cell % n_r).alias("r"))
    dense = grid.join(cells, ["e", "c", "r"], "left").fillna(0, ["n", "p"])
    for dim, others in (("e", ["c", "r"]), ("c", ["e", "r"]), ("r", ["e", "c"])):
        w = Window.partitionBy(*others).orderBy(F.desc(dim)).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        dense = dense.withColumn("n", F.sum("n").over(w)).withColumn("p", F.sum("p").over(w))
    tp, pred = F.col("p").cast("double"), F.col("n").cast("double")
    fp, fn = pred - tp, F.lit(float(positives)) - tp
    scored = dense.select(
        F.col("e").cast("bigint").alias("events_limit"),
        F.col("c").cast("bigint").alias("categories_limit"),
        F.element_at(F.array(*[F.lit(r) for r in RATIO_GRID]), F.col("r").cast("int") + 1)
        .alias("ratio_limit"),
        F.try_divide(tp, pred).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0)).alias("f1"))
    return scored.orderBy(F.desc("f1"), F.desc("events_limit"), F.desc("categories_limit"),
                          F.desc("ratio_limit")).limit(1)


def review_queue(log: DataFrame, events: DataFrame, verdicts: DataFrame, as_of: datetime,
                 ttl: timedelta = DEFAULT_TTL) -> DataFrame:
    """Live blacklist entries without a decided verdict, those that block most events first.

    Columns: rank, ip, written_at, blocked_events.  Events blocked by any
    write of the IP count, copies included; entries that block none come last.
    """
    judged = verdicts.where(F.col("is_bot").isNotNull() & (F.col("reviewed_at") <= ts_lit(as_of)))
    waiting = keyed_at(log, as_of, ttl).join(judged.select("ip"), "ip", "left_anti").select("ip", "written_at")
    past = events.where((F.col("unix_time") > 0) & (F.col("unix_time") < epoch_seconds(as_of)))
    writes = log.join(waiting.select("ip"), "ip", "left_semi")
    blocked = (mark_blocked(past.select("ip", "unix_time"), writes, ttl).where("blocked")
               .groupBy("ip").agg(F.count(F.lit(1)).alias("n")))
    entries = waiting.join(blocked, "ip", "left").select(
        "ip", "written_at", F.coalesce("n", F.lit(0)).cast("bigint").alias("blocked_events"))
    return global_rank(entries, [F.desc("blocked_events"), F.asc("ip")]).select(
        "rank", "ip", "written_at", "blocked_events")
