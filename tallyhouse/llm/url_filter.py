"""Judging URLs by rules, and by character language models where no rule applies.

URLs that a rule allows or blocks train two variable-order Markov models of characters.
Each order is smoothed by the one below it. An undecided URL is judged by the difference
of its log-likelihoods under the two models, divided by its length and compared with a
threshold between the scores of the allowed and of the blocked URLs.

Both models live in one table of character sequences with the log-ratio of each, so that
scoring is a join and a sum. Its size is bounded by the alphabet, not by the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shared import lower_ascii, stored

#: Characters of context of the highest order, and what lower orders weigh against counts.
ORDER, SMOOTHING = 4, 2.0

#: Chance of a character nothing is known about.
UNIFORM = 1 / 256


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("com", "/", True),
    Rule("example.com", "/en/", False),
    Rule("www.example.com", "/en/", True),
    Rule("net", "/es/", False),
    Rule("net", "/fr/", False),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_rule(host: Column, path: Column, rules: tuple[Rule, ...], value) -> Column:
    """``value(rule)`` of the longest rule that fits, else NULL."""
    chosen = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.host), len(r.path))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.lit(value(rule))).otherwise(chosen)
    return chosen


def _sequences(url: Column) -> Column:
    """Every character of a URL with the ``ORDER`` characters before it."""
    padded = F.concat(F.lit("\n" * ORDER), url)
    return F.when(
        F.length(url) > 0,
        F.transform(F.sequence(F.lit(1), F.length(url)), lambda i: F.substring(padded, i, F.lit(ORDER + 1))),
    ).otherwise(F.array().cast("array<string>"))


def _log_ratios(sequences: DataFrame) -> DataFrame:
    """Per character sequence, the log-ratio of its last character's chances in the two models.

    ``sequences`` has a row for each distinct ``sequence`` with its counts in allowed and
    in blocked URLs.
    """
    orders = F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("order")
    ends = sequences.select("sequence", "allowed", "blocked", orders).withColumn(
        "end", F.expr("right(sequence, order + 1)")
    )
    counts = ends.groupBy("order", "end").agg(F.sum("allowed").alias("a"), F.sum("blocked").alias("b"))
    counts = counts.withColumn("context", F.expr("left(end, order)"))
    contexts = counts.groupBy(F.col("order").alias("o"), F.col("context").alias("c")).agg(
        F.sum("a").alias("all_a"), F.sum("b").alias("all_b")
    )
    counts = counts.join(contexts, (F.col("order") == F.col("o")) & (F.col("context") == F.col("c"))).select(
        F.col("end").alias("of_end"), F.struct("order", "a", "all_a", "b", "all_b").alias("level")
    )

    def chance(levels: Column, count: str, total: str) -> Column:
        return F.aggregate(
            levels, F.lit(UNIFORM), lambda p, x: (x[count] + SMOOTHING * p) / (x[total] + SMOOTHING)
        )

    levels = F.sort_array(F.collect_list("level"))
    return (
        ends.join(counts, F.col("end") == F.col("of_end"))
        .groupBy(F.col("sequence").alias("of_sequence"))
        .agg(levels.alias("levels"))
        .select("of_sequence", F.log(chance(F.col("levels"), "a", "all_a") / chance(F.col("levels"), "b", "all_b")).alias("ratio"))
    )


def judge(pages: DataFrame, url: str = "url", key: str = "page_id", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """A verdict on every row of ``pages``.

    ``rules`` is a short list; the longest that fits decides. Returns ``key``, ``host``,
    ``path``, ``rule`` (NULL where none fits), ``score`` (log-ratio per character, NULL for a URL
    without characters) and ``verdict``. URLs without characters, and all undecided ones where
    the rules allow or block nothing to learn from, are allowed. ``key`` should be unique: rows
    that share a key and a URL share a score.
    """
    parsed = stored(
        pages.select(
            F.col(key).alias("key"), F.coalesce(F.col(url), F.lit("")).alias("url"), host_of(F.col(url)).alias("host"),
            path_of(F.col(url)).alias("path"),
        ).select(
            "*", _first_rule(F.col("host"), F.col("path"), rules, lambda r: r.name).cast("string").alias("rule"),
            _first_rule(F.col("host"), F.col("path"), rules, lambda r: r.allow).cast("boolean").alias("allow"),
        ),
        "urls",
    )
    urls = parsed.groupBy("url").agg(
        F.count(F.when(F.col("allow"), 1)).alias("allowed"), F.count(F.when(~F.col("allow"), 1)).alias("blocked")
    )
    places = urls.select("url", "allowed", "blocked", F.explode(_sequences(F.col("url"))).alias("sequence"))
    known = places.groupBy("sequence").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    scored = stored(
        places.join(_log_ratios(stored(known, "sequences")), F.col("sequence") == F.col("of_sequence"))
        .groupBy(F.col("url").alias("of_url"))
        .agg(F.avg("ratio").alias("score"), F.first("allowed").alias("allowed"), F.first("blocked").alias("blocked")),
        "scores",
    )
    allowed, blocked = F.when(F.col("allowed") > 0, F.col("score")), F.when(F.col("blocked") > 0, F.col("score"))
    seen = scored.agg(
        F.avg(allowed).alias("a"), F.stddev_pop(allowed).alias("sa"), F.avg(blocked).alias("b"), F.stddev_pop(blocked).alias("sb")
    ).first()
    threshold = None
    if seen["a"] is not None and seen["b"] is not None:
        spread = seen["sa"] + seen["sb"]
        # As many standard deviations below the allowed mean as above the blocked one.
        threshold = (seen["a"] * seen["sb"] + seen["b"] * seen["sa"]) / spread if spread else (seen["a"] + seen["b"]) / 2
    likely = F.coalesce(F.col("score") >= F.lit(threshold).cast("double"), F.lit(True))
    return parsed.join(scored.select("of_url", "score"), F.col("url") == F.col("of_url"), "left").select(
        F.col("key").alias(key), "host", "path", "rule", "score",
        F.when(F.coalesce("allow", likely), "allow").otherwise("block").alias("verdict"),
    )
