"""Quality rules for documents, judged in the light of their host's record.

Every document is measured (words, symbols, repeated lines and passages) and
checked against two fixed rules and a set of softer ones. The failures are added
up per host, each host's failure rate is drawn towards the overall rate by an
empirical beta prior, so that a host with few documents is not judged on chance,
and the host's standing decides how much its documents may exceed the soft limits.

Everything is a built-in column expression. Only counts per host are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shared import WORD, let, stored, words_of

SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Limits:
    """What a document may show before it counts as failing.

    ``symbols`` and ``exclamations`` are per word, ``repeated_lines`` per line with a
    word. A host whose documents fail at most ``trusted_rate`` times as often as all do may
    exceed them by the factor ``trusted_slack``; one whose documents fail at least
    ``distrusted_rate`` times as often must stay below ``distrusted_slack`` times the limits.
    """

    min_words: int = 50
    repeated_words_pct: int = 50
    symbols: float = 0.15
    exclamations: float = 0.25
    repeated_lines: float = 0.5
    trusted_rate: float = 0.5
    trusted_slack: float = 1.5
    distrusted_rate: float = 2.0
    distrusted_slack: float = 0.5


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice."""
    last = F.size(words) - 3
    windows = F.when(
        last >= 1,
        F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda w, k: (F.get(ordered, k - 1)["hash"] == w["hash"]) | (F.get(ordered, k + 1)["hash"] == w["hash"]),
        )
        places = F.transform(twice, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))
        return F.size(F.array_distinct(F.flatten(places)))

    return let(
        windows,
        lambda w: F.when(
            F.size(F.array_distinct(w)) < F.size(w),
            let(F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))), covered),
        ).otherwise(0),
    )


def measures(text: Column) -> Column:
    """A struct of the counts the rules look at; NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"),
            let(
                lines,
                lambda x: F.struct(
                    F.size(x).cast("long").alias("all"),
                    (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"),
                ),
            ).alias("lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def _host_standing(measured: DataFrame, limits: Limits) -> DataFrame:
    """Per host, how far its documents may go: a factor on the soft limits."""
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("n"), F.sum((F.col("base_failed") | (F.col("excess") > 1)).cast("long")).alias("failed")
    )
    total = hosts.agg(
        F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum("failed").alias("failed"),
        F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("spread"),
    ).first()
    n = total["n"] or 1
    mean = (total["failed"] or 0) / n
    # Moments of the beta distribution. Rates also vary by chance, most where hosts have few documents;
    # only what they vary beyond that tells hosts apart. Hosts that don't differ get a prior worth many documents.
    within = mean * (1 - mean)
    beyond = (total["spread"] or 0) - n * mean**2 - (total["hosts"] - 1) * within
    weight = min(max(within * (n - (total["squares"] or 0) / n) / beyond - 1, 1.0), 1e4) if beyond > 0 else 1e4
    rate = (F.col("failed") + mean * weight) / (F.col("n") + weight)
    slack = (
        F.when(rate <= limits.trusted_rate * mean, limits.trusted_slack)
        .when(rate >= limits.distrusted_rate * mean, limits.distrusted_slack)
        .otherwise(1.0)
    )
    return hosts.select(F.col("host").alias("of_host"), rate.alias("host_failure_rate"), slack.alias("slack"))


def judge(
    docs: DataFrame, text: str = "text", host: str = "source", carry: tuple[str, ...] = ("doc_id",),
    limits: Limits = Limits(),
) -> DataFrame:
    """Measure and judge every row of ``docs``.

    Returns the columns named in ``carry`` as a struct ``row``, the measures, the
    host's failure rate, ``base_failed`` (too few words, or more than the allowed
    share of them in repeated windows) and ``kept``. Rows that occur twice are judged
    twice; documents without a host share the record of a host named NULL; an empty
    or NULL text has no words and fails. An empty table gives an empty result.
    """
    measured = docs.select(
        F.struct(*carry).alias("row"), F.col(host).cast("string").alias("host"), measures(F.col(text)).alias("m")
    ).select("row", "host", "m.*")
    words = F.greatest(F.col("n_words"), F.lit(1))
    measured = measured.select(
        "*",
        ((F.col("n_words") < limits.min_words)
         | (100 * F.col("n_repeat_words") > limits.repeated_words_pct * F.col("n_words"))).alias("base_failed"),
        F.greatest(
            F.col("n_symbols") / words / limits.symbols,
            F.col("n_exclamations") / words / limits.exclamations,
            F.col("lines.repeated") / F.greatest(F.col("lines.all"), F.lit(1)) / limits.repeated_lines,
        ).alias("excess"),
    )
    measured = stored(measured, "measured")
    standing = _host_standing(measured, limits)
    return measured.join(standing, F.col("host").eqNullSafe(F.col("of_host")), "left").select(
        "row", "n_words", "word_chars", "n_symbols", F.col("lines.repeated").alias("n_dup_lines"), "n_repeat_words",
        "host_failure_rate", "base_failed", (~F.col("base_failed") & (F.col("excess") <= F.col("slack"))).alias("kept"),
    )


def keep_good(docs: DataFrame, text: str = "text", host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns."""
    return judge(docs, text, host, tuple(docs.columns), limits).where("kept").select("row.*")
