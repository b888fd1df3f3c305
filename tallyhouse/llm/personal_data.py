"""Finding and redacting personal data.

Four kinds of identifiers have a form that can be checked: email and IP addresses,
payment card numbers and phone numbers. They are the seeds for finding others that lack
the form. The word before a seed is a pattern; a pattern is worth as much as the share of
its occurrences in the corpus that an identifier follows; and a candidate is worth as much as
the patterns it follows. Scores pass back and forth between patterns and candidates a few
times, so candidates found by one pattern can support another. Those that end with a high
score are reported as the kind of identifier their patterns introduce.

Candidates are words with a digit or an at sign, neighbouring ones taken together, and
whatever other word follows a pattern.

Everything is a built-in column expression or a join. Texts are read where they lie; only
identifiers, the words before them and word counts are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.shared import WORD, let, stored, words_of

KINDS = ("email", "ip", "card", "phone")

# The lookbehinds and possessive repeats change no match. They keep a search over a long
# run of letters or digits from starting again at each of them.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Words with a digit or an at sign that only blanks or a group of capitals part, from the first such character on.
LIKELY = (
    r"[0-9@][^\x20\x09-\x0D]*+"
    r"(?:[\x20\x09]++(?:[A-Z]++[\x20\x09]++)?+[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+)*+"
)

#: The last word of a text that a blank follows, and what comes after the last blank. Both begin where a word does.
LAST_WORD = r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++)[\x20\x09-\x0D]++[^\x20\x09-\x0D]*+$"
REST = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]*+$"

#: Most last words lie within so many characters of the end, which are searched first. ``INNER_WORD`` tells if this one does.
NEAR_CHARS, INNER_WORD = 48, r"[\x20\x09-\x0D][^\x20\x09-\x0D]++[\x20\x09-\x0D]++[^\x20\x09-\x0D]*+$"


#: Matches placed in a text at a time.
BLOCK = 256


@dataclass(frozen=True)
class Bootstrap:
    """How far found words are trusted: ``rounds`` of scoring, ``doubt`` occurrences added to
    every pattern's count, and the ``least`` score at which a word is reported."""

    rounds: int = 3
    doubt: float = 2.0
    least: float = 0.8


def _matches(text: Column, pattern: str, whole_words: bool = False) -> Column:
    """All matches with ``start`` and ``end`` in code points, the ``match`` and the word ``before`` it.

    With ``whole_words`` a match begins where its word does.
    """
    none = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        tail = F.right(x["gap"], F.lit(NEAR_CHARS))
        near = F.when(tail.rlike(INNER_WORD), tail).otherwise(x["gap"])
        rest = F.regexp_extract(near, REST, 0) if whole_words else F.lit("")
        item = F.struct(
            (start - F.length(rest)).alias("start"), end.alias("end"), F.concat(rest, x["match"]).alias("match"),
            F.lower(F.regexp_extract(near, LAST_WORD, 1)).alias("before"),
        )
        return F.struct(end.alias("at"), F.concat(state["all"], F.array(item)).alias("all"))

    def moved(items: Column, by: Column) -> Column:
        return F.transform(items, lambda m: F.struct(
            (m["start"] + by).alias("start"), (m["end"] + by).alias("end"), m["match"].alias("match"), m["before"].alias("before")
        ))

    def located(found: Column) -> Column:
        # Matches are placed within blocks first, then the blocks: growing one long array
        # match by match would take time with the square of their number.
        pairs = F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.struct(gap.alias("gap"), m.alias("match")))
        state = F.struct(F.lit(0).alias("at"), none.alias("all"))
        blocks = let(pairs, lambda p: F.transform(
            F.sequence(F.lit(0), F.size(found) - 1, F.lit(BLOCK)),
            lambda i: F.aggregate(F.slice(p, i + 1, F.least(F.lit(BLOCK), F.size(found) - i)), state, step),
        ))
        starts = lambda b: F.aggregate(b, F.array(F.lit(0)), lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + x["at"])))
        return let(blocks, lambda b: let(starts(b), lambda s: F.flatten(F.transform(b, lambda x, i: moved(x["all"], F.get(s, i))))))

    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, located(found)).otherwise(none),
    )


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""

    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = digit * (1 + (i + 1) % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _seeds(text: Column) -> Column:
    """The identifiers of the four checked kinds, each with the number of its kind."""
    part = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})$"
    found = (
        F.when(text.contains("@"), _matches(text, EMAIL)),
        F.filter(_matches(text, IP), lambda m: F.forall(F.split(m["match"], r"\."), lambda p: p.rlike(part))),
        F.filter(
            _matches(text, CARD), lambda m: (F.length(_digits(m["match"])) <= 19) & _passes_luhn(_digits(m["match"]))
        ),
        F.when(
            text.contains("+"),
            F.filter(_matches(text, PHONE), lambda m: F.length(_digits(m["match"])).between(10, 15)),
        ),
    )
    kind = lambda number: lambda m: F.struct(
        m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end"), m["match"].alias("match"),
        m["before"].alias("before"),
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int,match:string,before:string>>")
    return F.sort_array(F.concat(*(F.coalesce(F.transform(f, kind(i)), none) for i, f in enumerate(found))))


def _trimmed(word: Column) -> Column:
    """``word`` without its last punctuation."""
    return F.regexp_replace(word, r"[\]).,;:!?\"']+$", "")


def _scored_words(links: DataFrame, occurrences: DataFrame, settings: Bootstrap) -> tuple[DataFrame, DataFrame]:
    """Candidates that follow good patterns, with their score and kind, and the patterns
    seen often enough to be worth the least score if identifiers always follow.

    ``links`` has a row per pattern and candidate with the number ``n`` of times they meet and
    ``kind``, NULL where the candidate is not of a checked form. Where ``before`` is NULL, ``n``
    counts the times a candidate follows no pattern.
    """
    links = stored(
        links.join(occurrences, F.col("before") == F.col("pattern"), "left").where("pattern IS NOT NULL OR before IS NULL")
        .drop("pattern"), "links"
    )
    words = links.where("kind IS NOT NULL").select(F.col("match").alias("word"), "kind", F.lit(1.0).alias("score")).distinct()
    seeds = words
    for _ in range(settings.rounds):
        met = links.drop("kind").join(words, F.col("match") == F.col("word"))
        patterns = (
            met.groupBy("before", "kind").agg(
                F.sum(F.col("n") * F.col("score")).alias("good"), F.first("total").alias("total"),
            )
            .groupBy(F.col("before").alias("pattern"))
            .agg(F.max_by("kind", "good").alias("kind"), F.sum("good").alias("good"), F.first("total").alias("total"))
            .select("pattern", "kind", (F.col("good") / (F.col("total") + settings.doubt)).alias("worth"), F.col("total").alias("seen"))
            .where("worth > 0.01")
        )
        # The mean worth of the patterns before a word, over all its occurrences.
        found = (
            links.where("kind IS NULL").drop("kind").join(patterns, F.col("before") == F.col("pattern"), "left")
            .groupBy(F.col("match").alias("word"))
            .agg(F.max_by("kind", "worth").alias("kind"), (F.sum(F.col("n") * F.coalesce("worth", F.lit(0.0))) / F.sum("n")).alias("score"))
            .where("kind IS NOT NULL")
        )
        words = stored(seeds.unionByName(found), "words")
    return words.where(F.col("score") >= settings.least).join(seeds.select("word"), "word", "left_anti"), patterns.where(
        F.col("seen") >= settings.least * (F.col("seen") + settings.doubt)
    ).select("pattern")


def _followers(docs: DataFrame, text: str, patterns: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Links between ``patterns`` and the words without a digit or an at sign that follow them."""
    pairs = let(words_of(F.col(text)), lambda w: F.zip_with(
        w, F.slice(w, 2, F.size(w)), lambda a, b: F.struct(F.lower(a).alias("before"), b.alias("after"))
    ))
    met = stored(
        docs.select(F.inline(pairs)).where("after IS NOT NULL AND NOT after RLIKE '[0-9@]'")
        .join(patterns, F.col("before") == F.col("pattern"))
        .groupBy("before", _trimmed(F.col("after")).alias("match")).agg(F.count("*").alias("n")).where("match != ''"),
        "followers",
    )
    totals = vocabulary.groupBy(_trimmed(F.col("word")).alias("word")).agg(F.sum("total").alias("total"))
    elsewhere = (
        met.groupBy("match").agg(F.sum("n").alias("n")).join(totals, F.col("match") == F.col("word"))
        .select(F.lit(None).cast("string").alias("before"), "match", (F.col("total") - F.col("n")).alias("n"))
    )
    return met.unionByName(elsewhere).withColumn("kind", F.lit(None).cast("int"))


def _placed(docs: DataFrame, text: str, found: DataFrame) -> DataFrame:
    """Where the words ``found`` that have no digit or at sign stand: ``content`` and ``span``."""
    content = F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("content")
    letters = stored(found.where("NOT word RLIKE '[0-9@]'").select("word", "kind"), "letters")
    holders = (
        docs.select(content, F.explode(F.array_distinct(words_of(F.col(text)))).alias("match"))
        .join(letters, _trimmed(F.col("match")) == F.col("word"))
        .groupBy(F.col("content").alias("of_content")).agg(F.map_from_entries(F.collect_set(F.struct("word", "kind"))).alias("kinds"))
    )
    at = F.col("at")
    return (
        docs.select(content, F.col(text).alias("text")).join(holders, F.col("content") == F.col("of_content"))
        .select("content", "kinds", F.explode(_matches(F.col("text"), WORD)).alias("at"))
        .select("content", at["start"].alias("start"), _trimmed(at["match"]).alias("match"), F.get(F.map_values(F.map_filter("kinds", lambda w, _: w == _trimmed(at["match"]))), F.lit(0)).alias("kind"))
        .where("kind IS NOT NULL")
        .select("content", _span(F.col("start"), F.col("kind"), F.array(F.col("start") + F.length("match"))))
    )


def _known(likely: DataFrame, found: DataFrame) -> DataFrame:
    """Where candidates of ``likely`` are among the words ``found``: ``content`` and ``span``.

    Of words taken together that are not found as such, each is looked up on its own.
    """
    item = lambda start, match, ends, whole: F.struct(
        start.alias("start"), match.alias("match"), ends.alias("ends"), F.lit(whole).alias("whole")
    )
    end = lambda start, match: start + F.length(match)
    start, match = F.col("start"), F.col("match")
    parts = F.transform(_matches(match, WORD), lambda m: let(_trimmed(m["match"]), lambda w: item(
        start + m["start"], w, F.array(end(start + m["start"], w)), False
    )))
    items = F.when(match.rlike(r"[\x20\x09]"), let(parts, lambda p: F.concat(
        F.array(item(start, match, F.transform(p, lambda x: F.get(x["ends"], F.lit(0))), True)), p
    ))).otherwise(F.array(item(start, match, F.array(end(start, match)), True)))
    return (
        likely.select("content", start.alias("run"), F.inline(items)).join(found, F.col("match") == F.col("word"))
        .groupBy("content", "run").agg(F.collect_set(F.struct("whole", _span(start, F.col("kind"), F.col("ends")))).alias("all"))
        .select("content", F.explode(F.when(F.exists("all", lambda x: x["whole"]), F.filter("all", lambda x: x["whole"])).otherwise(F.col("all"))).alias("one"))
        .select("content", "one.span")
    )


def _span(start: Column, kind: Column, ends: Column) -> Column:
    return F.struct(start.alias("start"), kind.alias("kind"), ends.alias("ends")).alias("span")


def find(
    docs: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",), settings: Bootstrap = Bootstrap()
) -> DataFrame:
    """The personal data in every row of ``docs``.

    Returns the columns named in ``carry`` as struct ``row``; ``checked``, the identifiers of the
    four checked kinds; and ``spans``, these and the ones found by context. Both are arrays of
    ``start``, ``kind`` (a number in ``KINDS``) and ``end``, in code points with the end exclusive,
    sorted. Spans of different kinds may overlap. NULL counts as empty text; rows that occur
    twice are searched twice.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    read = stored(
        docs.select(
            F.struct(*carry).alias("row"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("content"),
            _seeds(content).alias("seeds"),
            F.when(content.rlike("[0-9@]"), _matches(content, LIKELY, whole_words=True)).alias("likely"),
        ),
        "identifiers",
    )
    likely = read.select("content", F.explode("likely").alias("at")).select(
        "content", F.col("at.start").alias("start"), F.col("at.before").alias("before"), _trimmed(F.col("at.match")).alias("match")
    )
    seeds = read.select(F.explode("seeds").alias("at")).select("at.before", "at.match", "at.kind")
    links = (
        likely.select("before", "match", F.lit(None).cast("int").alias("kind")).unionByName(seeds).where("before != ''")
        .groupBy("before", "match").agg(F.count("*").alias("n"), F.max("kind").alias("kind"), F.count("kind").alias("seeds"))
        .withColumn("n", F.when(F.col("kind").isNull(), F.col("n")).otherwise(F.col("seeds"))).drop("seeds")
    )
    vocabulary = stored(
        docs.select(F.explode(words_of(F.col(text))).alias("word")).groupBy("word").agg(F.count("*").alias("total")), "vocabulary"
    )
    occurrences = vocabulary.groupBy(F.lower("word").alias("pattern")).agg(F.sum("total").alias("total"))
    _, patterns = _scored_words(links, occurrences, settings)
    # Stored, so that its size is known: the few patterns go to the texts, not all texts' words to them.
    links = links.unionByName(_followers(docs, text, stored(patterns, "patterns"), vocabulary))
    found, _ = _scored_words(links, occurrences, settings)
    extra = (
        _known(likely, found).unionByName(_placed(docs, text, found))
        .groupBy(F.col("content").alias("of_content")).agg(F.collect_set("span").alias("extra"))
    )
    plain = F.transform("seeds", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    # Words taken together end before the first checked identifier among them.
    free = lambda start: lambda end: ~F.exists("checked", lambda s: (s["start"] < end) & (start < s["end"]))
    new = F.filter(
        F.transform("extra", lambda e: F.struct(
            e["start"].alias("start"), e["kind"].alias("kind"), F.array_max(F.filter(e["ends"], free(e["start"]))).alias("end")
        )),
        lambda e: e["end"].isNotNull(),
    )
    return (
        read.select("row", "content", plain.alias("checked"))
        .join(extra, F.col("content") == F.col("of_content"), "left")
        .select("row", "checked", F.when(F.col("extra").isNull(), F.col("checked")).otherwise(F.sort_array(F.concat("checked", new))).alias("spans"))
    )


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def redact(docs: DataFrame, text: str = "text", settings: Bootstrap = Bootstrap()) -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind, as in ``<email>``.

    Spans that overlap are replaced together, by the kind of the first. NULL texts stay NULL.
    """
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))
    content = F.col(f"row.`{text}`")

    def step(state: Column, s: Column) -> Column:
        kept = F.substring(content, state["at"] + 1, s["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] >= state["at"], F.concat(state["out"], kept, F.get(names, s["kind"])))
            .otherwise(state["out"]).alias("out"),
        )

    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(
        "spans", state, step, lambda s: F.concat(s["out"], F.substring(content, s["at"] + 1, F.length(content)))
    )
    return find(docs, text, tuple(docs.columns), settings).select(
        F.col("row").withField(f"`{text}`", F.when(F.size("spans") > 0, clean).otherwise(content)).alias("row")
    ).select("row.*")
