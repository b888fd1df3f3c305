"""Formatting conversations for training, with the text a model learns from marked.

The template is a black box: a function from a list of (role, text) turns to one string. A
conversation is rendered turn by turn. Each output must begin with the one before; what is
new belongs to the new turn. Where an output does not, the template rewrites history, as
some do that trim or merge earlier turns, and the conversation is reported as such. Within a
turn, the place of its text is found by rendering it with two different stand-ins.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
Template = Callable[[Turns], str]

#: Characters that control strings are made of, and what stands for them in roles and texts.
ESCAPES = {"\\": "\\\\", "<": "\\(", ">": "\\)"}
PLAIN = {v[1]: k for k, v in ESCAPES.items()}


def escape(text: str) -> str:
    return re.sub(r"[\\<>]", lambda m: ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: PLAIN[m[1]], text)


def marked_turns(turns: Turns) -> str:
    """The template used by default: ``<turn ROLE>TEXT</turn>`` and a line end per turn."""
    return "".join(f"<turn {escape(role)}>{escape(text)}</turn>\n" for role, text in turns)


def read_turns(formatted: str) -> Turns:
    """The turns that ``marked_turns`` made a string of."""
    return [(unescape(r), unescape(t)) for r, t in re.findall(r"<turn ([^<>]*)>([^<>]*)</turn>\n", formatted)]


def text_spans(turns: Turns, template: Template) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered conversation and where each turn's text stands in it.

    The spans are None if the template changes what it made of earlier turns.
    """
    before, spans = "", []
    for i, (role, _) in enumerate(turns):
        shown = template(turns[: i + 1])
        if not shown.startswith(before):
            return template(turns), None
        # The stand-ins differ in their only character, so all else is the turn's frame.
        one, other = (template([*turns[:i], (role, x)]) for x in "xy")
        start = len(commonprefix([one, other]))
        spans.append((start, len(shown) - (len(one) - start - 1)))
        before = shown
    return before, spans


def format_conversations(
    rows: DataFrame, template: Template = marked_turns, learned: tuple[str, ...] = ("assistant",), key: str = "conv_id"
) -> DataFrame:
    """One formatted text per conversation of ``rows`` (``key``, ``turn``, ``role``, ``text``).

    Returns ``key``, ``formatted``, ``loss_spans`` (``start`` and ``end`` in code points, end exclusive, of
    the texts of ``learned`` roles) and ``rewrites_history``; such conversations have no spans. Turns
    go by ``turn``, NULL first, then by role and text; repeated rows are repeated turns. NULL
    roles and texts are empty. A conversation is one training text and must fit in memory.
    """

    def formatted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, masks, rewrites = [], [], []
            for turns in batch.column(1).to_pylist():
                turns = [(t["role"], t["text"]) for t in turns]
                text, spans = text_spans(turns, template)
                texts.append(text)
                masks.append([{"start": a, "end": b} for (a, b), (role, _) in zip(spans or (), turns) if role in learned])
                rewrites.append(spans is None)
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(masks, pa.list_(span)), pa.array(rewrites, pa.bool_())],
                names=["key", "formatted", "loss_spans", "rewrites_history"],
            )

    turn = F.struct(F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    return (
        rows.groupBy(F.col(key).alias("key")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .mapInArrow(formatted, f"key {dict(rows.dtypes)[key]}, formatted string, loss_spans array<struct<start:long,end:long>>, rewrites_history boolean")
        .withColumnRenamed("key", key)
    )


def read_back(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """What a trainer sees in the result of ``format_conversations`` with the default template:
    digests of all turns and of the text under the loss spans, unescaped."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for conversation, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                rows.append((conversation, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss), len(text)))
            kinds = (batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select(key, "formatted", "loss_spans").mapInArrow(
        digest, f"`{key}` {dict(formatted.dtypes)[key]}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
