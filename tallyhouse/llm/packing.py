"""Tokenizing documents and packing them into training sequences.

``token_pieces`` turns each document into token ids, cut only where it is longer than
a sequence. ``pack`` gives every piece a sequence and a place in it by best fit: a
piece goes into the open sequence it fills best, in the order in which pieces arrive. The
open sequences of a task are kept in a bitset by free space, so the best one is found with
a few integer operations, and their number is bounded: where one more is needed, the
fullest is closed. So a sequence holds pieces that arrived close together, and packing
keeps the order of training. Copies of a document never share a sequence.

Packing only looks at lengths, so the rows it sorts can be as narrow as the caller likes.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

#: Open sequences a packing task keeps. More would hardly save any, but hold pieces from further apart.
OPEN_SEQUENCES = 256

#: Words whose ids a worker remembers (twice as many at most), and the longest word worth remembering.
CACHED_WORDS, CACHED_CHARS = 500_000, 64

#: Characters of text a worker tokenizes at a time, but for documents longer than that.
CHUNK_CHARS = 2_000_000

PIECES = T.StructType([
    T.StructField("key", T.LongType()), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("position", T.StringType()),
])


class WordIds:
    """Token ids of words as little-endian 32-bit integers, remembered between texts.

    Tokenizers that never join text across a blank give a text the ids of its words in
    a row. Most words of a corpus recur, so looking them up saves most of the work. The
    tokenizer must also ignore case and part letters from punctuation. Words not used since
    the memory was last full are forgotten first.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self._encode = tokenizer.encode
        self._control = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def of(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of whole texts. New words are tokenized together, which is faster than one by one."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self._known) > CACHED_WORDS:
            self._known, self._older = {}, self._known
        known = self._known
        new = set().union(*split).difference(known)
        if self._older:
            known.update([(word, self._older[word]) for word in new if word in self._older])
            new.difference_update([word for word in new if word in known])
        learned = self._learn(new)
        for words in split:
            yield b"".join([known[word] for word in words])
        for word in learned:
            if len(word) > CACHED_CHARS:
                del known[word]

    def _learn(self, words: set[str]) -> set[str]:
        """Tokenize words that are not known; they and their parts, which are known from then on."""
        known = self._known
        parts = {word: self._parts(word) for word in words}
        unknown = set().union(*parts.values()).difference(known)
        plain = [w for w in unknown if w.isalpha()]
        # Words of letters alone mostly stay whole in a running text, which is the fastest to tokenize.
        for stems, text in ((plain, " ".join(plain)), (list(unknown.difference(plain)), None)):
            if not stems:
                continue
            found = self._encode(stems if text is None else text, is_pretokenized=text is None, add_special_tokens=False)
            if text is not None and len(found) and found.token_to_word(len(found) - 1) >= len(stems):
                # The tokenizer took a letter apart into a base and a mark, and its word with it.
                found = self._encode(stems, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            ends = (4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(stems) + 1))).tolist()
            known.update([(w, ids[a:b]) for w, a, b in zip(stems, ends, ends[1:])])
        known.update([(word, b"".join([known[part] for part in of])) for word, of in parts.items() if of != (word,)])
        return unknown.union(words)

    def _parts(self, word: str) -> tuple[str, ...]:
        """Strings whose ids in a row are those of ``word``, shared by more words: lower case,
        a full stop or comma after a letter on its own. Letters that can take combining marks stay,
        and so does punctuation after a letter that tokenizers take apart: it joins the letter's mark.
        A word that would only be a control token in lower case stays as it is."""
        ascii = word.isascii()
        if ascii or max(word) < "\u0300":
            lower = word.lower()
            if lower != word and any(token in lower for token in self._control):
                return (word,)
            word = lower
        if word[-1:] not in (".", ","):
            return (word,)
        before = word[-2:-1] if ascii else normalize("NFC", word[-2:-1]).lower()[-1:]
        return (word[:-1], word[-1]) if before.isalpha() else (word,)


_loaded: dict[str, WordIds] = {}


def _word_ids(path: str) -> WordIds:
    """The tokenizer in ``path``; a Python worker loads it once and keeps it for later tasks."""
    if path not in _loaded:
        _loaded[path] = WordIds(path)
    return _loaded[path]


def token_pieces(
    docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id",
    sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT, position: Column | None = None,
) -> DataFrame:
    """The token ids of every document, followed by ``end_id``, in pieces of at most one sequence.

    Returns ``key``, ``piece`` (from 0), ``start`` (the document's ids before the piece),
    ``length`` and ``ids``: little-endian unsigned 32-bit integers. A NULL or empty text
    is the end id alone; rows that occur twice give their pieces twice. With ``position``, a text
    column by which the documents are ordered, every piece carries its document's. The tokenizer
    must not join text across blanks or line ends; its file must be readable on every worker.
    """
    size, end = 4 * sequence_tokens, np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_ids(tokenizer_path)
        for batch in batches:
            for part in _chunks(batch):
                rows = []
                docs_at = zip(part.column(0).to_pylist(), part.column(2).to_pylist())
                for (doc, at_position), ids in zip(docs_at, encoder.of([t or "" for t in part.column(1).to_pylist()])):
                    ids += end
                    for i, at in enumerate(range(0, len(ids), size)):
                        piece = ids[at : at + size]
                        rows.append((doc, i, at // 4, len(piece) // 4, piece, at_position))
                yield _batch(rows)

    schema = T.StructType([T.StructField(key, T.LongType()), *PIECES.fields[1:]])
    place = F.lit(None).cast("string") if position is None else position
    found = docs.select(F.col(key).cast("long"), F.col(text), place.alias("position")).mapInArrow(pieces, schema)
    return found.drop("position") if position is None else found


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``CHUNK_CHARS`` of text each."""
    before = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
    cuts = [0, *(np.flatnonzero(np.diff(before // CHUNK_CHARS)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.string())
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=PIECES.names)


class OpenSequences:
    """Best fit over a bounded number of open sequences, none of which takes two pieces of one key."""

    def __init__(self, tokens: int, most: int):
        self.tokens, self.most = tokens, most
        self.spaces = 0  # bit f: some open sequence has f free tokens
        self.by_space: list[list[int]] = [[] for _ in range(tokens + 1)]
        self.keys: dict[int, set] = {}  # of every open sequence
        self.made = 0

    def _take(self, space: int, place: int = -1) -> int:
        found = self.by_space[space].pop(place)
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        return found

    def _best(self, length: int, key: object) -> tuple[int, int] | None:
        """Free tokens and place of the fullest open sequence that can take the piece."""
        fitting = self.spaces >> length << length
        while fitting:
            space = (fitting & -fitting).bit_length() - 1
            for place, sequence in enumerate(self.by_space[space]):
                if key is None or key not in self.keys[sequence]:
                    return space, place
            fitting &= fitting - 1
        return None

    def place(self, length: int, key: object = None) -> tuple[int, int]:
        """Number of the sequence that takes ``length`` tokens of document ``key``, and the offset there."""
        best = self._best(length, key)
        if best:
            space, sequence = best[0], self._take(*best)
            keys = self.keys.pop(sequence)
        else:
            space, sequence, keys = self.tokens, self.made, set()
            self.made += 1
        if left := space - length:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.keys[sequence] = keys | {key}
            if len(self.keys) > self.most:
                del self.keys[self._take((self.spaces & -self.spaces).bit_length() - 1)]
        return sequence, self.tokens - space


def pack(
    pieces: DataFrame, key: str = "doc_id", sequence_tokens: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES, position: str | None = None,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    Rows need ``key``, ``piece`` and ``length`` (1 to ``sequence_tokens``); all other columns
    pass through. Offsets in a sequence follow on each other from 0 without gaps. With
    ``position`` pieces arrive in the order of that column, each task packs a range of it, and
    sequence ids rise with it; otherwise they arrive in an order of their hashes. Ranges are found by
    reading ``pieces`` once more, so it should be stored first if it is costly to make. A task wastes
    little more than the space left in its open sequences at its end. The order is total but for
    equal rows, so a task that runs again after a loss packs alike.
    """

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(sequence_tokens, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [bins.place(n, k) for n, k in zip(batch.column("length").to_pylist(), batch.column(key).to_pylist())]
            added = [pa.array([first + s for s, _ in places], pa.int64()), pa.array([o for _, o in places], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    mixed = F.xxhash64(key, "piece")
    dealt = pieces.repartitionByRange(position, key, "piece") if position else pieces.repartition(mixed)
    return dealt.sortWithinPartitions(*([position] if position else [mixed]), key, "piece").mapInArrow(placed, schema)
