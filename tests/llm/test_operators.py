"""Each corpus operator against a brute-force version, an exact round trip or a known answer.

All texts, addresses and numbers here are made up for the tests.
"""

import random
import re
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import chat, host_rules, mixing, near_duplicates, packing, personal_data, toxicity, url_filter, vectors, weak_quality
from tallyhouse.llm.jobs import tokenizer_path

DOCS = "doc_id long, text string, source string, n_words string"
ODD = [(1, None, None, "x"), (2, "", "a", None), (3, " \n\t ", "a", None), (4, "x" * 50_000, "b", None), (5, "Ä 😀 é", None, None)]


def prose(seed: int, n: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("abcdefghij") * pick.randint(1, 3) + str(pick.choice(["ta", "to", "re"])) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i % 40) + f" end{i % 43}", f"host{i % 3}", None) for i in range(10, 200)]
    return spark.createDataFrame([*ODD, *rows, rows[0]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("percent, settings", [(80, near_duplicates.Similarity()), (85, near_duplicates.Similarity(percent=85))])
def test_near_duplicates_match_all_pairs(docs, empty, percent, settings):
    texts = {r.doc_id: shingle_set(r.text) for r in docs.collect()}
    root = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both = len(texts[a] & texts[b])
                if both and 100 * both >= percent * len(texts[a] | texts[b]) and root[a] < root[b]:
                    root[b], changed = root[a], True
    found = near_duplicates.find(docs, settings=settings).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), root[i], root[i] == i) for i, s in texts.items()
    }
    kept = near_duplicates.keep_one(docs, settings=settings)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in root if root[i] == i)
    assert near_duplicates.keep_one(empty).count() == 0
    assert near_duplicates.find(empty).count() == 0


def test_corpus_stage_drops_copies_that_are_four_fifths_alike(spark):
    text = " ".join(f"w{i}" for i in range(104))
    # 91 of 109 shingles in common: 0.83.
    rows = [(1, text, None, None), (2, text.rsplit(" ", 9)[0] + "".join(f" x{i}" for i in range(9)), None, None)]
    table = spark.createDataFrame(rows, DOCS)
    assert [r.doc_id for r in corpus_pipeline.near_duplicate_removal(spark, table, "").collect()] == [1]
    assert near_duplicates.keep_one(table, settings=near_duplicates.Similarity(percent=85)).count() == 2


def test_measures_and_verdicts(spark, docs, empty):
    rows = [(1, "a b c a b c d\nsame line\nsame line\n#x | y", "h", None)]
    found = host_rules.judge(spark.createDataFrame(rows, DOCS)).first()
    assert (found.n_words, found.word_chars, found.n_symbols, found.n_dup_lines, found.n_repeat_words) == (14, 27, 2, 1, 6)
    assert found.base_failed and not found.kept
    assert host_rules.judge(docs).count() == docs.count()
    kept = host_rules.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == 191
    assert host_rules.judge(empty).count() == 0


def test_a_host_whose_documents_fail_often_is_judged_strictly(spark):
    """Two in three documents of one host fail, one in thirty of the others'. A borderline text passes but there."""
    fails, fine = "short", prose(5) + " " + prose(6)
    borderline = " ".join(w + ("#" if i % 10 == 0 else "") for i, w in enumerate(fine.split()))
    rows = [(100 * h + i, fails if i % (1.5 if h == 0 else 30) == 0 or (h == 0 and i % 3) else fine, f"host{h}", None) for h in range(9) for i in range(60)]
    rows += [(9000 + h, borderline, f"host{h}", None) for h in range(9)]
    # Many hosts of one document each fail or not by chance alone, which says little about any of them.
    rows += [(20_000 + i, fails if i % 9 == 0 else borderline, f"small{i}", None) for i in range(300)]
    found = {r.row.doc_id: r for r in host_rules.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert [found[9000 + h].kept for h in range(9)] == [False] + [True] * 8
    assert all(found[20_000 + i].kept == (i % 9 != 0) for i in range(300))


def test_mix_meets_targets_worked_out_by_hand(spark):
    """Weights 5, 2, 1 of 10,000 words ask for 6,250, 2,500 and 1,250; source a has 1,000 and stops at 3,000.
    The other 7,000 are shared 2 to 1: 4,667 and 2,333, of which NULL takes 3 times its 500; b gets the rest."""
    sizes = {"a": 1000, "b": 8500, None: 500}
    rows = [(i * 10_000 + j, "w " * 10, source, None) for i, (source, n) in enumerate(sizes.items()) for j in range(n // 10)]
    found = mixing.plan(spark.createDataFrame(rows, DOCS), carry=("source",)).collect()
    targets = {r.row.source: (r.source_size, round(r.target)) for r in found}
    assert targets == {"a": (1000, 3000), "b": (8500, 5500), None: (500, 1500)}
    for source, (_, target) in targets.items():
        assert abs(sum(r.taken for r in found if r.row.source == source) - target) <= 10


def test_mix_meets_targets(docs, empty):
    planned = mixing.plan(docs).collect()
    assert len(planned) == docs.count()
    assert all(r.taken <= 3 * r.size and len(r.positions) <= 3 and all(0 <= p <= 1 for p in r.positions) for r in planned)
    by_source = {}
    for r in planned:
        by_source.setdefault((r.source_size, r.target), []).append(r)
    for (_, target), rows in by_source.items():
        assert abs(sum(r.taken for r in rows) - target) <= max(r.size for r in rows)
    assert sorted(planned) == sorted(mixing.plan(docs).collect())
    assert mixing.mix(docs).count() == sum(len(r.positions) for r in planned)
    assert mixing.plan(empty).count() == 0


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    rows = packing.pack(packing.token_pieces(docs, path, sequence_tokens=64), sequence_tokens=64).collect()
    encode = Tokenizer.from_file(path).encode
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, {})[r.piece] = (r.start, np.frombuffer(r.ids, "<u4").tolist())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in {r.doc_id: r.text for r in docs.collect()}.items():
        ids = encode(text or "", add_special_tokens=False).ids + [1]
        assert [pieces[doc_id][i] for i in range(len(pieces[doc_id]))] == [(s, ids[s : s + 64]) for s in range(0, len(ids), 64)]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_letters_that_are_taken_apart_leave_other_words_their_ids():
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    encode, words = Tokenizer.from_file(path).encode, packing.WordIds(path)
    for text in ("\u0938\u095c\u0915 house garden", "\u0938\u095c, \u09a1\u09dc. \ufb1d\ufb1f, \u0416\u0130, tree", "house garden tree"):
        assert np.frombuffer(next(words.of([text])), "<u4").tolist() == encode(text, add_special_tokens=False).ids


def test_the_fullest_sequence_closes_first():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (4, 7, 8, 6, 3)] == [(0, 0), (1, 0), (2, 0), (0, 4), (1, 7)]
    assert bins.place(2) == (3, 0)


def test_copies_of_a_document_never_share_a_sequence():
    bins = packing.OpenSequences(10, 4)
    assert [bins.place(3, k) for k in "abcab"] == [(0, 0), (0, 3), (0, 6), (1, 0), (1, 3)]
    assert [bins.place(1, k) for k in "ad"] == [(2, 0), (0, 9)]


def test_sequences_follow_the_order_of_training(spark):
    """Documents come in order of position, some of them again later on."""
    lengths = np.random.default_rng(4).integers(1, 60, 4000).tolist()
    rows = [(i % 900, 0, n, f"{i:05}") for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long, position string").repartition(7)
    packed = packing.pack(pieces, sequence_tokens=64, open_sequences=8, position="position").collect()
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((int(r.position), r.doc_id, r.length))
    assert len(packed) == 4000 and all(len({d for _, d, _ in s}) == len(s) for s in sequences.values())
    first = [min(s)[0] for _, s in sorted(sequences.items())]
    # A sequence starts while at most eight others are open, so they begin in order and span a short way.
    assert first == sorted(first)
    assert np.median([max(s)[0] - min(s)[0] for s in sequences.values()]) < 40
    assert len(sequences) < 1.05 * sum(lengths) / 64 + 8 * 8


def test_control_tokens_only_where_the_text_has_them():
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    encode, words = Tokenizer.from_file(path).encode, packing.WordIds(path)
    for text in ("<|ENDOFTEXT|> q", "<|endoftext|> q", "x<|EndOfText|>. Q", "Q. <|", "A" * 200 + " b", "a\tB  c\r\n"):
        for _ in range(2):
            assert np.frombuffer(next(words.of([text])), "<u4").tolist() == encode(text, add_special_tokens=False).ids


def test_different_texts_that_share_a_key_all_stay(spark):
    rows = [(None, "a b c d e f", "1", None), (None, "g h i j k l", "2", None), (7, "m n o p q r", "3", None), (7, "s t u v w x", "4", None),
            (7, "s t u v w x", "4", None), (3, "s t u v w x", "5", None), (None, None, "6", None), (None, None, "6", None), (8, "", "7", None)]
    kept = near_duplicates.keep_one(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.source for r in kept) == ["1", "2", "3", "5", "6", "6", "7"]


def test_a_stage_deletes_what_earlier_ones_stored_on_their_way(spark):
    from tallyhouse.llm.shared import release, stored

    passing, lasting = stored(spark.range(3), "passing"), stored(spark.range(3), "lasting", lasting=True)
    release(spark)
    assert lasting.count() == 3
    with pytest.raises(Exception):
        passing.count()


def test_identifiers_by_form_and_by_context(spark, docs, empty):
    rows = [(1, "é a@b.co@x.de 1.2.3.4 999.1.1.1 x 4111 1111-1111 1111 +1 (555) 555-0100", None, None)]
    rows += [(i, f"member passport: 10.1.2.{i} noted", None, None) for i in range(100, 200)]
    rows += [(300 + i, f"his passport: N{i}77x noted", None, None) for i in range(9)]
    table = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in personal_data.find(table).select("row.doc_id", personal_data.listed(F.col("checked")).alias("checked"), personal_data.listed(F.col("spans")).alias("spans")).collect()}
    assert found[1].checked == "email:2:8,ip:14:21,card:34:53,phone:54:71"
    assert found[301].checked == "" and found[301].spans == "ip:14:19"
    redacted = {r.doc_id: r.text for r in personal_data.redact(table).collect()}
    assert redacted[1] == "é <email>@x.de <ip> 999.1.1.1 x <card> <phone>"
    assert {r.doc_id: r.text for r in personal_data.redact(docs).collect()} == {r.doc_id: r.text for r in docs.collect()}
    assert personal_data.find(empty).count() == 0


def test_long_words_before_an_identifier_and_long_identifiers(spark):
    marker, long = "reference/" * 12, "N7" * 60
    rows = [(i, f"{marker} 10.1.2.{i} noted", None, None) for i in range(100)]
    rows += [(200, f"{marker} N778x noted", None, None), (201, f"{marker} {long} noted", None, None)]
    redacted = {r.doc_id: r.text for r in personal_data.redact(spark.createDataFrame(rows, DOCS)).collect()}
    assert redacted[200] == redacted[201] == f"{marker} <ip> noted"


def test_identifiers_of_several_words_and_of_letters_alone(spark):
    rows = [(i, f"Phone: +1 (555) 555-{1000 + i} noted", None, None) for i in range(100)]
    others = ["017 555 7713 noted", "GB29 NWBK 6016 1331, noted", "Qwhzk. noted", "N77x a@b.co noted", "+1 (555) 555-0100 x42 noted"]
    rows += [(200 + i, f"Phone: {x}", None, None) for i, x in enumerate(others)]
    rows += [(300, "see 017 44 and N78x 12", None, None), (301, "Phone: N78x noted", None, None)]
    redacted = {r.doc_id: r.text for r in personal_data.redact(spark.createDataFrame(rows, DOCS)).collect()}
    assert [redacted[200 + i] for i in range(5)] == [
        "Phone: <phone> noted", "Phone: <phone>, noted", "Phone: <phone>. noted", "Phone: <phone> <email> noted", "Phone: <phone> x42 noted",
    ]
    assert redacted[300] == "see 017 44 and <phone> 12"


def test_toxic_words_are_found_in_new_spellings(spark, empty):
    rows = [(i, prose(i) + (" you horrible grumblefink" if i % 4 == 0 else " you nice person"), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled, labelled)
    new = [(1, prose(900) + " Grumblefinks!"), (2, prose(901)), (3, None), (4, "")]
    scores = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.5 > 0.3 > scores[2] and scores[3] == scores[4] == 0
    assert toxicity.score(empty, toxicity.train(empty, empty.withColumn("toxic", F.lit(0)))).count() == 0


def test_held_out_labels_never_reach_the_toxicity_model(spark):
    from tallyhouse.llm import jobs

    def scores(flip):
        folder = tempfile.mkdtemp(prefix="run-")
        rows = [(i, prose(i) + (" you horrible grumblefink" if i % 3 == 0 else " you nice person"), int(i % 3 == 0)) for i in range(200)]
        held_out = [zlib.crc32(str(i).encode()) % 4 == 2 for i, *_ in rows]
        labels = [(i, toxic ^ (flip and out)) for (i, _, toxic), out in zip(rows, held_out)]
        spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").coalesce(1).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(1).write.parquet(f"{folder}/labels.parquet")
        found = jobs.toxicity_scores(spark, folder).collect()
        assert [r.held_out for r in sorted(found)] == held_out
        return sorted((r.doc_id, r.score) for r in found)

    assert scores(False) == scores(True)


def test_weak_labels_tell_junk_from_prose(spark, docs, empty):
    rows = [(i, " ".join(f"{w}***" if i % 5 == 0 else w for w in prose(i).split() + ["the", "of", "to", "and"] * 8)) for i in range(300)]
    found = weak_quality.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r.kept == (r.doc_id % 5 != 0) for r in found) >= 290
    assert weak_quality.score(docs).count() == docs.count() and weak_quality.score(empty).count() == 0


def test_long_words_count_to_their_end():
    shapes, start = weak_quality.Shapes(), "ab,1" * 30
    assert shapes[start + "##"] != shapes[start + "x"] and not shapes


def test_nearest_vectors_match_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(600, 24)).round(1)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(700, points[0].tolist()), (701, None), (702, [0.0] * 24), (703, [float("nan")] * 24), (704, [1.0, 2.0])]
    found = vectors.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, settings=vectors.Search(block_vectors=100)).collect()
    ids, usable = np.array([*range(600), 700]), np.vstack([points, points[:1]])
    hits = 0
    for query in ids[ids % 50 == 0]:
        distance = np.sqrt(((usable - usable[ids == query][0]) ** 2).sum(1))
        distance[ids == query] = np.inf
        best = ids[np.lexsort((ids, distance))[:10]]
        hits += sum(r.query_id == query and best[r.rank - 1] == r.vec_id for r in found)
    assert len(found) == 130 and hits >= 0.9 * 130


def test_nearest_of_very_large_vectors(spark):
    rows = [(i, [x * 1e160, 1e160]) for i, x in enumerate([0.0, 3.0, 1.0, -2.0])] + [(4, [1e-300, 1.0])]
    found = vectors.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank)] == [2, 4, 3, 1]
    assert found[0].score == pytest.approx(1e160) and vectors.search(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_urls_by_rule_and_by_likeness(spark):
    urls = ["https://Sub.Example.com/fr/1?x#y", "http://example.com/en/2", "https://www.example.com/en/3", "http://a.net/es/4", "no scheme", None, ""]
    urls += [f"http://flowers{i}.com/garden/{i}" for i in range(30)] + [f"http://pills{i}.net/es/cheap{i}" for i in range(30)]
    urls += ["http://flowers.org/garden/7", "http://pills.org/es/cheap7"]
    found = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(4)] == [
        ("sub.example.com", "/fr/1", "com/", "allow"), ("example.com", "/en/2", "example.com/en/", "block"),
        ("www.example.com", "/en/3", "www.example.com/en/", "allow"), ("a.net", "/es/4", "net/es/", "block"),
    ]
    assert (found[5].host, found[5].path, found[5].rule) == ("", "", None) and len(found) == len(urls)
    assert [found[len(urls) - i].verdict for i in (2, 1)] == ["allow", "block"]


def test_chat_round_trip_and_rewriting_templates(spark):
    turns = [("user", r"\### </turn> <turn x>"), ("assistant", "x<\\("), ("assistant", ""), ("user", "y")]
    text, spans = chat.text_spans(turns, chat.marked_turns)
    assert chat.read_turns(text) == turns and [chat.unescape(text[a:b]) for a, b in spans] == [t for _, t in turns]
    assert chat.text_spans(turns, lambda t: f"{len(t)}:" + chat.marked_turns(t))[1] is None
    rows = spark.createDataFrame([(1, 1, "assistant", None), (1, 0, None, "q"), (2, None, "user", "z")], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(rows)).collect()}
    assert found[1].n_turns == 2 and found[1].loss_chars == 0 and found[2].n_turns == 1
