"""Phrases, languages and conversation repair against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.llm import collocations, conversations, languages


def phrases_by_counting(rows, least, top):
    """The same phrases, found by counting every one in memory."""
    found, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found.update((lang, tuple(words[i : i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    frequent = {key: n for key, n in found.items() if len(key[1]) > 1 and n >= least}
    covered = {(lang, part) for (lang, p), n in frequent.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * n >= 50 * found[lang, part]}
    ranked = {}
    for (lang, p), a in frequent.items():
        if (lang, p) not in covered:
            score, k = min((1_000_000 * a * a // (found[lang, p[:k]] * found[lang, p[k:]]), k) for k in range(1, len(p)))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), found[lang, p[:k]], found[lang, p[k:]]))
    return {(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for lang, rows in ranked.items() for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])}


def test_phrases_equal_counts_of_every_phrase(spark, monkeypatch):
    draw = random.Random(3)
    words = ["New", "new", "York", "yörk", "city", "a", "of", "the", "x1", "日本"]
    joins = [" ", " ", " ", "  ", "\t", ", ", "\n", ". ", " "]
    texts = ["".join(draw.choice(words) + draw.choice(joins) for _ in range(draw.choice([1, 5, 60]))) for _ in range(60)]
    rows = [(i // 2 if i % 7 else None, text, draw.choice(["en", "fr", None]), "x", 1) for i, text in enumerate(texts)]
    rows += [rows[0]] * 12 + [(99, None, "en", "x", 1), (99, "", "de", None, 1), (98, "the city of " * 3000, "en", "x", 1)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, phrase string, n int")
    monkeypatch.setattr(collocations, "HELD_PHRASES", 500)
    found = collocations.mine_phrases(documents, least=3, top=40).collect()
    assert {tuple(r) for r in found} == phrases_by_counting(rows, 3, 40) and {r.lang for r in found} == {"en", "fr", "und"}
    assert collocations.mine_phrases(documents.limit(0)).count() == 0


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3 * 10**11 + 1, 3 * 10**11 + 2, 3 * 10**11 + 7
    known = spark.createDataFrame([("en", "", 10**13), ("en", "p q", a), ("en", "p", l), ("en", "q", r)], "lang string, phrase string, n bigint")
    assert [x.score for x in collocations.rank_phrases(known, 50, 10).collect()] == [1_000_000 * a * a // (l * r)] == [999999]


def made_up_language(sounds, draw, words):
    return " ".join("".join(draw.choice(sounds) for _ in range(draw.choice([1, 2, 3, 4]))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    draw = random.Random(5)
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ka", "sch", "üb", "en"], "cc": ["ción", "lo", "en", "ar"]}
    rows = [(lang, made_up_language(s, draw, draw.choice([3, 30]))) for lang, s in sounds.items() for _ in range(60)]
    labelled = spark.createDataFrame([*rows, (None, "lo lo"), ("aa", None), ("bb", "")], "lang string, text string")
    model = languages.fit(labelled)
    tests = [(lang, made_up_language(s, draw, 12), "x") for lang, s in sounds.items() for _ in range(40)]
    frame = spark.createDataFrame([*tests, (None, None, "x"), (None, "12 !?", "x"), (None, "", "x")], "lang string, text string, lang_pred string")
    found = frame.select("lang", languages.language_column(model, F.col("text")).alias("p")).collect()
    assert sum(r.p.lang_pred == r.lang for r in found if r.lang) >= 0.95 * len(tests)
    assert all(tuple(r.p) == ("und", 0.0) for r in found if not r.lang)
    assert all(0 <= r.p.score <= 1 for r in found)


def test_unseen_words_fall_back_to_shorter_grams(spark):
    """No word of the second text was seen, and its language shows in its endings only."""
    model = languages.fit(spark.createDataFrame([("aa", "walking talking"), ("bb", "marchons parlons")], "lang string, text string"))
    assert model.predict("walking")[0] == "aa" and model.predict("jumping")[0] == "aa" and model.predict("dansons")[0] == "bb"
    small = languages.fit(spark.createDataFrame([("aa", "b " * 9 + "c"), ("bb", "c " * 9 + "b")], "lang string, text string"), entries=16)
    assert len(small.rows) <= 16 and small.predict("b")[0] == "aa"
    empty = languages.fit(spark.createDataFrame([], "lang string, text string"))
    assert empty.predict("word") == ("und", 0.0)


def search_edits(initials, faults):
    """Cheapest, then ASCII-least edits by searching all edit strings in order of cost."""
    fits = re.compile("s?(ua)*u?")
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, out = heapq.heappop(heap)
        if i == len(initials) and re.fullmatch("(s?(ua)+)?", out):
            return cost, audit
        if (i, out[-2:], audit) in seen:
            continue
        seen.add((i, out[-2:], audit))
        ways = [(2, "I", i, x) for x in "ua"]
        if i < len(initials):
            ways.append((3, "D", i + 1, ""))
            if faults[i] != 1:
                short = int(faults[i] == 2)
                ways += [(short, "K", i + 1, initials[i])] + [(2 + short, "R", i + 1, x) for x in "ua"]
        for more, letter, at, x in ways:
            if fits.fullmatch(out + x):
                heapq.heappush(heap, (cost + more, audit + letter, at, out + x))


@pytest.mark.parametrize("seed", range(6))
def test_edits_equal_a_search_of_all_edits(seed):
    draw = random.Random(seed)
    for _ in range(25):
        n = draw.randrange(7)
        initials, faults = [draw.choice("suuaa?") for _ in range(n)], [draw.choice([0, 0, 0, 1, 2]) for _ in range(n)]
        turns = bytes(3 * conversations.INITIALS.index(i) + f for i, f in zip(initials, faults))
        audit = conversations.cheapest_edits(turns)
        assert (conversations.edit_cost(turns, audit), audit) == search_edits(initials, faults)


def test_long_conversation_gets_its_missing_answer():
    user, assistant = 3, 6
    turns = bytes([user, assistant] * 5000 + [user] + [user, assistant] * 5000)
    assert conversations.cheapest_edits(turns) == "K" * 10_001 + "I" + "K" * 10_000


def test_conversation_reports(spark):
    """Turns made up for the test, with missing values, repeats, ties and a clashing column."""
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"), (1, 5, "user", "And"),
        (2, None, None, None), (2, 3, "user", "Who?"), (2, 4, "assistant", "I."),
        (None, 1, "assistant", "Me.\n"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, audit string")
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_conversations(turns, spark.createDataFrame([(1,), (7,)], "conv_id bigint")).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (2, 0, 1, 1, 1, 6, "KKKDD", sha("system:Be kind.", "user:Hi.", "assistant:Hello!")),
        2: (0, 1, 0, 0, 1, 3, "DKK", sha("user:Who?", "assistant:I.")),
        None: (0, 0, 0, 0, 0, 2, "IK", sha("user:", "assistant:Me.\n")),
        7: (0, 0, 0, 0, 0, 0, "", sha()),
    }
