"""Text operators against brute-force versions, round trips and held-out rows, on small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import decontaminate, html_text, line_dedup, near_dedup, outliers, packing, quality, token_output, tokens, toxicity, warc
from marketlens.llm.components import connected_components
from marketlens.llm.tokens import vocabulary_path

WORDS = "river stone cloud amber quiet forest signal paper window garden copper lantern meadow thunder velvet harbor".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, score double, node string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, nulls, blanks, a long text and columns named like the operators' own."""
    base = prose(1, 120).split()
    texts = [" ".join(base), " ".join(base), " ".join([*base[:60], "changed", *base[61:]]).upper(), " ".join(base[:40]), None, "", " \n\t", "two words", "Two  words",
             prose(2, 4000), prose(3, 80), "\n".join(["same line here", "other", "same line here"]), "é ß #$% <b>", prose(3, 80) + " tail"]
    rows = [(i, t, "en" if i % 2 else None, "site", 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "a row without an id", "en", None, None, None)], SCHEMA)


def test_near_duplicates_equal_brute_force(documents):
    texts = {r.doc_id: r.text or "" for r in documents.collect() if r.doc_id is not None}
    sets = {}
    for d, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[d] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4) if words else 0)}
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = {r.doc_id: r for r in near_dedup.near_duplicates(documents).collect()}
    assert {d: (r.n_shingles, r.component_id, r.kept) for d, r in found.items() if d is not None} == {d: (len(sets[d]), group[d], group[d] == d) for d in sets}
    assert group[2] == 0 and group[8] == 7 and group[13] == 10


def test_copies_that_are_only_near_their_original(spark):
    """A hundred copies, each close to the original and most of them not to each other, and a chain in which each text is close to its neighbours only."""
    draw, base = random.Random(4), prose(60, 1000).split()
    texts = [" ".join(base)]
    for i in range(100):
        edits = set(draw.sample(range(1000), 20))
        texts.append(" ".join(f"edit{i}" if at in edits else word for at, word in enumerate(base)))
    chain = prose(61, 1200).split()
    texts += [" ".join(chain[at : at + 600]) for at in range(0, 601, 60)]
    sets = [set(near_dedup.shingles(text.encode()).tolist()) for text in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = near_dedup.near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert group.count(0) > 90 and group.count(101) == 11


def test_all_members_of_a_bucket_are_compared(monkeypatch, spark):
    """Two pairs of near texts share a bucket with a hub that is near none of them."""
    sets = {1: range(0, 100), 2: range(1000, 1100), 3: range(1005, 1105), 4: range(2000, 2100), 5: range(2005, 2105)}
    members = spark.createDataFrame([(7, node, 100, 1, 100) for node in sets], "bucket bigint, node bigint, n_shingles bigint, hub bigint, hub_shingles bigint")
    groups = spark.createDataFrame([], "node bigint, root bigint")
    shingled = spark.createDataFrame([(node, list(s)) for node, s in sets.items()], "node bigint, set array<bigint>")
    for rows in (2000, 1):
        monkeypatch.setattr(near_dedup, "PART_ROWS", rows)
        found = near_dedup.remaining_links(members, groups, shingled, 75).collect()
        assert {frozenset(r) for r in found} == {frozenset((2, 3)), frozenset((4, 5))}


def test_components_of_a_long_path(spark):
    order = random.Random(5).sample(range(200), 200)
    links = spark.createDataFrame([*zip(order, order[1:]), (900, 901), (901, 900), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**{n: 0 for n in range(200)}, 900: 900, 901: 900}


def test_benchmark_matches_equal_brute_force(spark, documents):
    long = prose(2, 4000).split()
    items = [("5", " ".join(long[100:130])), ("12", " ".join(long[120:140]).upper()), ("7", "two, words!"), ("8", None), ("9", "..."), (None, "other"), ("7b", prose(99, 30))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {(name, tuple(split(text)[i : i + 13])) for name, text in items if name for i in range(max(1, len(split(text)) - 12) if split(text) else 0)}
    expected = {}
    for row in documents.collect():
        words, hit, names = split(row.text), set(), set()
        for name, window in windows:
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    names.add(name)
        expected[row.doc_id] = (len(words), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), len(hit) > 0 and 20 * len(hit) >= len(words))
    for block_chars in (10**9, 150):
        found = documents.select("doc_id", decontaminate.find_matches(documents, benchmark, block_chars=block_chars).alias("f"))
        rows = found.select("doc_id", "f", *[c.alias(n) for n, c in decontaminate.judge(F.col("f")).items()]).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows} == expected
        assert sorted((m["item"], m["at"], m["words"]) for r in rows if r.doc_id == 9 for m in r.f["matches"]) == [("12", 120, 20), ("5", 100, 30)]


def test_rule_statistics_and_outliers(spark, documents):
    for row in outliers.text_counts(documents).collect():
        text = next(r.text for r in documents.collect() if r.doc_id == row.doc_id) or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
        runs = list(zip(words, words[1:], words[2:]))
        covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)} if len(runs) < 500 else set()
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.n_repeat_words == len(covered)
    mixed = [(i, prose(i, 90 + i), "en", "a", None, None) for i in range(150)] + [(1000 + i, prose(i, 90).replace(" ", "### "), "en", "a", None, None) for i in range(10)]
    judged = outliers.judge_outliers(outliers.text_counts(spark.createDataFrame(mixed, SCHEMA))).collect()
    assert {r.doc_id for r in judged if not r.kept} == {1000 + i for i in range(10)}


def test_small_sources_are_judged_by_their_own_style(spark):
    """A source of 30 texts full of symbols keeps them, though they are far from all other sources of the language."""
    rows = [(100 * k + i, prose(100 * k + i, 90 + i), "en", name, None, None) for k, name in enumerate("cdef") for i in range(60)]
    rows += [(1000 + i, prose(i, 90 + i).replace(" ", "### "), "en", "b", None, None) for i in range(30)]
    rows += [(2000, prose(7, 90).replace(" ", "### "), "en", "c", None, None)]
    judged = outliers.judge_outliers(outliers.text_counts(spark.createDataFrame(rows, SCHEMA))).collect()
    assert [r.doc_id for r in judged if not r.kept] == [2000]


def test_pieces_are_the_tokenizers_ids_and_lie_gapless(spark, documents):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    odd = spark.createDataFrame([(100, "It's <|endoftext|> ΑΣ we'll 12ab\x1cx á ÉCOLE don't..."), (101, "ÀB'S l'été 3½")], "doc_id bigint, text string")
    texts = documents.select("doc_id", "text").union(odd)
    rows = packing.pack_documents(texts, vocabulary_path(), limit=512).collect()
    from zlib import crc32
    for row in texts.where("doc_id is not null").collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == row.doc_id), key=lambda r: r.piece)
        assert [(p.piece, p.start, p.length, p.ids_crc32) for p in pieces] == [(i, s, len(ids[s : s + 512]), crc32(ids[s : s + 512].tobytes())) for i, s in enumerate(range(0, len(ids), 512))]
    sequences = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 512


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    length = np.random.default_rng(3).integers(1, 100, 400)
    sizes, capacity = np.column_stack([length, np.ones(400), length.astype(float) ** 2]), np.array([100, 4, 6000.0])
    sizes[:, 2] = np.minimum(sizes[:, 2], 6000)
    bins = packing.best_fit(sizes, capacity, rule)
    totals = np.array([sizes[bins == b].sum(0) for b in np.unique(bins)])
    assert (totals <= capacity + 1e-6).all()
    assert len(totals) <= 1.2 * (sizes / capacity).sum(0).max()


def test_token_matrices_hold_every_document(documents):
    rows = token_output.packed_matrices(documents, vocabulary_path(), length=256).collect()
    parts = {}
    for row in rows:
        ids, positions = np.frombuffer(row.input_ids, "<u4"), np.frombuffer(row.position_ids, "<u4")
        assert len(ids) == len(positions) == 256 and not ids[row.cu_seqlens[-1] :].any()
        for document, start, a, b in zip(row.doc_ids, row.starts, row.cu_seqlens, row.cu_seqlens[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            parts.setdefault(document, []).append((start, ids[a:b].tolist()))
    tokenizer = Tokenizer.from_file(vocabulary_path())
    for row in documents.collect():
        assert sum((ids for _, ids in sorted(parts[row.doc_id])), []) == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]


def test_archives_round_trip(spark, tmp_path):
    large = random.Random(1).randbytes(9 << 20).hex()
    pages = [(1, "http://a.example/x y", "<p>ä</p>"), (2, "http://b.example/", "<p>ä</p>"), (3, None, None), (4, "http://c.example/\r\n", ""), (5, "u", "\r\n\r\nWARC/1.1"), (6, "v", large), (None, "w", "z")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    warc.write_archives(frame, str(tmp_path / "out"), records_per_file=3)
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "out")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), 6: ("response", None), None: ("response", None)}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), warc.digest(payload))
        assert bytes(found[page].payload) == (payload if found[page].record_type == "response" else b"")


def test_damaged_archives_are_refused():
    record = warc.record_bytes(1, "u", b"text", None)
    assert [p for _, _, p in warc.read_records(record + record)] == [b"text", b"text"]
    with pytest.raises(ValueError):
        list(warc.read_records(record[:-12]))
    with pytest.raises(ValueError):
        list(warc.read_records(gzip.compress(gzip.decompress(record).replace(b"text\r\n", b"tent\r\n"))))


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a="</p>";</script></head><body><header>Site</header><nav><a href="/">Menu</a></nav>
<div class="cookie-notice">Accept</div><!-- no --><article><header><h1>Head &amp; line</h1></header><p>First <b>bold</b>
  text<br>goes on.<p>Second &#233;&eacute;</p><form>Sign <input> up</form><div class="ad"><div>Buy</div></div><ul><li>One<li>Two</ul></article>
<section id="comments"><article>Me too</article></section><aside>Side</aside><footer>&copy; me</footer></body></html>"""


def test_page_blocks():
    assert html_text.page_blocks(PAGE) == ["Head & line", "First bold text goes on.", "Second éé", "One", "Two"]
    assert html_text.page_blocks("plain <b>text</b> &lt;3") == ["plain text <3"]
    assert html_text.page_blocks("<p>a <b>b") == ["a b"]
    assert html_text.page_blocks(None) == html_text.page_blocks("") == html_text.page_blocks("<p> </p>") == []


def test_host_boilerplate_is_removed_and_unique_text_kept(spark):
    shared = "Join our weekly letter today"
    pages = [(i, f"https://a.example/{i}", f"<div>{prose(i, 20)}</div><div>{shared}</div>") for i in range(8)]
    pages += [(100 + i, "https://b.example/mirror", f"<div>{prose(50, 20)}</div>") for i in range(8)] + [(None, None, None), (200, "", f"<div>{shared}</div>")]
    found = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert len(found) == len(pages) and found[None].text == "" and found[200].text == shared
    assert all(found[i].text == prose(i, 20) and found[i].n_chars == len(prose(i, 20)) for i in range(8))
    assert all(found[100 + i].text == prose(50, 20) for i in range(8))


def test_revised_pages_keep_their_text():
    """Six revisions of one text on a host with six other pages, and a notice that all pages share."""
    text, notice = [prose(70 + k, 60) for k in range(5)], "Join our weekly letter today"
    pages = [[*text[:4], text[4] + f" revision {i}", notice] for i in range(6)] + [[prose(80 + i, 60), notice] for i in range(6)]
    assert html_text.repeated_blocks(pages, 0.5) == [[False] * (len(page) - 1) + [True] for page in pages]


def test_boilerplate_inside_articles(spark):
    """A notice in the article of every page goes, a passage that four in ten pages quote stays; so on a small and a large host."""
    notice, quoted = "Join our weekly letter today", prose(90, 60)
    pages, expected = [], {}
    for host, count in (("a", 6), ("b", 60)):
        for i in range(count):
            parts = [prose(100 * count + i, 60), *([quoted] if i % 5 < 2 else [])]
            expected[f"{host}{i}"] = "\n\n".join(parts)
            pages.append((f"{host}{i}", f"https://{host}.example/{i}", "<article>" + "".join(f"<p>{part}</p>" for part in [*parts, notice]) + "</article>"))
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id string, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == expected


@pytest.mark.parametrize(("source", "blocks"), [
    ('<div class="content has-sidebar"><article><p>Text</p></article></div>', ["Text"]),
    ('<div class="sidebar"><article><p>Text</p></article></div>', ["Text"]),
    ('<article><section id="search-algorithms">Quick sort</section><div class="related-work">Earlier papers</div></article>', ["Quick sort", "Earlier papers"]),
    ("<article><p>So <math><mi>a</mi><mo>=</mo><mn>1</mn></math>.</p></article>", ["So a=1."]),
    ('<main><article>News</article><article class="comment">First!</article><article hidden>Old</article></main>', ["News"]),
    ('<article>News<div class="comment-list"><p>Mine</p></div><div class="cookie-notice">Accept</div></article>', ["News"]),
    ('<article class="promo">Text</article><article hidden>Old</article>', ["Text"]),
])
def test_names_support_but_do_not_decide(source, blocks):
    assert html_text.page_blocks(source) == blocks


def test_boilerplate_lines(spark):
    rows = [(i, f"{prose(i, 5)}\n  Read more \n\nend {i}", "en", "a" if i < 10 else None, 0.1, "n") for i in range(20)]
    rows += [(50 + i, "copied\npage", "en", "c", 0.1, "n") for i in range(9)] + [(90, None, "en", "a", None, None), (91, "", "en", None, None, None), (None, "Read more", None, "a", None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    cleaned = line_dedup.drop_boilerplate(frame, ratio=0.3)
    found = {r.doc_id: r.text for r in cleaned.collect()}
    assert cleaned.columns == frame.columns and len(found) == len(rows)
    assert found[0] == rows[0][1] and found[10] == rows[10][1]
    assert found[3] == f"{prose(3, 5)}\n\nend 3" and found[13] == f"{prose(13, 5)}\n\nend 13"
    assert found[50] == found[58] == "copied\npage" and found[90] is None and found[91] == "" and found[None] == ""


def test_boilerplate_share_is_judged_alike_at_every_size(spark):
    """Lines on three pages: boilerplate where that is all a site has, chance where it has many; a column may have any name."""
    rows = [(f"{site}{i}", site, f"own {i}\nRead more" if i < 3 else f"own {i}", 1) for site, pages in (("a", 3), ("b", 60)) for i in range(pages)]
    frame = spark.createDataFrame(rows, "doc_id string, source string, text string, _common0 int")
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(frame).collect()}
    assert [found[f"a{i}"] for i in range(3)] == ["own 0\nRead more", "own 1", "own 2"]
    assert all(found[doc_id] == text for doc_id, _, text, _ in rows if doc_id.startswith("b"))


def test_quality_model_separates_held_out_texts(spark):
    texts = [(prose(i, 60), 1) for i in range(400)] + [(" ".join([prose(i, 1)] * 40) + " $$$ ###", 0) for i in range(200)] + [(None, 0), ("", 0), ("unlabelled", None)]
    rows = spark.createDataFrame(texts, "text string, label int").select("label", quality.statistics_column(F.col("text")).alias("statistics"))
    model = quality.fit(rows.where(F.xxhash64("statistics") % 2 == 0))
    scored = rows.where("label is not null").select("label", quality.score_column(model, F.col("statistics")).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in scored]) > 0.97


def test_toxicity_model_learns_pairs(spark):
    """Neither the made-up insult nor the made-up group name is toxic alone; together they are."""
    draw = random.Random(8)
    rows = [(f"{prose(i, 12)} {'snarfle' if a else ''} {prose(i + 1, 3)} {'zorbians' if b else ''}", int(a and b)) for i in range(1200) for a, b in [(draw.random() < 0.5, draw.random() < 0.5)]]
    model = toxicity.fit(spark.createDataFrame([*rows[:900], (None, 0), ("", None)], "text string, label int"))
    frame = spark.createDataFrame([*rows[900:], (None, 0), ("", 0)], "text string, label int")
    found = frame.select("label", toxicity.score_column(model, F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in found]) > 0.97


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    statistics = none.select(F.lit(None).cast("int").alias("label"), quality.statistics_column(F.col("text")).alias("statistics"))
    full = spark.createDataFrame([(1, "a b", "en", "s", 0.0, "n")], SCHEMA)
    flat = spark.createDataFrame([("a",)], "text string").select(quality.statistics_column(F.col("text")).alias("s"))
    assert flat.select(quality.score_column(quality.fit(statistics), F.col("s")).alias("v")).first().v == pytest.approx(0.5, abs=0.01)
    assert full.select(toxicity.score_column(toxicity.fit(none.select("text", F.lit(1).alias("label"))), F.col("text")).alias("v")).first().v == 0.5
    warc.write_archives(pages, str(tmp_path / "none"))
    for frame in (near_dedup.near_duplicates(none), line_dedup.drop_boilerplate(none), packing.pack_documents(none, vocabulary_path()), token_output.packed_matrices(none, vocabulary_path()),
                  outliers.judge_outliers(outliers.text_counts(none)), html_text.extract_text(pages), warc.read_archives(spark, str(tmp_path / "none")),
                  none.select(decontaminate.find_matches(none, none.withColumn("item_id", F.col("doc_id"))))):
        assert frame.collect() == []
    assert [r.words for r in full.select(decontaminate.find_matches(full, none.withColumn("item_id", F.col("doc_id"))).alias("f")).select("f.words").collect()] == [2]


def test_token_ids_stay_the_same_when_words_are_forgotten():
    texts = [prose(70 + i, 200) + " it's a_b,don't 12ab." for i in range(20)] + [None, "", "ΣΑΣ <|x", prose(70, 200)]
    encoder = tokens.WordEncoder(vocabulary_path(), remembered=50)
    expected = [encoder.exact(text) if text else b"" for text in texts]
    assert encoder.encode(texts) == expected
    assert [encoder.encode([text])[0] for text in texts] == expected
    assert len(encoder.newer) < 1000 and len(encoder.older) < 1000
