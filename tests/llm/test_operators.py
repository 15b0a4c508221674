"""The operators against brute force, public libraries and exact round trips, on small and awkward rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillscope.llm import chat, host_quality, merges, mixture, placement, simhash, url_rules, vector_join, wavelet, wrappers
from tillscope.llm.components import connected_components
from tillscope.llm.storage import Scratch

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no vocabularies")

LINE = "one two three four five six seven eight nine ten"
# Made-up texts: missing, blank, repeated, with symbols, odd spaces and very long.
TEXTS = [
    None, "", " ", "\n\n", LINE, f"{LINE}\n{LINE}\n\n x", "a  b   c \n d\t\te  f  ", "don't I'LL 'll 123abc \U0001f600 ###",
    "<|endoftext|> <|endoftext|>", "aaaa" * 300, "word " * 5000, LINE.upper(), f"{LINE} eleven", f"{LINE} eleven",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i else None, t, f"h{i % 3}", "extra", 1) for i, t in enumerate(TEXTS)]
    # Columns named like the operators' own must survive.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, measured string, fingerprint long")


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.unionByName(spark.createDataFrame([(100, 101), (101, 100), (7, 7), (None, 3)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links, Scratch(spark, "test")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
    assert connected_components(links.limit(0), Scratch(spark, "test")).count() == 0


def test_rule_inputs_match_plain_counting(spark, docs):
    word = re.compile("[^\x20\x09-\x0d]+")
    for row in host_quality.measure(docs, "m").select("text", "m.*").collect():
        text = row.text or ""
        words = word.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if word.search(line)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(covered)


def test_host_that_mostly_fails_loses_its_good_documents(spark):
    good = " ".join(f"w{i}" for i in range(50))
    rows = [(i, "short" if i < 95 else good, "bad") for i in range(100)] + [(100 + i, good, f"h{i % 5}") for i in range(100)]
    kept = host_quality.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(100, 200))


def test_host_rates_are_shrunk_and_count_any_failure(spark):
    good = " ".join(f"w{i}" for i in range(50))
    bad = ["short", " ".join(["one two three four five six seven eight"] * 5), good.replace("w", "$#"), f"{good}\n" * 9]
    # Of ten documents, host "mixed" has nine that fail, each rule at most five of them.
    texts = {"mixed": [bad[0]] * 4 + [bad[1]] * 3 + [bad[2]] * 2 + [good], "clean": [good] * 20, None: [good] * 9 + [bad[0]]}
    rows = [(h, t) for h, own in texts.items() for t in own]
    measured = host_quality.measure(spark.createDataFrame(rows, "source string, text string"))
    found = {r.host: r for r in host_quality.host_verdicts(measured, "source").collect()}
    failures, sizes = np.array([9, 0, 1]), np.array([10, 20, 10])
    mean, spread = failures.sum() / sizes.sum(), (failures / sizes).var()
    weight = max(mean * (1 - mean) / spread - 1, 1)
    expected = (failures + mean * weight) / (sizes + weight)
    assert [found[h].any_rate for h in texts] == pytest.approx(expected.tolist())
    assert [found[h].host_failed for h in texts] == [True, False, False]
    assert host_quality.host_verdicts(measured.limit(0), "source").count() == 0


@pytest.mark.parametrize("crowd", [1, 64])
def test_fingerprint_groups_match_all_pairs(spark, crowd):
    rng = np.random.default_rng(5)
    base = [int(x) for x in rng.integers(-(1 << 62), 1 << 62, 40)]
    prints = set(base)
    for value in base[:12]:  # chains and dense groups around some of them
        for _ in range(15):
            value ^= simhash._signed(1 << int(rng.integers(64)))
            prints.add(value)
    prints = sorted(prints)
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    scratch = Scratch(spark, "test")
    links = simhash.fingerprint_links(table, scratch, crowd)
    found = {r.node: r.component for r in connected_components(links, scratch).collect()}
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    assert {p: found.get(p, p) for p in prints} == group


def test_one_document_of_each_group_stays(spark, docs):
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert len([t for t in texts if not (t or "").split()]) == 1
    assert texts.count(f"{LINE} eleven") == 1
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0


@needs_tokenizers
def test_merge_replay_matches_the_public_encoder(docs):
    own = tiktoken.Encoding(
        "own", pat_str=merges.SPLIT_PATTERN, mergeable_ranks=merges.read_ranks(f"{TOKENIZERS}/{merges.RANK_FILE}"), special_tokens={}
    )
    rows = merges.decode(merges.encode(docs.withColumn("source", F.col("text")))).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.ids == own.encode_ordinary(row.source or "")
        assert bytes(row.decoded) == (row.source or "").encode()


@needs_tokenizers
def test_forgotten_words_are_encoded_again(monkeypatch):
    encoder = merges.MergeReplay(merges.read_ranks(f"{TOKENIZERS}/{merges.RANK_FILE}"))
    pieces = [["qwertzu asdfgh", "asdfgh"], ["yxcvbnm"], ["asdfgh", "qwertzu asdfgh", ""]]
    remembered = [encoder.encode_pieces(p) for p in pieces]
    monkeypatch.setattr(merges, "REMEMBERED_WORDS", 1)
    assert [encoder.encode_pieces(p) for p in pieces] == remembered
    assert [encoder.encode_pieces(p) for p in pieces] == remembered


@needs_tokenizers
def test_token_files_give_back_every_document(spark, docs, scratch):
    wavelet.write_shards(docs, f"{scratch}/shards", shard_tokens=500)
    shards = spark.read.parquet(f"{scratch}/shards")
    assert shards.count() > 1
    found = sorted(wavelet.read_documents(shards).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/{wavelet.TOKENIZER_FILE}")
    tokenizer.encode_special_tokens = True
    start = 0
    for i, (text, row) in enumerate(zip(TEXTS, found, strict=True)):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(row) == (i or None, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(1).integers(0, 70, 2000).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.build(ids)
    assert (matrix.ids() == ids).all()
    assert [matrix.access(i) for i in range(0, 2000, 37)] == ids[::37].tolist()
    for token in (0, 5, 69, 90):
        places = np.flatnonzero(ids == token).tolist()
        assert matrix.rank(token) == len(places)
        assert matrix.rank(token, 700) == sum(p < 700 for p in places)
        assert [matrix.select(token, k) for k in range(len(places))] == places
    with pytest.raises(IndexError):
        matrix.select(90, 0)


def test_placement_is_even_and_stable(docs):
    names = [f"s{i}" for i in range(12)]
    shares = Counter(placement.lookup_table(names))
    assert max(shares.values()) - min(shares.values()) <= 1
    placed = placement.place(docs, names)
    assert placed.columns == [*docs.columns, "shard"] and placed.count() == len(TEXTS)
    owners = placement.lookup_table(names)
    for row in placed.collect():
        key = F.xxhash64("text") if row.doc_id is None else F.xxhash64("doc_id")
        (hashed,) = docs.where(F.col("doc_id").eqNullSafe(F.lit(row.doc_id)) & F.col("text").eqNullSafe(F.lit(row.text))).select(key).first()
        assert row.shard == names[owners[hashed % len(owners)]]
    assert {r.shard for r in placement.place(docs, ["a,b", "c"]).collect()} <= {"a,b", "c"}
    assert placement.place(docs.limit(0), names).count() == 0


def test_documents_of_other_shards_stay_when_one_goes():
    names = [f"shard {i}" for i in range(64)]
    before, after = placement.lookup_table(names), placement.lookup_table(names[:20] + names[21:])
    others = [(names[a], (names[:20] + names[21:])[b]) for a, b in zip(before, after) if names[a] != "shard 20"]
    assert sum(a != b for a, b in others) < 0.03 * len(others)


def test_mixture_meets_its_targets_on_held_out_documents(spark):
    rng = np.random.default_rng(3)
    words = {0: "calm clear useful", 1: "*** ### junk", 2: "vile nasty slur"}  # made-up vocabulary
    common = [f"w{i}" for i in range(40)]
    rows = []
    for i in range(600):
        kind = 2 if i % 10 == 0 else 1 if i % 5 == 1 else 0
        rows.append((i, " ".join([*rng.choice(common, 30), *words[kind].split()]), kind))
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind int")
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "int(kind = 0) quality", "int(kind = 2) toxic")
    found = mixture.document_rates(docs, labels).join(docs, "doc_id").where("doc_id >= 300").collect()
    right = sum(max(range(3), key=lambda d: (r.good, r.poor, r.toxic)[d]) == r.kind for r in found)
    assert right >= 0.95 * len(found)
    assert all(r.rate < 0.2 for r in found if r.kind == 2) and all(r.rate > 0.9 for r in found if r.kind == 0)
    drawn = Counter(r.kind for r in mixture.draw_mixture(docs, labels).collect())
    assert drawn[0] >= 400 and drawn[2] <= 12
    assert mixture.draw_mixture(docs, labels.limit(0)).count() == 600


def test_rates_meet_the_token_targets(spark):
    rng = np.random.default_rng(6)
    kinds = rng.choice(2, 500, p=[0.4, 0.6])
    rows = [(int(rng.integers(0, 900)), [0.9 - 0.8 * k, 0.1 + 0.8 * k, 0.0]) for k in kinds.tolist()]
    members = spark.createDataFrame(rows, "n_tokens long, domains array<double>")
    found = members.withColumn("rate", mixture.fit_rates(members, {"good": 0.7, "poor": 0.3, "toxic": 0.0}, 3.0)).collect()
    tokens, shares, rates = (np.array(c) for c in zip(*[(r.n_tokens, r.domains, r.rate) for r in found]))
    totals = (tokens * rates) @ shares
    assert totals[:2] / totals.sum() == pytest.approx([0.7, 0.3], abs=0.005)
    # The first domain keeps its tokens.
    weighted = shares[:, :2] * tokens[:, None]
    assert rates.min() >= 0 and totals[0] == pytest.approx(weighted[:, 0].sum(), rel=0.01)


def test_fingerprints_match_plain_counting():
    for text in filter(None, TEXTS):
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % (1 << 64) == expected


def test_no_document_of_an_unwanted_domain_is_read(spark):
    rows = [(i, 100, [0.02, 0.0, 0.98] if i % 4 == 0 else [0.97, 0.02, 0.01]) for i in range(400)]
    members = spark.createDataFrame([*rows, (400, 0, [0.0, 0.0, 1.0])], "doc_id long, n_tokens long, domains array<double>")
    rates = {r.doc_id: r.rate for r in members.select("doc_id", mixture.fit_rates(members).alias("rate")).collect()}
    assert all(rates[i] == 0 if i % 4 == 0 else rates[i] > 0.9 for i in range(400)) and rates[400] == 1
    toxic = members.where("doc_id % 4 = 0 and n_tokens > 0")
    assert {r.rate for r in toxic.select(mixture.fit_rates(toxic).alias("rate")).collect()} == {0.0}


def test_longest_url_rule_decides(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow")], "host string, path string, verdict string"
    )
    urls = {
        "http://A.Example.NET/en/x?y": ("example.net/en/", "allow"), "http://b.net/en": ("net/", "block"),
        "http://b.net": (None, "allow"), "http://x.org/fr/#a": ("org/fr/", "allow"), "b.net/": (None, "allow"),
        "http://bnet/": (None, "allow"), None: (None, "allow"), "http://net/?://x.org/fr/": ("net/", "block"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(urls.values()))
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_conversations_read_back_whatever_they_contain(spark):
    # Made-up turns with control strings, merged neighbours and missing values.
    rows = [
        (1, 0, "user", "<|end|> \\<\\|turn|> <\\\\|"), (1, 1, "user", "b\n"), (1, 2, "assistant", "<|more|>"),
        (1, 3, "assistant", "x"), (1, 4, None, None), (2, 0, "assistant", "only"), (None, 0, "user", "|"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    found = formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("t"), chat.learned_text(F.col("segments")).alias("l"))
    for row in found.collect():
        own = [r for r in rows if r[0] == row.conv_id]
        assert [tuple(t) for t in row.t] == [(r[2] or "", r[3] or "") for r in own]
        assert row.l == "".join(r[3] for r in own if r[2] == "assistant")


def test_main_text_of_pages(spark):
    # Made-up pages: the first host marks its articles, the second has none and repeats a slogan.
    noise = '<nav><a>Menu</a></nav><div class="ad">Buy</div><script>"</p>"</script>'
    pages = [
        (1, "http://a/1", f"<body>{noise}<article><h1>T &amp; U</h1><p>One <b>bold\n word<br><p>Two</article><footer>f</footer>"),
        (2, "http://a/2", f"<body>{noise}<article><p>Three</p><div class='comments'><p>me too</div></article>"),
        (3, "http://b/1", f"<body>{noise}<div>Slogan</div><div class='has-sidebar'><p>First text</p></div><aside>x</aside>"),
        (4, "http://b/2", f"<body>{noise}<div>Slogan</div><div class='has-sidebar'><p>Other text</p></div>"),
        (5, None, None), (6, "http://a/3", ""),
    ]
    found = wrappers.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        1: "T & U\nOne bold word\nTwo", 2: "Three", 3: "First text", 4: "Other text", 5: "", 6: "",
    }


def _texts_of_pages(spark, *pages: str, host: str = "http://a") -> list[str]:
    rows = [(i, f"{host}/{i}", html) for i, html in enumerate(pages)]
    found = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_template_lines_inside_articles_are_removed(spark):
    # Made-up pages; the stories of the second host lie beside the articles.
    legal = "<div class='small'>All rights reserved</div>"
    pages = [f"<article><h1>Title {i}</h1><p>Story {i}</p>{legal}<p>Get our app</p></article>" for i in range(3)]
    assert _texts_of_pages(spark, *pages) == [f"Title {i}\nStory {i}" for i in range(3)]
    # Headings that every recipe has stay, also at its start; the line after the last own text goes.
    recipe = "<article><h2>Ingredients</h2><p>{0} eggs</p><h2>Method</h2><p>Boil {0} minutes</p>" + legal + "</article>"
    kept = "Ingredients\n{0} eggs\nMethod\nBoil {0} minutes"
    assert _texts_of_pages(spark, *[recipe.format(i) for i in range(5)]) == [kept.format(i) for i in range(5)]
    pages = [f"<div>The long story of day {i}</div><article>No {i}</article>" for i in range(3)]
    assert _texts_of_pages(spark, *pages) == [f"The long story of day {i}\nNo {i}" for i in range(3)]
    pages = [f"<form id='page'><div>Whole page {i}</div><div class='menu'>Menu</div></form>" for i in range(3)]
    assert _texts_of_pages(spark, *pages) == [f"Whole page {i}" for i in range(3)]
    assert _texts_of_pages(spark, "<article>Copy</article>", "<article>Copy</article>") == ["Copy", "Copy"]


def test_texts_that_only_some_pages_have_stay(spark):
    # Made-up pages: one has a region of its own, one nothing but such a region.
    body = "<div>Slogan</div><div class='body'><p>First {0}<p>Second {0}</div>"
    update = "<div class='update'><p>Correction</p></div>"
    pages = [body.format(1), body.format(2) + update, "<div>Slogan</div><div class='brief'><p>One paragraph</p></div>"]
    expected = ["First 1\nSecond 1", "First 2\nSecond 2\nCorrection", "One paragraph"]
    assert _texts_of_pages(spark, *pages) == expected
    assert _texts_of_pages(spark, *pages[:2]) == expected[:2]
    assert _texts_of_pages(spark, "<p>Alone", "<div>Other", host="no scheme") == ["Alone", "Other"]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<head><title>T</title><body><article><p>Text</article>", "Text"),
        ("<head><title>T</title><article><p>Text</article>", "Text"),
        ("<head><title>T</title>Text", "Text"),
        ("<article><p class=notice>x<p>One<p>Two</article>", "One\nTwo"),
        ("<article><p class=notice>x<div>One</div></article>", "One"),
        ("<article><ul><li class=ad>x<ul><li>y</ul><li>One</ul>Two</article>", "One\nTwo"),
        ("<article><table><tr class=ad><td>x<tr><td class=ad>y<td>One</table>Two</article>", "One\nTwo"),
        ("<article><div><nav>x</div>One</article>", "One"),
    ],
)
def test_elements_end_without_their_end_tags(html, text):
    assert wrappers.main_text(html) == text


def test_names_that_only_resemble_those_of_menus_lose_no_text(spark):
    # Made-up pages with generated ids and layout classes.
    heading = "<h2 id='how-to-search'>How to search</h2><section id='search'>Type a word</section>"
    assert wrappers.main_text(f"<article>{heading}</article>") == "How to search\nType a word"
    assert wrappers.main_text("<div class='content-with-sidebar'>Text</div><div class='sidebar'>x</div>") == "Text"
    pages = [f"<div>Site</div><div class='search'>Guide number {i}<div class='ad'>{i}</div></div>" for i in range(3)]
    assert _texts_of_pages(spark, *pages) == [f"Guide number {i}" for i in range(3)]


def test_similar_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK_BITS", 4)
    monkeypatch.setattr(vector_join, "SPLIT_BITS", 2)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + 0.25 * rng.normal(size=8)).astype("f4").tolist(), int(i % 2)) for i in range(240)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(20)]  # copies
    rows += [(2000, None, 0), (2001, [0.0] * 8, 0), (2002, [float("nan")] * 8, 0), (2003, rows[0][1], None), (2004, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    usable = [r for r in rows if r[0] < 2000]
    unit = np.array([r[1] for r in usable], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in usable])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    ids = np.array([r[0] for r in usable])
    root = ids.copy()
    while True:
        smaller = np.minimum(root, np.where(linked, root, 1 << 40).min(axis=1))
        if (smaller == root).all():
            break
        root = smaller
    expected = {int(i): (int(n), int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(axis=1), root)}
    expected |= {i: (0, i, True) for i in range(2000, 2005)}
    assert {r.vec_id: tuple(r)[1:] for r in vector_join.similar_vectors(table).collect()} == expected
    assert vector_join.similar_vectors(table.limit(0)).count() == 0
