"""The corpus operators on small hand-made texts, against plain versions and round trips."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rechargeflow.llm import (
    decontamination,
    fingerprints,
    language,
    packing,
    secrets,
    sharding,
    simhash,
    toxicity,
    wrappers,
)
from rechargeflow.llm.components import connected_components

WORDS = [a + b for a in "bdfgklmnprst" for b in ("ana", "eno", "iri", "olu", "umbe", "arte")]


def prose(seed: int, size: int) -> list[str]:
    """Made-up words."""
    return random.Random(seed).choices(WORDS, k=size)


def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as file:
        return file.read()


def test_fingerprints_compare_and_recover_paragraphs(spark):
    long = [f"Paragraph {i} of a long text" for i in range(400)]
    texts = [("a\nb\nc\nd", "a\nb\nc\nd"), ("a\nb\nc\nd", "a\nb\nc\ne\n"), ("a\nb", "x\ny"), (None, ""),
             ("\n".join(long), "\n".join(long[40:])), ("\n".join(long), "\n".join(f"{p}!" for p in long)), ("a\na\n" * 9, "a\n"), ("", "a")]
    draw = random.Random(6)
    texts += [tuple("\n".join(draw.sample(long, draw.randrange(2, 200))) + "\n" for _ in "ab") for _ in range(40)]
    texts += [(a, "\n".join(a.split("\n")[:-9] + long[:5]) + "\n") for a, _ in texts[-20:]]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "i int, old string, new string")
    parts = [[set(re.findall(r"[^\n.!?]{1,48}[\n.!?]*|[\n.!?]+", t or "")) for t in pair] for pair in texts]
    found = fingerprints.changed_paragraphs(rows, "old", "new").withColumn(
        "alike", fingerprints.likeness(F.col("old"), F.col("new"))).orderBy("i").collect()
    assert [r.alike for r in found] == pytest.approx([len(a & b) / len(a | b) if a | b else 1 for a, b in parts])
    assert [collections.Counter(c.n for c in r.changed) for r in found] == [
        collections.Counter({n: len(d) for n, d in ((1, a - b), (-1, b - a)) if d}) for a, b in parts]
    prints = [r[0] for r in rows.orderBy("i").select(fingerprints.fingerprint(F.col("old"))).collect()]
    assert len(set(prints)) == len({frozenset(a) for a, _ in parts})
    assert fingerprints.changed_paragraphs(rows.limit(0), "old", "new").count() == 0


def test_secrets_patterns_and_guess_cost():
    ranks = secrets.word_ranks(vocabulary())
    key, digest = "AKIA" + "A1B2C3D4E5F6G7H8", "0123456789abcdef" * 2
    # Made-up credentials.
    text = f'x password = "hunter22" api-key: short token:abc é {key} {digest} pwd: "vK#9!tQz$2mL"'
    found = secrets.find_secrets(text, ranks)
    assert [(k, text[s:e]) for k, s, e in found] == [
        ("assign", 'password = "hunter22'), ("access", key), ("hex", digest), ("guess", "vK#9!tQz$2mL")]
    cleaned = secrets.redact(text, found)
    assert "vK#9" not in cleaned and cleaned.startswith("x [redacted]") and cleaned.count("[redacted]") == 4
    cost = {v: secrets.guess_cost(v, ranks) for v in ("password", "qwertyuiop", "aaaaaaaaaaaa", "20260110", "xK9!vR#2qLmT", "")}
    assert max(cost[v] for v in ("password", "qwertyuiop", "aaaaaaaaaaaa", "20260110")) < secrets.HARD_TO_GUESS < cost["xK9!vR#2qLmT"]
    assert cost[""] == 0
    assert secrets.find_secrets(None, ranks) == secrets.find_secrets("", ranks) == []


def test_guess_cost_is_that_of_the_cheapest_segmentation():
    ranks = {"host": 40, "ghost": 900, "pass": 3, "word": 5, "password": 1, "ana": 70, "banana": 300}
    rows = ["`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz"]

    def character(c):
        return math.log10(10 if c.isdigit() else 26 if c.isalpha() else 33)

    def segment(text):
        low = text.lower()
        costs = [character(text)] if len(text) == 1 else []
        if len(text) >= 3:
            case = 0 if text == low else 0.3 if text[1:] == low[1:] or text.isupper() else 1
            for word, extra in ((low, 0), (low.translate(str.maketrans("0134578@$!", "oleastbasi")), 0.3)):
                costs.append(math.log10(ranks.get(word, math.inf) + 1) + case + extra)
            costs += [math.log10(47 * len(text)) + 0.3] * any(low in row or low in row[::-1] for row in rows)
            costs += [sum(map(character, low[:n])) + math.log10(len(low) // n) for n in (1, 2, 3, 4)
                      if len(low) >= 2 * n and low == low[:n] * (len(low) // n)]
        costs += [2.0] * bool(re.fullmatch(r"(19|20)\d\d", text))
        day, month, year = r"(0[1-9]|[12]\d|3[01])", r"(0[1-9]|1[0-2])", r"(19|20)\d\d"
        dates = [sep.join(parts) for sep in ("", "-", "/", r"\.", "_") for parts in ((year, month, day), (day, month, year))]
        return min([*costs, *[4.6] * any(re.fullmatch(d, text) for d in dates)], default=math.inf)

    def cheapest(text):
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(min(best[start] + segment(text[start:end]) for start in range(end)))
        return best[-1]

    draw = random.Random(4)
    parts = ["abcdefg", "host", "ghost", "aaaa", "a", "b", "1", "20", "2026", "2026-01-10", "31122026", "Pass", "w0rd", "qwe", "ewq", "xyxy", "ana", "ban", "É", "#"]
    values = ["abcdefghost", "aaaaaaaana", "bananana", *("".join(draw.choices(parts, k=draw.randrange(1, 7))) for _ in range(1500))]
    assert [secrets.guess_cost(v, ranks) for v in values] == pytest.approx([cheapest(v) for v in values])
    # Lower case can be longer than the letter; a very long value takes time in proportion.
    assert [secrets.guess_cost(c * 20_000, ranks) for c in "aİ"] == pytest.approx([math.log10(26 * 20_000)] * 2)


def test_decontamination_finds_windows_and_cuts_them(spark, frame):
    item = prose(3, 14)
    docs = frame([(1, f"Intro {' '.join(item[:11]).upper()}, tail"), (2, " ".join(item[:9])), (3, None), (4, "Two words!"), (5, "")])
    tests = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (None, "two words"), (9, None), (10, "?")], "item_id long, text string")
    hits = {r.doc_id: r.hits for r in decontamination.with_benchmark_hits(docs, tests).collect()}
    assert [(i, hits[i].n_words, hits[i].n_hit, hits[i]["items"]) for i in range(1, 6)] == [
        (1, 13, 11, ["7"]), (2, 9, 0, []), (3, 0, 0, []), (4, 2, 2, []), (5, 0, 0, [])]
    small = {r.doc_id: r.hits.n_hit for r in decontamination.with_benchmark_hits(docs, tests, block_bytes=40).collect()}
    assert small == {i: h.n_hit for i, h in hits.items()}
    assert {r.doc_id for r in decontamination.decontaminate(docs, tests).collect()} == {2, 3, 5}
    cut = decontamination.decontaminate(docs, tests, "spans")
    assert cut.columns == docs.columns and cut.where("doc_id = 1").first().text == "Intro , tail"


def test_shards_are_balanced_and_move_few_rows(spark, odd_documents):
    keys = spark.range(3001).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: r.shard for r in sharding.with_shard(keys, n, slack=0.25).collect()} for n in (10, 11))
    assert max(collections.Counter(before.values()).values()) <= 376
    assert sum(before[i] != after[i] for i in before) < 0.25 * len(before)
    exact = sharding.with_shard(keys, 7).collect()
    slots = collections.defaultdict(list)
    for r in exact:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [428, 428, 429, 429, 429, 429, 429]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.with_shard(odd_documents, 4).count() == odd_documents.count()


def test_languages_are_learned_and_unknown_texts_rejected(frame, odd_documents):
    north, south = "skjold fjeld bygd havn strand", "caminho praia verde alto cidade"
    rows = [(i, " ".join(random.Random(i).choices((north if i % 2 else south).split(), k=20))) for i in range(60)]
    docs = frame(rows).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "no").otherwise("pt"))
    profiles = language.train_profiles(docs.where("doc_id < 40"))
    got = language.with_language(docs.where("doc_id >= 40"), profiles, out="guess").collect()
    assert len(got) == 20 and all(r.guess.lang == r.lang and 0 <= r.guess.score <= 1 for r in got)
    assert [profiles.predict(t)[0] for t in (None, "", "12 %")] == ["und"] * 3
    kept = language.keep_known_languages(odd_documents, profiles)
    assert kept.columns == odd_documents.columns and {r.doc_id for r in kept.collect()}.isdisjoint({1, 2, 3})
    assert language.keep_known_languages(frame([(1, "Ж" * 50 + " щука " * 50)]), profiles).count() == 0


def test_packing_keeps_every_token_once(frame, odd_documents):
    text = vocabulary()
    tokenizer = Tokenizer.from_str(text)
    docs = frame([(i, " ".join(prose(i, 5 * i)) + ", İΣ it's") for i in range(40)] + [(99, None)])
    pieces = packing.pack_documents(docs, text, sequence_tokens=64).orderBy("sequence_id", "offset").collect()
    at, found = 0, collections.defaultdict(bytes)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found[p.doc_id]) // 4
        found[p.doc_id] += p["ids"]
    for p in pieces:
        assert (p.sequence_id, p.offset) == divmod(at, 64)
        at += p.length
    for r in docs.collect():
        expected = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(found[r.doc_id], "<u4").tolist() == expected
    assert packing.pack_documents(odd_documents, text).where("doc_id = 6 and start = 0").count() == 2


def test_training_sequences_hold_the_texts(spark, frame):
    texts = {i: " ".join(prose(i, 900)) for i in range(5)}
    tokenizer, found = Tokenizer.from_str(vocabulary()), collections.defaultdict(list)
    for p in corpus_pipeline.pack(spark, frame(texts.items()), "").orderBy("doc_id", "start").collect():
        found[p.doc_id] += np.frombuffer(p["ids"], "<u4").tolist()
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, packing.END_ID] for i, t in texts.items()}


def test_hilbert_neighbours_touch():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    index = packing.hilbert_index(points, 3)
    assert sorted(index) == list(range(512))
    assert set(np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1)) == {1}


def test_toxicity_is_learned_from_votes(spark, frame):
    # Made-up insults stand for toxic words.
    insults = ["grumblesnout", "muckwit", "drizzlebrain", "sludgeface", "bogtrotter", "fumblewump"]
    rows = [(i, " ".join(prose(i, 40) + (random.Random(i).sample(insults, 3) if i % 5 == 0 else []))) for i in range(400)]
    docs = frame(rows)
    labels = docs.where("doc_id < 300").select("doc_id", F.when(F.col("doc_id") % 5 == 0, 1).otherwise(0).alias("toxic"))
    model = toxicity.train_toxicity(docs, labels)
    wrong = sum((model.score(t) >= 0.5) != (i % 5 == 0) for i, t in rows[300:])
    assert wrong <= 2 and model.score(None) == model.score("") < 0.5
    empty = toxicity.train_toxicity(docs.limit(0), labels)
    assert toxicity.with_toxicity(docs, empty, out="p").where("p >= 0.5").count() == 0


def test_near_duplicates_match_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = [np.uint64(0)] + [np.uint64((1 << int(a)) | (1 << int(b))) for a, b in draw.integers(0, 64, (5, 2))]
    prints = np.unique(np.concatenate([centres ^ f for f in flips]))
    table = spark.createDataFrame([(int(v),) for v in prints.view(np.int64)], "fingerprint long")
    parent = dict(zip(prints.tolist(), prints.tolist()))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, v in enumerate(prints):
        for w in prints[i + 1 :][np.bitwise_count(prints[i + 1 :] ^ v) <= 3]:
            parent[max(root(int(v)), root(int(w)))] = min(root(int(v)), root(int(w)))
    expected = collections.Counter(root(int(v)) for v in prints)
    for leaf_rows in (16, 100_000):
        found = connected_components(simhash.near_links(table, 3, leaf_rows))
        sizes = [r["count"] + 1 for r in found.groupBy("root").count().collect()]
        assert sorted(sizes) == sorted(n for n in expected.values() if n > 1)


def test_one_document_of_each_group_stays(odd_documents):
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [(False, 1), (False, 4), (False, 5), (False, 8), (True, None)]
    assert simhash.drop_near_duplicates(odd_documents.limit(0)).count() == 0


def test_main_text_of_pages(spark):
    menu = "<nav><ul>" + "<li><a href='/'>Menu</a></li>" * 3 + "</ul></nav>"
    page = ("<html><head><title>T</title><style>p{}</style></head><body>" + menu + "<div class='ad-box ads'>Buy</div><article><h1>Head &amp; more</h1>"
            "<p>One<br>two <b>three</b><p>Four&nbsp; five<form>Name <input></form><div id=comments><p>Nice!</div></article><footer>&copy;</footer>")
    plain = f"<body>{menu}<div>Only text.</div><script>var a='</p>'</script>"
    rows = [(1, "http://a.example/x", page), (2, "http://a.example/y", page.replace("Four", "4")), (3, "https://b.example", plain),
            (4, None, None), (5, "", ""), (6, "http://a.example", "<p>No article")]
    got = {r.page_id: r.text for r in wrappers.with_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    article = "Head & more\n\nOne two three\n\nFour five"
    assert got == {1: article, 2: article.replace("Four", "4"), 3: "Only text.", 4: "", 5: "", 6: "No article"}


def test_main_text_without_article_elements(spark):
    menu = "<div class=top><div>Home</div><div>About us</div></div>"
    teasers = "<article><h3>Read this, too</h3></article>"
    own = [[f"{' '.join(prose(i, 30))}.", f"It's {i}."] for i in range(6)]
    page = "<body>{}<div class='social-policy'><p title=it's>{}<p title=\"5\" tall\">{}</div>{}"
    rows = [(i, "http://a.example/", page.format(menu, *texts, teasers)) for i, texts in enumerate(own)]
    # A copy of a page, and a host with one page, where nothing tells the menu from the text.
    rows += [(6, "http://a.example/6", rows[0][2]), (7, "http://b.example", rows[0][2])]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").withColumn("text", F.lit("replaced"))
    got = wrappers.with_main_text(pages)
    assert sorted(got.columns) == ["html", "page_id", "text", "url"]
    expected = {i: "\n\n".join(own[i % 6]) for i in range(7)} | {7: "\n\n".join(["Home", "About us", *own[0]])}
    assert {r.page_id: r.text for r in got.collect()} == expected
    assert wrappers.with_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<a ", "<a href='", "<!", "<!--", "<script ", "<script>", "</a", "<b>", "<div>x", "<p>x", "<b><li></li>", "<a =\"", "&", "x<"])
def test_broken_pages_take_time_in_proportion(piece):
    started = time.process_time()
    for _ in wrappers.text_slots(f"<p>Text</p>{piece * (1_000_000 // len(piece))}</i></b>"):
        pass
    assert time.process_time() - started < 10


def test_streams_of_a_host_are_merged_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(wrappers, "MERGE_STREAMS", 4)
    rows = [("http://a.example", "<article><h1>x</h1>" + "".join(f"<{t}>y</{t}>" for n, t in enumerate(("pre", "ul", "dl", "table", "ol")) if i >> n & 1))
            for i in range(32)]
    found = wrappers.infer_wrappers(wrappers.read_pages(spark.createDataFrame(rows, "url string, html string"))).collect()
    assert len(found) == 1 and found[0].container == "article"
    slots = found[0].wrapper.split("\n")
    assert slots[0] == "article/h1" and {s.strip("+?()") for s in slots[1:]} >= {f"article/{t}" for t in ("pre", "ul", "dl", "table", "ol")}


def test_wrappers_fold_repeats_and_make_differences_optional():
    assert wrappers.fold_repeats(list("abbbc")) == ["a", "b+", "c"]
    assert wrappers.fold_repeats(list("xababy")) == ["x", "(a b)+", "y"]
    assert wrappers.align(["a", "b+", "c"], ["a", "b", "d", "c"]) == ["a", "b+", "d?", "c"]


def test_simhash_follows_its_definition():
    text = "One two  THREE four five"
    words = re.findall(r"[^\x20\x09-\x0d]+", text.lower())
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(3)]
    assert simhash.simhash(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.simhash("Two words") == xxhash.xxh64_intdigest("two words", 42) and simhash.simhash(" ") == 0


def test_fast_ids_are_those_of_the_tokenizer():
    content, draw = vocabulary(), random.Random(8)
    tokenizer, ids = Tokenizer.from_str(content), packing.TokenIds(content)
    letters = "etaoinshrdlucmfwypvbgkjqxzéèçßñöüÄÊÓÿÞ"
    texts = ["".join(draw.choices(letters, k=draw.randrange(1, 14))) for _ in range(20_000)]
    texts += ["".join(draw.choices("ab Éé'stmdrevl!?.-=*#(/\\\"_~@019\t\n\r\v", k=draw.randrange(1, 40))) for _ in range(20_000)]
    texts += ["<|endoftext|> it's", "a<b", "İ ſ ª µ º × ÷ \x1f \x85 \xa0 x", "e\u0301", "Ω日", "", "x" * 5000, "=" * 5000]
    assert sum(ids.western.covers(t) for t in texts) == len(texts) - 5
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(found, ids.code).tolist() for found in ids(texts)] == expected
    # A file with other settings takes the general way.
    other = packing.TokenIds(content.replace('"Lowercase"', '"NFC"'))
    assert not other.western.covers("a") and len(other(["a b"])[0]) == 4
