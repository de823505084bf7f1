"""Corpus operators against brute-force versions on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import decontamination, language, main_text, near_duplicates, packing, pseudo_likelihood
from starmart.llm import quality_rules, repeated_passages, shingles, url_filter, warc

SCHEMA = "doc_id long, text string, n_words string, id string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near and exact copies, shared passages, odd values, one long text."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 7))) for _ in range(400)]
    make = lambda n: rng.choices(words, k=n)
    base, passage = make(120), make(60)
    rows = [None, "", " \n\t", "one", "Two  words", "a b c d e", "a b c d e", "x " * 50, "É<|endoftext|> a   b \n c "]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append(" ".join(copy))
    rows += [" ".join(make(rng.randint(3, 80)) + passage + make(rng.randint(0, 80))) for _ in range(12)]
    rows += [" ".join(make(rng.randint(1, 90))).title() for _ in range(30)] + [" ".join(make(5000))]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(documents, texts, nothing):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(documents).collect()}
    assert got == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))}
    assert near_duplicates.near_duplicates(nothing).collect() == []


def test_near_copies_meet_the_text_they_come_from(spark):
    # Made-up groups that share a shingle; only the last has no shingles of its own.
    rows = [(7, f"g{i}", 100, 0 if i == 99 else 1 + i % 9, 20, 100) for i in range(100)]
    lists = spark.createDataFrame(rows, "shingle long, group string, n long, alone long, place long, listed long")
    members = lists.select("group", F.concat(F.lit("n"), "group").alias("node"))
    pairs = near_duplicates._pivot_pairs(lists, members.select("group").limit(0), SimpleNamespace(members=members), seed=0)
    assert {r["a"] for r in pairs.where("b = 'ng99'").collect()} == {f"ng{i}" for i in range(99)}


def test_one_of_each_group_stays_whatever_its_id(spark):
    # Made-up near copies with NULL ids, and an id that has two texts.
    a, b = (" ".join(f"{c}{i}" for i in range(100)) for c in "ab")
    rows = [(None, a), (None, a + " x"), (3, a + " y"), (5, b), (7, b + " x"), (7, "another text"), (None, None), (7, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(3, a + " y"), (5, b), (7, "another text"), (None, None)])


@pytest.mark.parametrize("crowd", [2000, 2])
def test_repeated_passages(documents, texts, nothing, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)  # 2: most anchors take the way by hash
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    cut = repeated_passages.remove_repeated(documents)
    assert set(cut.columns) == {"doc_id", "n_words", "id", "removed", "kept"}
    for r in cut.collect():
        text, covered = data[r["doc_id"]], set()
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                covered.update(range(i, i + 200))
        assert bytes(r["kept"]) == bytes(b for i, b in enumerate(text) if i not in covered)
        assert sum(s["end"] - s["begin"] for s in r["removed"]) == len(covered)
    assert repeated_passages.remove_repeated(nothing).collect() == []


def test_shared_strings_of_random_symbols():
    rng = random.Random(1)
    for _ in range(300):
        symbols = [rng.randint(0, 3) for _ in range(rng.randint(1, 80))] + [0]
        length = rng.choice([1, 2, 3, 5, 8])
        got = repeated_passages.shared_starts(np.array(symbols, np.int32), length)
        strings = [tuple(symbols[i : i + length]) for i in range(len(symbols) - length + 1)]
        for i, s in enumerate(strings):
            if 0 not in s:
                assert got[i] == (strings.count(s) > 1)


def test_benchmark_passages(spark, documents, texts, nothing):
    items = [(1, " ".join(texts[70].upper().split()[5:40])), (2, "Two words"), (3, None), (4, "..."), (5, "never seen here at all in any text of these rows")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    # Upper case changes é and ß too, so such words only match in their own case.
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({i: i + 32 for i in range(65, 91)}))
    windows = {(n, tuple(w[i : i + 10])) for n, t in items if (w := split(t)) for i in range(max(1, len(w) - 9))}
    got = decontamination.mark_passages(documents, benchmark)
    for r in got.collect():
        words, hit, found = split(texts[r["doc_id"]]), set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item)
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(found))
    assert decontamination.mark_passages(nothing, benchmark).collect() == []
    assert decontamination.mark_passages(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_text_statistics_and_learned_rules(spark, documents, texts):
    for r in quality_rules.with_statistics(documents).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if counts[w] > 1:
                covered.update(range(i, i + 5))
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
    # Texts full of symbols are labelled bad here; the learned list must say so for unseen ones.
    rows = [(i, ("plain words here again %d " % i) * 4 if i % 3 else "#$ a%d &| " % i * 9) for i in range(300)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = made.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    rules = quality_rules.learn_rules(made, labels)
    judged = quality_rules.judge_quality(made.where("doc_id >= 200"), rules).collect()
    assert rules and all((r["rejected_by"] is not None) == (r["doc_id"] % 3 == 0) for r in judged)
    assert quality_rules.learn_rules(made, labels.limit(0)) == []


def test_archive_round_trip(spark, tmp_path):
    long = "é" * 600
    rows = [(1, "http://a/\n", long), (2, None, long), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (None, "u", long), (7, "u", os.urandom(40_000).hex())]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    # Ranges far smaller than a record: each record must still be read exactly once.
    got = {r["record_id"]: r for r in warc.read_archive(spark, str(tmp_path / "a"), 1000).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        r = got[f"urn:page:{'null' if page is None else page}"]
        assert r["payload_digest"] == "sha1:" + hashlib.sha1((html or "").encode()).hexdigest()
        revisit = html == long and page != 2
        assert (r["record_type"], r["refers_to"]) == (("revisit", "urn:page:2") if revisit else ("response", None))
        assert bytes(r["payload"]) == (b"" if revisit else (html or "").encode())


def test_records_across_block_bounds():
    import io

    # Blocks end at every possible place of a member, its first bytes included.
    members = [warc._member("resource", {"WARC-Record-ID": f"<{i}>"}, b"x" * i) for i in range(40)]
    data = b"".join(members)
    for block in (*range(3, 40), 97, 1000):
        source, at, found = warc.ByteRange(io.BytesIO(data), len(data), block), 0, 0
        while (at := source.find_magic(at, len(data))) >= 0:
            record = warc._decode(source, at)
            found, at = (found + 1, record[1]) if record else (found, at + 1)
        assert found == len(members)


def test_packing_keeps_every_id(documents, texts, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(documents, path, length=64).collect()
    found: dict[int, list] = {}
    for p in pieces:
        found.setdefault(p["doc_id"], []).append(p)
    for i, text in enumerate(texts):
        own = sorted(found[i], key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(bytes(p["ids"]) for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    places = sorted((p["sequence_id"], p["offset"], p["length"]) for p in pieces)
    stream = [s * 64 + o for s, o, _ in places]
    assert stream == [0, *np.cumsum([n for _, _, n in places])[:-1].tolist()]
    assert packing.pack(nothing, path).collect() == []


def test_languages_of_held_out_texts(spark):
    # Two made-up languages with letters of their own habits.
    rng = random.Random(3)
    word = lambda parts: "".join(rng.choices(parts, k=rng.randint(1, 4)))
    parts = {"aa": ["the", "ing", "er", "on"], "bb": ["ción", "que", "os", "ar"]}
    rows = [(i, " ".join(word(parts[lang]) for _ in range(20)), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    made = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 %", "bb"), (902, "the", None)], "doc_id long, text string, lang string")
    model = language.learn_languages(made.where("doc_id < 60 or doc_id > 800"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r["doc_id"]: r for r in language.identify(made, model).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert [got[i]["lang_pred"] for i in (900, 901, 902)] == ["und", "und", "aa"]


def test_long_words_sum_all_segmentations():
    pieces = language.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = ["state" * 9, "the", "государственного" * 3, "ing" * 300, ""]  # made up; two are longer than 32 bytes
    own, counts = np.zeros(len(words), int), np.ones(len(words), int)
    model = language.LanguageModel.learn(pieces, ["aa"], pa.array(words), own, counts)
    chance = {int(h): c for h, c in zip(pieces.hashes, model.chances[:, 0], strict=True)}
    for word, got in zip(words, model.log_chances(pa.array(words))[:, 0], strict=True):
        data, total = (" " + word).encode(), [0.0]
        for end in range(1, len(data) + 1):
            ways = [total[i] + np.log(chance[h]) for i in range(max(0, end - 64), end) if (h := pieces._hash(data[i:end])) in chance]
            total.append(np.logaddexp.reduce(ways))
        assert got == pytest.approx(total[-1])


def test_language_scores(documents, texts, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    scorer = pseudo_likelihood.learn_scorer(documents, path)
    got = {r["doc_id"]: r for r in pseudo_likelihood.score_documents(documents, scorer).collect()}
    assert len(got) == len(texts) and got[0]["mean_log_likelihood"] is None and got[0]["log_likelihood"] == 0
    assert [got[i]["n_words"] for i in range(len(texts))] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert got[5]["log_likelihood"] == pytest.approx(got[6]["log_likelihood"])
    # Every piece of the vocabulary in turn, between the same neighbours.
    size = len(scorer.network.bias)
    stream = np.full((size, 5), 3)
    stream[:, 2] = np.arange(size)
    one = scorer.network.log_chances(stream.ravel())[::5]
    assert len(one) == size > 50_000 and np.exp(one).sum() == pytest.approx(1, abs=1e-3)
    assert pseudo_likelihood.score_documents(nothing, pseudo_likelihood.learn_scorer(nothing, path)).collect() == []


def test_rare_words_score_above_gibberish(spark):
    # Made-up words of common syllables, most of them rare, and made-up gibberish.
    rng = random.Random(5)
    words = ["".join(rng.choices(["lan", "ter", "mor", "ing", "sal", "ven", "dor", "el"], k=3)) for _ in range(500)]
    rows = [(i, " ".join(rng.choices(words[:450], k=40) + words[450:][i % 50 : i % 50 + 1])) for i in range(200)]
    scorer = pseudo_likelihood.learn_scorer(spark.createDataFrame(rows, "doc_id long, text string"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    gibberish = ["".join(rng.choices("bcdfghjkqvwxz", k=len(w))) for w in words[450:]]
    single = spark.createDataFrame(list(enumerate(words[450:] + gibberish)), "doc_id long, text string")
    got = {r["doc_id"]: r["log_likelihood"] for r in pseudo_likelihood.score_documents(single, scorer).collect()}
    assert min(got[i] for i in range(50)) > max(got[i] for i in range(50, 100))


def test_scorer_trains_on_every_piece_once(texts, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "CHUNK", 64)
    path, taken = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), []
    monkeypatch.setattr(pseudo_likelihood.Trainer, "step", lambda self, stream: taken.extend(stream[2:-2].tolist()))
    spelled = list(pseudo_likelihood._spell(path)(iter([pa.RecordBatch.from_pydict({"text": [t or "" for t in texts]})])))
    size = pseudo_likelihood.Speller(path).size
    scorer = pseudo_likelihood.LanguageScorer(path, np.arange(size + 1), pseudo_likelihood.Network.fresh(np.zeros(size)))
    for turn in range(pseudo_likelihood.ROUNDS):
        list(pseudo_likelihood._train_part(SimpleNamespace(value=scorer), turn)(iter(spelled)))
    (stream,) = pseudo_likelihood._streams(iter(spelled))
    assert sorted(taken) == sorted(stream[2:-2].tolist())


def test_known_words_are_not_spelled_again(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    speller, spelled = pseudo_likelihood.Speller(path), []
    encode = speller.encode
    monkeypatch.setattr(speller, "encode", lambda text: spelled.append(text) or encode(text))
    first = speller.spell(pa.array(["some words and some more", ""]))
    again = speller.spell(pa.array(["some words and some more", "", "new words"]))
    assert spelled[1:] == [" new\n"]
    assert again[0].tolist() == first[0].tolist() + encode(" new words") and again[2].tolist() == [5, 0, 2]


def test_long_texts_are_stored_in_short_rows_that_may_be_parted():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = " ".join(str(i) for i in range(20_000))
    (rows,) = pseudo_likelihood._spell(path)(iter([pa.RecordBatch.from_pydict({"text": [text, "", "end"]})]))
    assert max(len(r) for r in rows["stream"].to_pylist()) < 4096
    (whole,) = pseudo_likelihood._streams(iter([rows]))
    parted = pa.RecordBatch.from_arrays([rows["stream"].take(pa.array([*range(9, len(rows)), *range(9)]))], ["stream"])
    parts = list(pseudo_likelihood._streams(iter([parted.slice(0, 5), parted.slice(5)])))
    assert len(parts) == 3
    assert np.array_equal(np.concatenate([parts[2][2:-2], parts[0][2:-2], parts[1][2:-2]]), whole[2:-2])


def test_hashing_long_batches_takes_little_memory():
    text = pa.array(["many words " * 700 for _ in range(1000)])
    data, begins, ends, _ = shingles.word_places(text)
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array(range(1000)), text], ["id", "text_hash", "text"])
    tracemalloc.start()
    hashes = shingles.span_hashes(data, begins, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.reset_peak()
    found = sum(b.num_rows for b in repeated_passages._anchors(200)(iter([batch])))
    anchors_peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(np.unique(hashes[::2])) == len(np.unique(hashes[1::2])) == 1 and hashes[0] != hashes[1]
    assert found >= 1000
    assert peak < 8 * len(data) and anchors_peak < 16 * len(data)


def test_addresses(spark):
    rows = ["http://News.Example.org/a/b?q=1", "https://org/", "x://freepoker.net", "y://dailynews.net/x#y", None, "no scheme", "http://a.org.com/fr/1"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id int, url string")
    words = {"the": 90, "news": 5}
    got = {r["page_id"]: r for r in url_filter.judge(pages, ["allow org/", "block example.org/a/", "allow com/fr/"], words).collect()}
    assert [(got[i]["rule"], got[i]["verdict"]) for i in (0, 1, 6)] == [("example.org/a/", "block"), ("org/", "allow"), ("com/fr/", "allow")]
    assert [got[i]["verdict"] for i in (2, 3, 4, 5)] == ["block", "allow", "allow", "allow"]
    assert (got[0]["host"], got[0]["path"], got[4]["host"]) == ("news.example.org", "/a/b", "")


def test_words_of_page_bodies_keep_names_whole(spark):
    # Made-up pages: "spills" stands once, in a body only.
    html = "<html><head><title>News</title><style>b {}</style></head><body><p>Oil <b>spills</b> " + "it's " * 9 + "the sea, " * 6000 + "</p></body></html>"
    pages = spark.createDataFrame([(1, "http://spills.example/", html), (2, None, None)], "page_id int, url string, html string")
    counts = url_filter.page_word_counts(pages)
    assert counts["spills"] == 1 and sum(counts.values()) == 3 + 2 * 9 + 2 * 6000
    assert url_filter.judge(pages, [], counts).where("page_id = 1").first()["verdict"] == "allow"


def test_address_classifier_on_names_held_out():
    examples, right = url_filter.default_examples(), Counter()
    for fold in range(10):
        rest = [e for i, e in enumerate(examples) if i % 10 != fold]
        counts = Counter(w for name, _ in examples for w in re.findall("[a-z]+", name))
        classifier = url_filter.AddressClassifier(url_filter.Segmenter(counts), rest)
        for name, blocked in examples[fold::10]:
            right[blocked] += (classifier.log_odds(name.replace("-", "")) > 0) == blocked
    total = Counter(blocked for _, blocked in examples)
    assert right[True] > 0.85 * total[True] and right[False] > 0.9 * total[False], (right, total)


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="x"><header>Site</header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies, really.</div><article><header><h1>Title &amp; more</h1></header><p>First,   part <b>bold</b><br>next.
    <p>Second&nbsp;part, with commas, and words.<script>var t="</p>";</script></p><aside>Side</aside></article>
    <section id="comments"><p>Great post, thanks, all of you, really!</p></section><footer>&copy; us</footer></body></html>"""
    assert main_text.main_text(page) == "Title & more\nFirst, part bold next.\nSecond part, with commas, and words."
    assert main_text.main_text("") == "" and main_text.main_text("bare <b>text") == "bare text"


def test_main_text_keeps_short_parts_of_an_article():
    long = [f"Paragraph {i}, which is long enough, with its commas, to earn points for its container." for i in range(20)]
    body = "".join(f"<p>{t}</p>" for t in long)
    page = f"""<body><div><p>Outside.</p></div><main><p>Short lead.</p><article><div>{body}</div><div><p>Last words.</p></div>
    <ul><li><a href=/>A source</a></li></ul><div class="share"><p>Share this</p></div></article></main></body>"""
    assert main_text.main_text(page).split("\n") == ["Short lead.", *long, "Last words.", "A source"]
