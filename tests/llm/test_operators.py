"""Corpus operators against plain restatements on small made-up texts."""

import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from complaintlens.llm import decontamination, extraction, language, line_duplicates, near_duplicates, packing, quality, repeats, sharding, token_files
from complaintlens.llm.reports import tokenizer_file
from complaintlens.llm.tokens import TextEncoder
from complaintlens.session import work_path

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, n_words string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts():
    """Invented texts with copies, near copies, shared passages, nulls, blanks and one long text."""
    r = random.Random(5)
    vocabulary = ["".join(r.choice("abcdeéß") for _ in range(r.randint(1, 6))) for _ in range(60)]
    write = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    base, passage = write(60), write(20)
    texts = [None, "", " \n\t", "A", "a b", base, base, base.upper(), passage + "\n" + write(30), write(10) + " " + passage, write(20_000), "12 !? ...", "same same same same same same same same same same same same same same same"]
    for _ in range(25):
        words = base.split()
        for _ in range(r.randint(0, 8)):
            words[r.randrange(len(words))] = r.choice(vocabulary)
        texts.append(" ".join(words))
    return texts + ["same " * 20, base]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last column's name clashes with one that some operators add.
    return spark.createDataFrame([(i * 3, t, ["en", "de"][i % 2], "x") for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    sets = []
    for t in texts:
        w = WORDS.findall(lower(t))
        sets.append({tuple(w[i : i + 2]) for i in range(max(len(w) - 1, min(len(w), 1)))})
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, words=2).collect()}
    assert [got[i * 3].component_id for i in range(len(texts))] == [3 * g for g in group]
    assert all(r.kept == (r.component_id == r.doc_id) and r.n_shingles == len(sets[i // 3]) for i, r in got.items())
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_parities_never_overstate_a_difference():
    r = np.random.default_rng(4)
    for n in (0, 1, 40, 3000):
        a = np.unique(r.integers(0, 1 << 63, n, dtype=np.uint64))
        b = np.append(a[n // 4 :], r.integers(0, 1 << 63, -(-n // 5), dtype=np.uint64))
        one, other = near_duplicates.parities(np.concatenate([a, b]), np.cumsum([0, len(a), len(b)])).reshape(2, -1)
        bits = int(np.unpackbits((one ^ other).view(np.uint8)).sum())
        assert bits <= len(np.setxor1d(a, b)) and bool(bits) == bool(n)


def test_repeats_equal_a_scan_of_all_windows(docs, texts, empty):
    words = [WORDS.findall(t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j : j + 13]), i)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j : j + 13])] < i for k in range(j, j + 13)}
        assert got[3 * i].text == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[3 * i].n_words, got[3 * i].n_removed) == (len(w), len(gone))
    assert repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_contamination_equals_a_scan_of_all_windows(spark, docs, texts, empty, block_bytes):
    items = [(1, " ".join(WORDS.findall(texts[8])[:20])), (2, "A b"), (2, "12"), (3, None), (None, "zz"), (10, texts[5])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    got = {r.doc_id: r for r in decontamination.find_contamination(docs, benchmark, block_bytes=block_bytes).collect()}
    for i, t in enumerate(texts):
        w, hit, found = word.findall(lower(t)), set(), set()
        for name, item in items:
            x = word.findall(lower(item))
            for k in range(max(len(x) - 9, min(len(x), 1))):
                part = x[k : k + 10]
                for j in range(len(w) - len(part) + 1):
                    if w[j : j + len(part)] == part:
                        hit |= set(range(j, j + len(part)))
                        found |= {str(name)} - {"None"}
        row = got[3 * i]
        assert {k for s in row.spans for k in range(s.first_word, s.last_word)} == hit
        assert (row.n_words, row["items"]) == (len(w), sorted(found))
    assert decontamination.find_contamination(empty, benchmark).count() == 0
    clean = decontamination.remove_contamination(docs, benchmark)
    assert clean.columns == docs.columns and decontamination.find_contamination(clean, benchmark).where("size(spans) > 0").count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_banded_distance_equals_the_full_table():
    r = random.Random(1)
    text = lambda: "".join(r.choice("ab") for _ in range(r.randint(0, 7)))
    for a, b in ((text(), text()) for _ in range(3000)):
        assert all(line_duplicates.within_edits(a, b, k) == (edits(a, b) <= k) for k in (0, 1, 2))


@pytest.mark.parametrize("crowd", [1000, 1])
def test_repeated_lines_equal_comparing_all_lines(spark, crowd):
    r = random.Random(2)
    lines = ["".join(r.choice("abcé ") for _ in range(r.randint(20, 40))) for _ in range(8)] + ["".join(r.choice("abcdefgé ") for _ in range(n)) for n in (41, 59, 80, 100, 161, 203)]

    def changed(s):
        i = r.randrange(len(s))
        return r.choice([s, s[:i] + s[i + 1 :], s[:i] + "b" + s[i:], s[:i] + "é" + s[i + 1 :]])

    rows = [(i, None if i == 3 else "\n".join(changed(changed(r.choice(lines))) if r.random() < 0.8 else "" for _ in range(r.randint(0, 5)))) for i in range(40)]
    seen, expected = [], {}
    for i, t in rows:
        kept = []
        for line in (t or "").split("\n"):
            if not line.strip() or line not in seen and (len(line) < 20 or all(len(s) < 20 or edits(line, s) > max(1, min(8, len(line) // 12, len(s) // 12)) for s in seen)):
                kept.append(line)
            seen.append(line)
        expected[i] = None if t is None else "\n".join(kept)
    got = line_duplicates.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), crowd=crowd)
    assert {r.doc_id: r.text for r in got.collect()} == expected


def test_segments_find_all_near_lines():
    r = random.Random(5)
    classes = line_duplicates.length_classes(20, 12, 8)
    for _ in range(600):
        a = b = "".join(r.choice("abcdeé ") for _ in range(r.choice([20, 39, 41, 60, 99, 101, 159, 161, 200, 251, 700]))) + "a"
        for _ in range(min(8, len(a) // 12)):
            i = r.randrange(len(b))
            b = b[:i] + r.choice(["", "x", "x" + b[i]]) + b[i + 1 :]
        near = min(len(a), len(b))
        if near < 20 or edits(a, b) > max(1, min(8, near // 12)):
            continue
        part = next(line_duplicates.slices(pa.array([a, b])))
        rows, keys, own = line_duplicates._Lines(part).segments(classes)
        all_keys, own_keys = ([set(keys[(rows == i) & which]) for i in (0, 1)] for which in (rows >= 0, own))
        assert own_keys[0] & all_keys[1] or own_keys[1] & all_keys[0]


def test_a_changed_word_is_a_near_copy(spark):
    line = "Please read all of the terms and conditions of this service before you open an account with us, and keep a copy of them."
    rows = [(0, line), (1, line.replace("account", "office")), (2, line.replace("terms and conditions", "many good reasons"))]
    got = line_duplicates.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.n_links for r in got.collect()} == {0: 0, 1: 1, 2: 0}


def test_lines_of_one_long_text_and_clashing_names(spark):
    text = "\n".join(f"{i % 30_000}" for i in range(80_000))
    rows = [(1, text, "a", 1, "b"), (2, None, "a", 2, "c"), (3, "29999\nlast", None, 3, "d")]
    columns = "doc_id long, text string, gone string, line long, n_links string"
    got = line_duplicates.remove_repeated_lines(spark.createDataFrame(rows, columns)).orderBy("doc_id").collect()
    assert [(r.gone, r.line, r.n_lines, r.n_removed, r.n_links) for r in got] == [("a", 1, 80_000, 50_000, 0), ("a", 2, 0, 0, 0), (None, 3, 2, 1, 0)]
    assert got[0].text == "\n".join(map(str, range(30_000))) and got[1].text is None and got[2].text == "last"
    assert line_duplicates.remove_repeated_lines(spark.createDataFrame([], columns)).count() == 0


def test_short_lines_go_if_equal(spark):
    rows = [(0, "Read more\n \nRead on"), (1, "Read more\n \nRead mare"), (2, "new\nRead more")]
    got = line_duplicates.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.n_removed, r.n_links) for r in got.collect()} == {0: (rows[0][1], 0, 0), 1: (" \nRead mare", 1, 0), 2: ("new", 1, 0)}


def test_shards_are_even_and_gapless(docs, texts, empty):
    rows = sharding.shard_by_bytes(docs, shards=4, parts_per_shard=2).collect()
    assert sorted(r.doc_id for r in rows) == [3 * i for i in range(len(texts))]
    sizes = [sum(r.shard_size for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r.shard_size for r in rows)
    for s in range(4):
        shard = sorted((r.slot, r.doc_id) for r in rows if r.shard == s)
        assert [x for x, _ in shard] == list(range(len(shard))) and shard == sorted(shard, key=lambda x: x[1])
    assert sharding.shard_by_bytes(empty, shards=4).count() == 0


def test_one_key_of_most_rows_is_split(spark):
    rows = spark.range(4000).selectExpr("CAST(NULL AS BIGINT) AS doc_id", "concat('t', id) AS text")
    counts = [r["count"] for r in sharding.shard_by_bytes(rows, shards=4).groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) < 1100


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_keeps_every_id(docs, texts, empty):
    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), end_id=1, capacity=64, window_tokens=2000).collect()
    for i, t in enumerate(texts):
        pieces = sorted((r.piece, r.start, r.ids) for r in rows if r.doc_id == 3 * i)
        ids = np.frombuffer(b"".join(x for _, _, x in pieces), "<u4").tolist()
        assert ids == plain.encode(t or "", add_special_tokens=False).ids + [1]
        assert [s for _, s, _ in pieces] == list(range(0, len(ids), 64))
    for s in {r.sequence_id for r in rows}:
        places = sorted((r.offset, r.length) for r in rows if r.sequence_id == s)
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 64
    assert packing.pack_documents(empty, tokenizer("word_bpe_49k.json"), end_id=1).count() == 0


def test_token_files_round_trip(spark, docs, texts, empty):
    path = work_path(spark, "token-files")
    token_files.write_token_files(docs, path, tokenizer("byte_bpe_50k.json"), end_id=2, parts=3)
    plain, start = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 0
    for i, r in enumerate(sorted(token_files.read_token_files(spark, path).collect())):
        ids = plain.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (3 * i, start, ids)
        start += len(ids)
    path = work_path(spark, "token-files")
    token_files.write_token_files(empty, path, tokenizer("byte_bpe_50k.json"), end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_elias_fano_finds_single_numbers():
    for n in (1, 2, 700):
        numbers = np.sort(np.random.default_rng(n).integers(0, 90_000, n))
        coded = token_files.EliasFano(token_files.EliasFano.encode(numbers))
        assert coded.all().tolist() == numbers.tolist() == [coded.select(i) for i in range(n)]


def test_quality_counts_equal_a_plain_count(docs, texts, empty):
    got = {r.doc_id: r for r in quality.apply_quality_rules(docs, None).collect()}
    for i, t in enumerate(t or "" for t in texts):
        w, lines = WORDS.findall(t), t.split("\n")
        windows = [tuple(w[j : j + 5]) for j in range(len(w) - 4)]
        repeated = {k for j, x in enumerate(windows) if len(windows) < 5000 and windows.count(x) > 1 for k in range(j, j + 5)}
        r = got[3 * i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)))
        assert r.n_dup_lines == sum(bool(WORDS.search(x)) and x in lines[:j] for j, x in enumerate(lines))
        if len(windows) < 5000:
            assert r.n_repeat_words == len(repeated)
            assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    assert quality.apply_quality_rules(empty, None).count() == 0


def test_known_pieces_are_ready_to_join():
    """A piece that came before is held as its ids, so that a text of known pieces is only joined."""
    encoder = TextEncoder(tokenizer_file("word_bpe_49k.json"), remembered=2)
    plain = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for text in ("the house", "the house", "houses, and more of them", "the house \x0b\u0436"):
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    encoder.encode("the house")
    assert b"".join(encoder.values()) == encoder.encode("the house").tobytes()


def test_models_learn_held_out_rows(spark):
    """Invented words of two alphabets: the models have to tell them apart on rows they never saw."""
    r = random.Random(3)
    text = lambda letters: " ".join("".join(r.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(i, text("abcde" if i % 2 else "vwxyz"), "en" if i % 2 else "de", i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    learnt, held = docs.where("doc_id < 300"), docs.where("doc_id >= 300").union(spark.createDataFrame([(900, None, "en", 1), (901, "12 !", "en", 1)], docs.schema))
    found = {x.doc_id: x for x in language.detect_language(held, language.train_language_model(learnt)).collect()}
    assert all(x.lang_pred == x.lang and x.score > 0.6 for i, x in found.items() if i < 900)
    assert [(found[i].lang_pred, found[i].score) for i in (900, 901)] == [("und", 0.0)] * 2
    model = quality.train_quality_model(learnt, learnt.select("doc_id", "quality"))
    verdicts = quality.apply_quality_rules(held.withColumnRenamed("quality", "label"), model).where("doc_id < 900").collect()
    assert sum(v.kept == bool(v.label) for v in verdicts) >= 98
    nobody = language.train_language_model(docs.where("false"))
    assert {x.lang_pred for x in language.detect_language(held, nobody).collect()} == {"und"}


def test_main_text_of_pages(spark):
    page = '<html><head><title>t</title></head><body><nav>menu</nav><div class="ad">buy</div><article><h1>One</h1><p>a <b>b</b>c &amp; d<br>e<div class="comments">no</div><p>Ti.</article><footer>f</footer>'
    assert extraction.main_text(page) == "One a bc & d e Ti."
    plain = "<div id='sidebar'>links</div><p>" + "word " * 30 + "</p><p>end</p>"
    assert extraction.main_text(plain) == "word " * 30 + "end"
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "short", "x")], "page_id long, html string, text string")
    assert {r.page_id: (r.text, r.n_chars) for r in extraction.extract_text(pages).collect()} == {1: ("One a bc & d e Ti.", 18), 2: ("", 0), 3: ("", 0), 4: ("short", 5)}


def test_names_of_wrappers_do_not_lose_the_article():
    text = "word " * 30 + "end"
    for wrapper in ("div class='content has-sidebar'", "div class='elementor-widget'", "article class='post category-social'", "article class='post social'", "div class='widget'", "main class='menu'"):
        tag = wrapper.split()[0]
        assert extraction.main_text(f"<body><{wrapper}><p>{text}</p></{tag}><div class='social'>follow</div></body>") == text
        assert extraction.main_text(f"<div id='sidebar'><article><p>{text}</p><p class='share'>tell</p></article></div><div class='comments'>{text * 3}</div>") == text


def test_articles_in_forms_and_beside_open_elements():
    text = "A long enough sentence of the article that says something about its subject. " * 3
    text = text.strip()
    for page in (
        f"<body><form action='/'><nav>menu</nav><div><p>{text}</p></div><input><button>Go</button></form></body>",
        f"<nav><a>menu</a><article><p>{text}</p></article><form><label>Mail</label><input></form>",
        f"<article><p>{text}</p><ol class='comment-list'><li>First!</li></ol><div id='comments-section'>Second</div></article>",
        f"<article><p>{text}</p></article><article><h2>More</h2><a>Read this too</a></article>",
        f"<div><p>{text}</p></div><footer>Imprint " + "and links " * 80 + "</footer>",
    ):
        assert extraction.main_text(page) == text, page


def test_held_out_languages_and_unknown_ones(spark, data_root):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text", "lang")
        model = language.train_language_model(docs.where("doc_id % 4 <> 1"))
        got = language.detect_language(docs.where("doc_id % 4 = 1"), model).where("lang IS NOT NULL AND lang_pred <> 'und'").collect()
        assert len(got) > 30 and sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got)
        assert sum(r.familiar for r in got) >= 0.98 * len(got)
    other = spark.createDataFrame([(1, "Это совсем другой язык, которого модель не знает.", "x")], "doc_id long, text string, score string")
    assert not language.detect_language(other, model).first().familiar


@pytest.mark.parametrize("tasks", [1, 2])
def test_lengths_from_different_places_share_sequences(spark, tasks):
    # Made-up documents of about 2,500 and 1,590 ids, which fit in pairs, stored one kind after the other.
    rows = [(i, "a " * (2490 + i % 20 if i < 600 else 1580 + i % 10)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1) if tasks == 1 else spark.createDataFrame(rows[:600], "doc_id long, text string").coalesce(1).union(spark.createDataFrame(rows[600:], "doc_id long, text string").coalesce(1))
    got = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1, window_tokens=300_000).drop("ids").collect()
    assert len(got) == 1200
    assert len({r.sequence_id for r in got}) <= 630


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_looked_up_parts_equal_the_tokenizer(name):
    from complaintlens.llm.tokens import TextEncoder

    r = random.Random(1)
    parts = ["it's", " ", "  ", "\n", "\t", "A", "é", "ß", "12", "'S", "'ll", "...", "$$$", "_", "x1y", "\r\n", "É", "\0", "\x0b", "²", "ﬁ", "Ω", "İ", " 're", "’", "á"]
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json"), remembered=500)
    for _ in range(5000):
        text = "".join(r.choice(parts) for _ in range(r.randint(1, 9)))
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_many_lines_are_compared_side_by_side(monkeypatch):
    """Edit distances of many invented lines at once agree with those of each pair; only few pairs are left to the slow way."""
    r = random.Random(5)
    pairs = []
    for n in range(1500):
        line = [r.choice("abcde é😀") for _ in range(r.choice([0, 20, 100, 150]) + r.randrange(4))]
        copy = list(line)
        for _ in range(r.randrange(14)):
            at = r.randrange(len(copy) + 1)
            copy[at : at + r.randrange(2)] = r.choice(["", "a", "é"])
        pairs.append(("".join(line), "".join(copy), r.choice([1, 8])))
    expected = [line_duplicates.within_edits(*p) for p in pairs]
    alone, one = [], line_duplicates.within_edits
    monkeypatch.setattr(line_duplicates, "within_edits", lambda *p: alone.append(p) or one(*p))
    assert line_duplicates.all_within_edits(*map(list, zip(*pairs))).tolist() == expected
    assert 300 < sum(expected) < 1200 and len(alone) < 500


def test_crowded_lines_are_compared_without_a_row_for_each_pair(spark, monkeypatch):
    """Invented copies of one line with some words changed: small blocks find what comparing all pairs finds, with few pairs as rows."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(r.choice([2, 5, 6])))
    line = [word() for _ in range(60)]
    rows = [(i, " ".join(word() if r.random() < 0.04 else w for w in line)) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts, verified = [], line_duplicates._verified
    monkeypatch.setattr(line_duplicates, "_verified", lambda d, pairs: counts.append(pairs.distinct().count()) or verified(d, pairs))
    monkeypatch.setattr(line_duplicates, "BLOCK_LINES", 20, raising=False)
    got = {x.doc_id: x.n_removed for x in line_duplicates.remove_repeated_lines(docs).collect()}
    near = lambda i: any(line_duplicates.within_edits(rows[j][1], rows[i][1], 8) for j in range(i))
    assert got == {i: int(near(i)) for i in range(150)} and 10 < sum(got.values()) < 140
    assert sum(counts) < 10 * len(rows)
