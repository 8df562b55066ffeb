"""Personal data in texts. All addresses and numbers are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from complaintlens.llm import personal_data, reports
from complaintlens.llm.personal_data import KINDS, find_personal_data, rule_spans, text_spans, train_personal_data_model
from complaintlens.llm.semi_markov import SegmentModel, Tokens
from complaintlens.session import work_path

DOCS = "doc_id long, text string, spans string, masked int"
WORDS = "Please write to the office or call us before noon. The report lists every item, and the last page has a map".split()


def luhn(digits):
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def plain_rules(text):
    """The rules as regular expressions read from left to right, without regard to speed."""
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    card, phone = r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"
    number = lambda m: re.sub("[^0-9]", "", m[0])
    tests = [lambda m: True, lambda m: all(int(x) <= 255 for x in m[0].split(".")), lambda m: 12 <= len(number(m)) <= 19 and luhn(number(m)), lambda m: 9 <= len(number(m)) <= 15]
    return sorted((m.start(), k, m.end()) for k, (pattern, test) in enumerate(zip((email, ip, card, phone), tests)) for m in re.finditer(pattern, text) if test(m))


def test_rules_equal_plain_patterns():
    r = random.Random(8)
    pieces = ["a", "b.c", "@", ".", "..", "-", "+", " ", "(", ")", "1", "23", "4539148803436467", "10.0.0.1", "555", "é", "%", "\n", "256", "+1 (555) 010-9999", "x@y.z"]
    for _ in range(20_000):
        text = "".join(r.choice(pieces) for _ in range(r.randint(1, 9)))
        assert rule_spans(text) == plain_rules(text), text


def test_segments_equal_the_best_of_all_cuts():
    r = np.random.default_rng(2)
    for _ in range(60):
        n = int(r.integers(1, 6))
        candidates = [(i, j, [f"{i}-{j}"]) for i in range(n) for j in range(i + 1, min(n, i + 3) + 1) if r.random() < 0.6]
        model = SegmentModel(3, {names[0]: i for i, (_, _, names) in enumerate(candidates)}, r.normal(size=(len(candidates), 3)), r.normal(size=(3, 3)))

        def cuts(at):
            if at == n:
                yield []
                return
            for end, weights in [(at + 1, None), *((j, model.weights[model.features[names[0]]]) for i, j, names in candidates if i == at)]:
                for kind, rest in product([0] if weights is None else [1, 2], cuts(end)):
                    yield [(at, end, kind, weights[kind] if kind else 0.0), *rest]

        def score(cut):
            kinds = [0, *(k for _, _, k, _ in cut)]
            return sum(s for *_, s in cut) + sum(model.pairs[a, b] for a, b in zip(kinds, kinds[1:]))

        best = max(cuts(0), key=score)
        assert model.segments(Tokens(n, candidates)) == [(a, b, k) for a, b, k, _ in best if k]
        # The expected segments minus the true ones are the slope of the log-likelihood.
        truth = {(a, b): k for a, b, k, _ in best if k}
        total = np.logaddexp.reduce([score(c) for c in cuts(0)])
        for (known, slope), (first, end, _) in zip(model._gradient(Tokens(n, candidates), truth)[0], candidates):
            for kind in (1, 2):
                chance = sum(np.exp(score(c) - total) for c in cuts(0) if any(x[:3] == (first, end, kind) for x in c))
                assert slope[kind] == pytest.approx(chance - (truth.get((first, end)) == kind))


@pytest.fixture(scope="module")
def model(spark):
    return train_personal_data_model(spark.createDataFrame([(1, " ".join(WORDS), "", 0), (2, None, "", 0)], DOCS))


def test_held_out_passages(model):
    inventor = personal_data._Inventor([w[::-1] for w in WORDS], seed=77)
    there = found = wrong = 0
    for _ in range(1000):
        text, spans = inventor.example()
        got = {s[:3] for s in text_spans(text, model)}
        there, found, wrong = there + len(spans), found + len(got & set(spans)), wrong + len(got - set(spans))
    assert found >= 0.97 * there and wrong <= 0.03 * there


def test_neighbours_and_look_alikes(model):
    text = "Call +1 (663) 555-6869 4539148803436467 or 10.0.0.1 now"
    assert rule_spans(text) == [(43, 1, 51)]
    assert [(text[a:b], KINDS[k]) for a, k, b, _ in text_spans(text, model)] == [("+1 (663) 555-6869", "phone"), ("4539148803436467", "card"), ("10.0.0.1", "ip")]
    for clean in ("Licensed under the GNU General Public License, version 3.", "On 2024-05-13 at 10:30 we sold 1,250,000 items for 12.50 each.", 'token = "11acdfb36bb72224148e6160f674b4be45601bff"', "Pages 12-19, 1990-2005."):
        assert text_spans(clean, model) == []


def test_documents(spark, model):
    mail = "ann@mail.example.com"
    long = "1 " * 200_000 + "a" * 300_000 + f" {mail} " + "9" * 300_000 + "." * 100_000
    rows = [(1, None, "", 0), (2, "", "", 0), (3, f"é {mail}, +1 (555) 010-9999", "", 0), (3, f"é {mail}, +1 (555) 010-9999", "", 0), (4, long, "", 0)]
    got = find_personal_data(spark.createDataFrame(rows, DOCS), model).orderBy("doc_id").collect()
    assert got[0].asDict() == {"doc_id": 1, "text": None, "spans": [], "masked": None}
    assert got[1].spans == [] and got[2] == got[3] and got[2].masked == "é [email], [phone]"
    assert [(s.kind, s.start, s.end, s.ruled) for s in got[2].spans] == [("email", 2, 22, True), ("phone", 24, 41, True)]
    assert [long[s.start : s.end] for s in got[4].spans if s.ruled] == [mail]


def test_report(spark):
    folder = work_path(spark, "personal-data-test")
    spark.createDataFrame([(1, "x ann@mail.example.com", "", 0), (2, None, "", 0)], DOCS).write.parquet(f"{folder}/documents.parquet")
    one, none = reports.personal_data(spark, folder).orderBy("doc_id").collect()
    assert one == (1, 1, 0, 0, 0, hashlib.sha256(b"email:2:22").hexdigest(), "email:2:22")
    assert none == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
