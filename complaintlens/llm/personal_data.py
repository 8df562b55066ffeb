"""Find e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

Fixed rules find the usual forms. A semi-Markov conditional random field adds what they miss: other
ways of writing, and numbers that stand side by side and that a rule takes for one. It learns from
made-up personal data, and from numbers that only look like it, put between words of the corpus.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from complaintlens.llm.semi_markov import SegmentModel, Tokens

KINDS = ("email", "ip", "card", "phone")
#: A candidate has at most so many tokens, and so many numbers.
MOST_TOKENS = 18
MOST_NUMBERS = 6

_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]|[\[({] ?at ?[\])}]", re.I)

_AT = re.compile(r"@|[\[({] ?at ?[\])}]", re.I)
_TOKEN = re.compile(r"[\[({] ?(?:at|dot) ?[\])}]|[^\W_]+|.", re.I | re.S)
#: Where a candidate may lie: seven places from digit to digit, or a sign that stands for "at".
_SPOT = re.compile(r"[0-9][0-9 ().,/+\[\]{}:·_-]{5,}[0-9]|" + _AT.pattern, re.I)
_REACH = 70
_CARD_SIZES = ("15", "16", "4-4-4-4", "4-6-5")
_SIGN = {"at": rf" ?(?:{_AT.pattern}) ?", "dot": r"(?:\.| \. | ?[\[({] ?dot ?[\])}] ?)"}
#: An address with signs written out, or with spaces beside them.
_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+{at}[A-Za-z0-9-]+(?:{dot}[A-Za-z0-9-]+)*{dot}[A-Za-z]{{2,}}".format(**_SIGN), re.I)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _octets(parts: list[str]) -> bool:
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of what the fixed rules find, each kind for itself, in order."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _NAME:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            free = m.end()
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _octets(m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(re.findall("[0-9]", m[0])) <= 15]
    return sorted(found)


def _side(text: str, at: int) -> str:
    """What stands at a place beside a segment."""
    if not 0 <= at < len(text):
        return "end"
    c = text[at]
    if text[at : at + 2] in (".", "-", ",") or text[at : at + 2].strip(".,-").isspace():
        return "stop"
    return "digit" if c.isdigit() else "letter" if c.isalpha() else "space" if c.isspace() else c


def _features(text: str, start: int, end: int) -> list[str]:
    span = text[start:end]
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    sizes = "-".join(str(len(g)) for g in groups)
    marks = "".join(sorted(set(re.sub(r"[\w ]", "", _AT.sub("@", span)))))
    at = bool(_AT.search(span))
    found = [
        "any",
        f"marks {marks}",
        f"before {_side(text, start - 1)}",
        f"behind {_side(text, end)}",
        f"starts {span[0] if not span[0].isalnum() else ''}",
        f"open {span.count('(') - span.count(')')}",
        f"at {at}",
    ]
    if at:
        return found + [f"address {bool(_ADDRESS.fullmatch(span))}"]
    card = 12 <= len(digits) <= 19 and _luhn(digits)
    return found + [f"digits {len(digits)}", f"sizes {sizes}", f"sizes {sizes} {marks}", f"card {card}", f"card {card} {len(digits)}", f"card {card} {sizes in _CARD_SIZES}", f"octets {_octets(groups)} {marks}", f"plus {span[0] == '+'} {len(digits)}"]


def _candidates(text: str, taken: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], Tokens]:
    """Tokens of a short text, and the segments that could be personal data outside ``taken`` places."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    found = []
    for i, (start, _) in enumerate(tokens):
        if not (text[start].isalnum() or text[start] in "+("):
            continue
        digits = signs = letters = numbers = 0
        for j in range(i, min(len(tokens), i + MOST_TOKENS)):
            a, b = tokens[j]
            token = text[a:b]
            if token.isspace() and (token != " " or text[b : b + 1].isspace()) or any(a < y and x < b for x, y in taken):
                break
            signs += bool(_AT.fullmatch(token))
            if token.isascii() and token.isdigit():
                digits, numbers = digits + len(token), numbers + 1
            letters += token.isalpha() or (token.isalnum() and not token.isdigit())
            if signs > 1 or digits > 19 or numbers > MOST_NUMBERS:
                break
            if token[-1].isalnum() and (letters and signs or not letters and not signs and (digits >= 7 or numbers == 4 and "." in text[start:b])):
                found.append((i, j + 1, _features(text, start, b)))
    return tokens, Tokens(len(tokens), found)


def _model_spans(text: str, ruled: list[tuple[int, int, int]], model: SegmentModel) -> Iterator[tuple[int, int, int]]:
    """What the model finds beside the spans of the rules."""
    areas: list[list[int]] = []
    for m in _SPOT.finditer(text):
        if any(start <= m.start() and m.end() <= end for start, _, end in ruled):
            continue
        start, end = max(0, m.start() - _REACH), m.end() + _REACH
        while start and text[start - 1].isalnum() and text[start].isalnum():
            start -= 1
        while end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
            end += 1
        if areas and start <= areas[-1][1]:
            areas[-1][1] = end
        else:
            areas.append([start, end])
    for start, end in areas:
        taken = [(x - start, y - start) for x, _, y in ruled if x < end and start < y]
        tokens, candidates = _candidates(text[start:end], taken)
        if candidates.candidates:
            for first, last, kind in model.segments(candidates):
                yield start + tokens[first][0], kind - 1, start + tokens[last - 1][1]


class _Inventor:
    """Made-up personal data, and numbers that only look like it."""

    def __init__(self, words: list[str], seed: int):
        self.r, self.words = random.Random(seed), words or ["word"]

    def digits(self, n: int) -> str:
        return "".join(self.r.choice("0123456789") for _ in range(n))

    def email(self) -> str:
        name = self.r.choice(["", "j.", "info", "m-"]) + self.r.choice("abcdefgh") * self.r.randint(1, 2) + self.r.choice(["", "smith", "42", "x"])
        at, dot = self.r.choice([("@", "."), (" @ ", "."), (" [at] ", " [dot] "), ("(at)", "."), ("[at]", "[dot]"), (" (at) ", " (dot) "), (" {at} ", ".")])
        return name + at + self.r.choice(["mail", "mail7", "post", "web-site"]) + dot + self.r.choice(["", "example" + dot]) + self.r.choice(["com", "org", "de", "net", "fr", "info"])

    def ip(self) -> str:
        return self.r.choice([".", ".", "[.]", " . ", "(.)"]).join(str(self.r.randint(0, 255)) for _ in range(4))

    def card(self, valid: bool = True) -> str:
        sizes, mark = self.r.choice([((16,), ""), ((4, 4, 4, 4), self.r.choice(" -./")), ((4, 6, 5), self.r.choice(" -."))])
        while True:
            groups = [self.digits(n) for n in sizes]
            if _luhn("".join(groups)) == valid:
                return mark.join(groups)

    def phone(self) -> str:
        a, b, c = self.digits(3), self.digits(3), self.digits(4)
        return self.r.choice([f"+1 ({a}) {b}-{c}", f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"1-{a}-{b}-{c}", f"+{self.digits(2)} {a} {b} {c}", f"({a}) {b} {c}", f"00{self.digits(2)} {a} {b}{c}"])

    def other(self) -> str:
        d, n = self.digits, self.r.randint
        year, day, month = n(1900, 2030), n(1, 28), n(1, 12)
        return self.r.choice(
            [
                f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{month}/{day}/{year} {n(0, 23):02}:{n(0, 59):02}", f"{year}-{month:02}-{day:02} {n(0, 23):02}:{n(0, 59):02}:{n(0, 59):02}",
                f"{n(1, 99)},{d(3)},{d(3)}.{d(2)}", f"{n(1, 99)}.{d(3)}.{d(3)},{d(2)}", f"{n(1, 9)}.{n(0, 9)}", f"{n(0, 9)}.{d(9)}", f"{n(300, 999)}.{n(0, 999)}.{n(300, 999)}.{n(0, 99)}",
                self.card(valid=False), d(n(7, 11)), d(n(12, 30)), f"978-{d(1)}-{d(2)}-{d(6)}-{d(1)}", f"{year}-{year + 5}", f"{year} {year + 1} {year + 2}", " ".join(d(2) for _ in range(n(4, 9))), f"{d(2)}-{d(7)}",
                f"{d(5)}-{d(4)}", f"({year}) {n(1, 99)}({n(1, 9)}): {d(3)}-{d(3)}", f"{d(3)} x {d(3)} x {d(3)}", "@" + self.r.choice(self.words), f"{self.r.choice(self.words)} @ {n(2, 90)}.{d(2)}", f"{self.r.choice(self.words)} (at) {self.r.choice(self.words)}",
            ]
        )

    def some_words(self) -> str:
        return " ".join(self.r.choice(self.words) for _ in range(self.r.randint(0, 4)))

    def example(self) -> tuple[str, list[tuple[int, int, int]]]:
        """A text and ``start, kind, end`` of the personal data in it."""
        text, spans = self.some_words(), []
        for _ in range(self.r.randint(1, 3)):
            kind = self.r.randrange(7)
            piece = getattr(self, KINDS[kind])() if kind < 4 else self.other()
            text += " " if text else ""
            if kind < 4:
                spans.append((len(text), kind, len(text) + len(piece)))
            text += piece + self.r.choice(["", "", "", ".", ",", "!"])
            if self.r.random() < 0.6:
                text += " " + self.some_words()
        return text, spans


def train_personal_data_model(docs: DataFrame, texts: int = 300, examples: int = 1500, seed: int = 5) -> SegmentModel:
    """Learn from ``examples`` made-up passages with words from the starts of about ``texts`` documents.

    Any documents will do, since what is to be found is made up and so its place is known. Without
    any, the passages hold no other words.
    """
    said = docs.where("text IS NOT NULL")
    share = texts / max(1, said.count())
    chosen = said.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).select(F.substring("text", 1, 1000).alias("text"))
    rows = sorted(chosen.limit(2 * texts).collect())
    inventor = _Inventor([w for r in rows for w in r.text.split() if not _ANY.search(w)], seed)
    found = []
    for _ in range(examples):
        text, spans = inventor.example()
        tokens, candidates = _candidates(text, [])
        first, end = {a: i for i, (a, _) in enumerate(tokens)}, {b: i + 1 for i, (_, b) in enumerate(tokens)}
        possible = {(i, j) for i, j, _ in candidates.candidates}
        truth = {(first[a], end[b]): kind + 1 for a, kind, b in spans if a in first and b in end}
        found.append((candidates, {k: v for k, v in truth.items() if k in possible}))
    return SegmentModel(types=1 + len(KINDS)).fit(found)


def text_spans(text: str, model: SegmentModel) -> list[tuple[int, int, int, bool]]:
    """``start, kind, end, ruled`` of all personal data in a text, in order."""
    if not _ANY.search(text):
        return []
    ruled = rule_spans(text)
    return sorted([(*s, True) for s in ruled] + [(*s, False) for s in _model_spans(text, ruled, model)])


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()), StructField("ruled", BooleanType())]))


def find_personal_data(docs: DataFrame, model: SegmentModel) -> DataFrame:
    """``docs`` with ``spans``, the personal data in each whole ``text``, and the text without it as ``masked``.

    A span has its ``kind`` (one of ``KINDS``), ``start`` and ``end`` in characters, and whether a
    fixed rule found it (``ruled``); the model adds spans only where no rule found any. Spans are in
    order of their start, then kind. ``masked`` has ``[kind]`` in their place; spans that overlap
    become one, under the kind of the first. A null text has no spans and stays null. Input columns
    of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("spans", "masked")]
    known = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.select(*[f"`{c}`" for c in kept])

    def masked(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
        parts, at = [], 0
        for start, kind, end, _ in spans:
            if start >= at:
                parts += [text[at:start], f"[{KINDS[kind]}]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("ruled", pa.bool_())]))
        for batch in batches:
            found, texts = [], batch.column("text").to_pylist()
            for i, text in enumerate(texts):
                spans = text_spans(text or "", known.value)
                found.append([{"kind": KINDS[k], "start": a, "end": b, "ruled": r} for a, k, b, r in spans])
                texts[i] = masked(text, spans) if spans else text
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind), pa.array(texts, pa.string())], names=[*kept, "spans", "masked"])

    return rest.mapInArrow(run, StructType([*rest.schema.fields, StructField("spans", SPANS), StructField("masked", StringType())]))
