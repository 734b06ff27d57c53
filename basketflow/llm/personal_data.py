"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Strict patterns with their checks (Luhn for cards, number ranges, digit counts)
give the certain spans. Looser generators propose further, overlapping
candidates; boosted trees judge them by their format and the words around
them. The trees learn from a bounded sample of documents in which each certain
span is written in other ways people use ("name at host dot org", other
separators, no plus sign), against candidates that are none of these. Each kind
gets the lowest threshold that keeps the wanted precision on held-back
candidates. Certain spans are always kept.

Defined results: null and empty texts have no spans; positions are code points,
the end is exclusive; repeated rows are treated alike.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.boosting import BoostedTrees
from basketflow.llm.storage import bounded_rows
from basketflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, number of the kind, end

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match of these two never starts within a run of digits, which the
# lookbehind says at once; without it, long runs would be read again and again.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A word that holds "@", or one spelled out: name at host dot org, name [at] host [dot] org.
_SPELLED = re.compile(
    r"(?<![\w.+-])[\w.+-]++\s?(?:[\[(]at[\])]|\bat\b)\s?[\w-]++(?:\s?(?:[\[(]dot[\])]|\bdot\b|\.)\s?[\w-]++)+", re.IGNORECASE
)
_LOOSE_NUMBER = re.compile(r"\+?\(?[0-9][0-9 ()./_-]{6,}[0-9]")
_CUES = [
    re.compile(p, re.IGNORECASE)
    for p in (r"mail|contact|write", r"\bip\b|host|server|address", r"card|visa|credit|account", r"phone|tel|call|mobile|fax")
]


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """Leftmost matches of the strict patterns that pass their checks."""
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m.group().split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m.group())
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def candidate_spans(text: str) -> list[Span]:
    """Everything that might be personal data; spans of several kinds may overlap."""
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = end = at
        while start > done and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        found.append((start, 0, end))
        done, at = end, text.find("@", end)
    found += [(m.start(), 0, m.end()) for m in _SPELLED.finditer(text)]
    for m in _LOOSE_NUMBER.finditer(text):
        digits = sum(c.isdigit() for c in m.group())
        if len(re.findall("[0-9]+", m.group())) == 4:
            found.append((m.start(), 1, m.end()))
        if 12 <= digits <= 19:
            found.append((m.start(), 2, m.end()))
        if 7 <= digits <= 15:
            found.append((m.start(), 3, m.end()))
    return found


def span_features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate; none of the strict checks is among them."""
    start, kind, end = span
    value, before = text[start:end], text[max(0, start - 30) : start]
    groups = re.findall("[0-9]+", value)
    return [
        kind, end - start, sum(map(len, groups)), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        value.count("."), value.count(" "), value.count("-"), value.count("("), value.count("/"), value.count("@"),
        sum(c.isalpha() for c in value), value[:1] == "+", value[:2] == "00",
        before[-1:].isalnum(), text[end : end + 1].isalnum(), bool(_CUES[kind].search(before)),
    ]


def _overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[1] == k and span[0] < e and s < span[2] for s, k, e in others)


def disguised(value: str, kind: int, way: int) -> str:
    """``value`` as some people write it to escape a strict pattern."""
    if KINDS[kind] == "email":
        at, dot = [(" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "."), (" (at) ", " (dot) ")][way % 4]
        name, _, host = value.partition("@")
        return name + at + host.replace(".", dot)
    if KINDS[kind] == "ip":
        return value.replace(".", [" . ", "-", "_", " "][way % 4])
    digits = re.sub("[^0-9]", "", value)
    if KINDS[kind] == "card":
        mark = [".", "/", "_", " - "][way % 4]
        return mark.join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return [f"00{digits}", f"00{digits[:2]} {digits[2:5]} {digits[5:]}", f"({digits[:3]}) {digits[3:6]}-{digits[6:]}", value[1:]][way % 4]


def disguise_all(text: str, certain: list[Span]) -> tuple[str, list[Span]]:
    """``text`` with its certain spans disguised, and where they are then."""
    parts, spans, done, length = [], [], 0, 0
    for start, kind, end in certain:
        if start < done:
            continue
        value = disguised(text[start:end], kind, start)
        parts += [text[done:start], value]
        length += start - done
        spans.append((length, kind, length + len(value)))
        length += len(value)
        done = end
    return "".join([*parts, text[done:]]), spans


class SpanJudge:
    """Boosted trees with a calibrated threshold for each kind."""

    def __init__(self, texts: list[str], precision: float = 0.98, fewest: int = 20):
        rows, marks = [], []
        for text in texts:
            text, hidden = disguise_all(text, certain_spans(text))
            for span in candidate_spans(text):
                rows.append(span_features(text, span))
                marks.append(_overlaps(span, hidden))
        self.thresholds = [np.inf] * len(KINDS)
        self.trees = None
        x, y = np.array(rows, dtype=float), np.array(marks, dtype=float)
        if not len(y) or y.min() == y.max():
            return
        held = np.arange(len(y)) % 4 == 0
        self.trees = BoostedTrees().fit(x[~held], y[~held])
        p = self.trees.probabilities(x[held])
        for kind in range(len(KINDS)):
            own = x[held][:, 0] == kind
            order = np.argsort(-p[own], kind="stable")
            score, right = p[own][order], np.cumsum(y[held][own][order])
            good = np.flatnonzero((right >= precision * np.arange(1, len(right) + 1)) & (np.arange(len(right)) >= fewest))
            if len(good):
                self.thresholds[kind] = max(0.5, score[good[-1]])

    def further_spans(self, text: str, certain: list[Span]) -> list[Span]:
        """Candidates beyond the certain spans that reach their threshold."""
        left = [s for s in candidate_spans(text) if not _overlaps(s, certain)] if self.trees else []
        if not left:
            return []
        p = self.trees.probabilities(np.array([span_features(text, s) for s in left], dtype=float))
        return [s for s, score in zip(left, p) if score >= self.thresholds[s[1]]]


def train_judge(docs: DataFrame, sample: int = 3000, sample_chars: int = 5_000_000) -> SpanJudge:
    """Learn from up to ``sample`` documents with likely personal data, and as many others.

    Both are the first in the order of a hash of their text, up to
    ``sample_chars`` characters each, so rare personal data is in the sample
    however large the table is.
    """
    likely = F.coalesce(F.col("text").rlike(r"@|\+[0-9]|[0-9]{14}|[0-9]\.[0-9]+\.[0-9]+\.[0-9]"), F.lit(False))
    hashed = docs.where("text is not null").select("text", F.xxhash64("text").alias("hash"), likely.alias("likely"))
    texts = []
    for group in (True, False):
        own = hashed.where(F.col("likely") == group)
        # Only hashes are sorted; then the texts up to the last drawn hash are read, copies once.
        last = own.select("hash").distinct().orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
        drawn = own.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).orderBy("hash").select("text")
        texts += [r["text"] for r in bounded_rows(drawn, sample_chars)]
    return SpanJudge(texts)


FOUND = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted(spans))


def personal_data(judge: SpanJudge, text: str = "text") -> Column:
    """Struct of the counts and a digest of the certain spans, and the list of all spans."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(judge)

    @F.pandas_udf(FOUND)
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            rows = []
            for value in part.tolist():
                value = value or ""
                certain = certain_spans(value)
                kinds = [k for _, k, _ in certain]
                rows.append((
                    *(kinds.count(k) for k in range(len(KINDS))), sha256(_listed(certain).encode()).hexdigest(),
                    _listed(certain + shared.value.further_spans(value, certain)),
                ))
            yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return find(text)


def redact(text: str, spans: str) -> str:
    """``text`` with each listed span replaced by its kind in angle brackets."""
    done, out = 0, []
    for item in filter(None, spans.split(",")):
        kind, start, end = item.split(":")
        if int(start) >= done:
            out += [text[done : int(start)], f"<{kind}>"]
        done = max(done, int(end))
    return "".join(out) + text[done:]


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return docs.select("doc_id", personal_data(train_judge(docs)).alias("found")).select("doc_id", "found.*")
