"""Finds and redacts personal data: generators propose spans, boosted trees choose among them.

Strict formats with their own checks (mail addresses, network addresses, payment
cards, international phone numbers) always count. Looser generators propose
overlapping candidates with high recall. A candidate with evidence of its own kind
always counts too: the check digits of an account number, a masked address that
reads as a valid one, a phone number announced as such. Boosted trees judge the
others by format and context; they learn from the candidates of all documents, where one
that has such evidence or lies in a strict span is a positive. A threshold per generator is calibrated on candidates of
documents that the trees did not see, for a precision that redaction can bear, and never lies
below one half; a generator that cannot reach it selects nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.llm.boosting import Tree, binned, fit_tree, log_odds, quantile_cuts, sigmoid
from holdwise.sources.workspace import stored

KINDS = ("email", "ip", "card", "phone")
#: rows of different features that a model is fitted on at most; all candidates are counted in them
DISTINCT_ROWS = 200_000
PRECISION = 0.99

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]*+")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: high-recall candidates by name
_GENERATORS = {
    "number": re.compile(r"(?<!\w)[0-9](?:[ ()./-]{0,3}[0-9]){6,}+(?!\w)"),
    "account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3}\b)?"),
    "masked_mail": re.compile(
        r"(?i)\b(?:[\w.+-]{1,64} ?[(\[]dot[)\]] ?){0,3}[\w.+-]{1,64} ?[(\[]at[)\]] ?"
        r"[\w-]{1,64}(?:(?:\.| \. | ?[(\[]dot[)\]] ?)[\w-]{1,64})+"
    ),
}
_HINTS = {"masked_mail": re.compile(r"(?i)[(\[]at[)\]]")}
_MASKS = ((re.compile(r"(?i) ?[(\[]at[)\]] ?"), "@"), (re.compile(r"(?i) ?[(\[]dot[)\]] ?| \. "), "."))
_MAIL = re.compile(r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
_ANNOUNCED = re.compile(r"(?i)\b(?:phone|t[eé]l(?:[eéè](?:f|ph)on[eo]?)?|call|fax|mobile|cell)\b[^0-9\n]{0,15}$")
_DATE = re.compile(r"(?:[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4})(?![0-9])")
#: characters of an international bank account number, by country
_ACCOUNT_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_CONTEXT = re.compile(r"(?i)phone|tel|call|fax|mobile|card|iban|account|mail|contact|passport|ssn")

Span = tuple[int, int, str]  # start, end, kind


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each strict format that pass its check, by start and kind."""
    found, last = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        size = _MAILBOX.match(text[last : m.start()][::-1]).end() if m.start() - last < 256 else _mailbox(text, last, m.start())
        if size:
            found.append((m.start() - size, m.end(), "email"))
            last = m.end()
    for m in _ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _mailbox(text: str, first: int, end: int) -> int:
    """Length of the run of mailbox characters before ``end``, looking back in growing steps."""
    reach = 256
    while True:
        start = max(first, end - reach)
        size = _MAILBOX.match(text[start:end][::-1]).end()
        if size < end - start or start == first:
            return size
        reach *= 4


def account_size(value: str) -> int:
    """Length of the bank account number, spaces included, that ``value`` begins with; 0 if its check digits are wrong."""
    places = [k for k, c in enumerate(value) if c != " "]
    size = _ACCOUNT_SIZES.get(value[:2], len(places) + 1)
    if size > len(places) or value[places[size - 1] + 1 :][:1].isalnum():
        return 0
    number = "".join(value[k] for k in places[:size])
    return (places[size - 1] + 1) * (int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1)


def candidates(text: str) -> list[Span]:
    return [
        (m.start(), m.start() + (name == "account" and account_size(m[0]) or len(m[0])), name)
        for name, pattern in _GENERATORS.items()
        if name not in _HINTS or _HINTS[name].search(text)
        for m in pattern.finditer(text)
    ]


def confirmed(text: str, span: Span) -> bool:
    """Whether a candidate has evidence of its own kind."""
    start, end, name = span
    value = text[start:end]
    if name == "account":
        return account_size(value) == len(value)
    if name == "masked_mail":
        for mask, sign in _MASKS:
            value = mask.sub(sign, value)
        return bool(_MAIL.fullmatch(value))
    return sum(map(str.isdigit, value)) <= 15 and not _DATE.match(value) and bool(_ANNOUNCED.search(text[max(0, start - 30) : start]))


def describe(text: str, span: Span) -> list[float]:
    """Format and context features of a candidate."""
    start, end, name = span
    value, before = text[start:end], text[max(0, start - 30) : start]
    digits = re.sub("[^0-9]", "", value)
    groups = [len(g) for g in re.findall("[0-9]+", value)]
    return [
        list(_GENERATORS).index(name),
        len(value),
        len(digits),
        len(groups),
        max(groups, default=0),
        min(groups, default=0),
        float(8 <= len(digits) <= 19 and luhn(digits)),
        value.count("."),
        value.count("-"),
        value.count(" "),
        float(before.endswith(("+", "+("))),
        float(before[-1:].isalnum() or text[end : end + 1].isalnum()),
        float(bool(_CONTEXT.search(before))),
    ]


def _inside(spans: list[Span], start: int, end: int) -> bool:
    return any(a <= start and end <= b for a, b, _ in spans)


def _covers(spans: list[Span], start: int, end: int) -> bool:
    return any(a < end and start < b for a, b, _ in spans)


@dataclass
class Detector:
    """Finds spans in a text; without trees only strict formats and confirmed candidates."""

    cuts: list[np.ndarray] = field(default_factory=list)
    intercept: float = 0.0
    trees: list[Tree] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def scores(self, features: np.ndarray) -> np.ndarray:
        bins = binned(features, self.cuts)
        return sigmoid(self.intercept + sum(tree.predict(bins) for tree in self.trees))

    def spans(self, text: str | None) -> list[Span]:
        """All strict spans, confirmed candidates that reach beyond them, and the best selected others that overlap nothing."""
        text = text or ""
        found, proposed = strict_spans(text), candidates(text)
        found += [c for c in proposed if not _inside(found, c[0], c[1]) and confirmed(text, c)]
        open_ones = [c for c in proposed if c[2] in self.thresholds and not _covers(found, c[0], c[1])]
        if open_ones:
            scores = self.scores(np.array([describe(text, c) for c in open_ones]))
            chosen: list[Span] = []
            for k in np.argsort(-scores, kind="stable"):
                start, end, name = open_ones[k]
                if scores[k] >= self.thresholds[name] and not _covers(chosen, start, end):
                    chosen.append((start, end, name))
            found += chosen
        return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]) if s[2] in KINDS else len(KINDS)))


def calibrated(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray, precision: float, least: int = 50) -> float | None:
    """The least threshold that keeps ``precision`` over the candidates above it; None if too few can show it."""
    order = np.argsort(-scores, kind="stable")
    kept = np.cumsum(counts[order])
    good = np.cumsum((labels * counts)[order]) / kept >= precision
    ends = np.append(scores[order][1:] < scores[order][:-1], True)  # equal scores stand or fall together
    fit = np.flatnonzero(good & ends & (kept >= least))
    return float(scores[order][fit[-1]]) if len(fit) else None


def fit_detector(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray | None = None,
    learn: np.ndarray | None = None,
    rounds: int = 40,
    rate: float = 0.2,
) -> Detector:
    """Boost trees on the rows marked by ``learn``, two thirds by default, and calibrate thresholds on the rest.

    A row stands for as many candidates as ``counts`` says.
    """
    counts = np.ones(len(labels)) if counts is None else counts
    learn = np.arange(len(labels)) % 3 > 0 if learn is None else learn
    if len(np.unique(labels[learn])) < 2:
        return Detector()
    known, n = labels[learn], counts[learn]
    model = Detector(quantile_cuts(features[learn], 32), log_odds(known, n))
    bins, margin = binned(features[learn], model.cuts), np.full(len(known), model.intercept)
    for _ in range(rounds):
        p = sigmoid(margin)
        tree = fit_tree(bins, n * rate * (known - p), n * p * (1 - p), [*range(features.shape[1])], depth=3)
        model.trees.append(tree)
        margin += tree.predict(bins)
    rest, scores = ~learn, model.scores(features[~learn])
    for k, name in enumerate(_GENERATORS):
        own = features[rest][:, 0] == k
        if (threshold := calibrated(scores[own], labels[rest][own], counts[rest][own], PRECISION)) is not None:
            model.thresholds[name] = max(threshold, 0.5)
    return model


def _up_to(most: int) -> Column:
    """The ``features`` with larger values than ``most`` taken as that; the first one, a generator's number, stays."""
    return F.transform("features", lambda x, k: F.when(k == 0, x).otherwise(F.least(x, F.lit(float(most)))))


def counted_candidates(docs: DataFrame, max_rows: int = DISTINCT_ROWS) -> DataFrame:
    """How many candidates of all documents share their ``features``, ``label`` and side of the split (``learn``).

    Where that makes more than ``max_rows`` rows, large values are told apart less finely until it
    does not; every candidate still counts.
    """

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text, learn in zip(batch.column("text").to_pylist(), batch.column("learn").to_pylist(), strict=True):
                if proposed := candidates(text):
                    strict = strict_spans(text)
                    found.update(
                        (*describe(text, c), float(_inside(strict, c[0] + 2, c[1]) or confirmed(text, c)), learn) for c in proposed
                    )
            columns = [[row[:-2] for row in found], [row[-2] for row in found], [row[-1] for row in found], [*found.values()]]
            types = [pa.list_(pa.float64()), pa.float64(), pa.bool_(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["features", "label", "learn", "n"])

    texts = docs.filter(F.col("text").isNotNull()).select("text", (F.pmod(F.xxhash64("text"), F.lit(3)) > 0).alias("learn"))
    found = texts.mapInArrow(propose, "features array<double>, label double, learn boolean, n long")
    kinds = ["features", "label", "learn"]
    exact = counted = stored(found.groupBy(kinds).agg(F.sum("n").alias("n")), "personal-data-candidates")
    most = 1024
    while counted.limit(max_rows + 1).count() > max_rows and most > 1:
        most //= 2
        counted = exact.withColumn("features", _up_to(most)).groupBy(kinds).agg(F.sum("n").alias("n"))
    return counted


def train_detector(docs: DataFrame) -> Detector:
    """Fit on the candidates of all documents."""
    rows = counted_candidates(docs).orderBy("features", "label", "learn").toPandas()
    if not len(rows):
        return Detector()
    columns = (rows[name].to_numpy() for name in ("label", "n", "learn"))
    return fit_detector(np.array(rows["features"].tolist()), *columns)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def personal_data_digest(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """Per document: counts of the strict kinds, a hash of their spans, and all spans as text.

    Null and empty texts have no spans; repeated rows get equal results.
    """
    detector = detector or train_detector(docs)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [detector.spans(t) for t in batch.column("text").to_pylist()]
            strict = [[s for s in spans if s[2] in KINDS] for spans in found]
            counts = [pa.array([sum(s[2] == kind for s in spans) for spans in strict], pa.int64()) for kind in KINDS]
            hashes = pa.array([sha256(_written(spans).encode()).hexdigest() for spans in strict], pa.string())
            columns = [batch.column("doc_id"), *counts, hashes, pa.array([*map(_written, found)], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    id_type, counts = docs.schema["doc_id"].dataType.simpleString(), ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {id_type}, {counts}, base_sha256 string, spans string")


def redacted(text: str | None, spans: list[Span]) -> str | None:
    """The text with each run of overlapping spans replaced by its first kind in brackets."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if spans else text


def redact_documents(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` replaced by its kind."""
    detector = detector or train_detector(docs)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [redacted(t, detector.spans(t)) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(redact, docs.schema)
