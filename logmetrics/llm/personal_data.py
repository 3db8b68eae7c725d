"""Personal data in free text: strict formats, plus candidates judged by boosted trees.

Strict formats (e-mail and IPv4 addresses, payment cards, international phone
numbers) are always reported. Looser generators then propose further spans:
numbers written without a plus sign, spelled-out addresses, bank accounts,
national ids. Boosted trees judge each candidate by its format and by the
words around it, and a threshold per kind, set on labelled examples that the
trees have not seen, keeps only those that are very likely personal.

The trees learn from example sentences that this module writes itself (there
is no table of labelled spans); their number is the parameter ``examples``.
"""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmetrics.llm.boosting import BoostedTrees, fit_boosted_trees
from logmetrics.llm.common import keeps_columns, per_text
from logmetrics.sources import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
CANDIDATE_KINDS = ("address", "number", "account")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Matches take whole runs of digits; saying so keeps very long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")

# High-recall generators of further candidates.
_GENERATORS = {
    "address": re.compile(r"\b[A-Za-z0-9._-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,64} ?[\[(]dot[\])] ?[A-Za-z]{2,16}\b"),
    "number": re.compile(r"\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,18}"),
    "account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
}
# Words before a number that speak for and against personal data.
_FOR = {"phone": "phone tel telephone telefon teléfono téléphone mobile cell call fax whatsapp".split(),
        "money": "card visa mastercard iban account konto cuenta compte".split(),
        "identity": "ssn passport ausweis dni id-card social insurance born birth".split()}
_AGAINST = "version order invoice isbn issn page pages total price item part figure build seed year line row ref".split()
_CONTEXT = 32


def luhn_ok(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Spans of the e-mail format, found from each '@' so that long words cost nothing."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _EMAIL.match(text, start) if start < at else None
        if found:
            end = found.end()
            spans.append((start, end))
        at = text.find("@", max(at + 1, end))
    return spans


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Strict-format spans (kind, start, end), by kind as in BASE_KINDS, then start.

    Per kind, matches are leftmost and do not overlap; a match that fails its
    check (address parts up to 255; 16 to 19 digits and a valid check digit;
    8 to 15 digits) is dropped, and the search goes on behind it.
    """
    spans = [("email", a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
        for m in _CARD.finditer(text):
            digits = _NOT_DIGIT.sub("", m.group())
            if 16 <= len(digits) <= 19 and luhn_ok(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 8 <= len(_NOT_DIGIT.sub("", m.group())) <= 15]
    return spans


def candidates(text: str) -> list[tuple[str, int, int]]:
    """All spans the loose generators propose; they may overlap one another."""
    if not _DIGIT.search(text) and "dot" not in text:
        return []
    return [(kind, *m.span()) for kind, pattern in _GENERATORS.items() for m in pattern.finditer(text)]


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of one candidate."""
    span = text[start:end]
    digits = _NOT_DIGIT.sub("", span)
    groups = _DIGIT.sub("0", span).replace("0", " ").split()
    before = re.findall(r"[^\W_]+(?:-[^\W_]+)?", text[max(0, start - _CONTEXT):start].lower())[-4:]
    last, following = text[start - 1:start], text[end:end + 1]
    return [CANDIDATE_KINDS.index(kind), len(span), len(digits), len(groups),
            span.count("."), span.count("-"), span.count(" "), span.count("("),
            len(set(digits)), float(len(digits) > 12 and luhn_ok(digits)), float(digits.startswith(("0", "1"))),
            *[float(any(w in words for w in before)) for words in _FOR.values()],
            float(any(w in _AGAINST for w in before)),
            float(last.isalnum() or last in ("#", "$", ".", "-") and last != ""),
            float(following.isalnum() or following in ("%", "$") and following != "")]


def example_sentences(examples: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of candidates in made-up sentences."""
    r = random.Random(seed)

    def number(n: int) -> str:
        return "".join(r.choice("0123456789") for _ in range(n))

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return r.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a} {b} {c}", f"0{a}/{b}{c}", f"{a}{b}{c}"])

    filler = "the report and of river stone was in on near green under them said all".split()
    x, y = [], []
    while len(x) < examples:
        kind = r.randrange(8)
        words = [r.choice(filler) for _ in range(r.randrange(2, 7))]
        cue, value, label = "", "", 0
        if kind == 0:
            cue, value, label = r.choice(_FOR["phone"]), phone(), 1
            if value.startswith("("):  # clear without a word that says so
                cue = r.choice(["", cue])
        elif kind == 1:
            cue, value, label = r.choice(_FOR["identity"]), f"{number(3)}-{number(2)}-{number(4)}", 1
        elif kind == 2:
            value, label = f"{r.choice(filler)}.{r.choice(filler)} [at] {r.choice(filler)} [dot] org", 1
        elif kind == 3:
            cue, label = r.choice(_FOR["money"]), 1
            value = r.choice(["DE", "FR", "ES", "GB"]) + number(2) + " " + " ".join(number(4) for _ in range(4))
        elif kind == 4:
            cue, value = r.choice(_AGAINST), r.choice([number(r.randrange(7, 17)), phone()])
        elif kind == 5:
            value = number(r.randrange(7, 20))
        elif kind == 6:
            value = f"20{number(2)}-0{r.randrange(1, 9)}-1{r.randrange(9)}" + r.choice(["", f" 1{r.randrange(9)}"])
        else:
            value = ".".join(number(r.randrange(1, 4)) for _ in range(r.randrange(3, 6))) + number(3)
        text = " ".join([*words, cue, value, r.choice(filler)]).replace("  ", " ")
        for c in candidates(text):
            x.append(features(text, *c))
            y.append(label)
    return np.array(x[:examples], dtype=np.float64), np.array(y[:examples], dtype=np.float64)


@lru_cache(maxsize=4)
def span_model(examples: int = 4000, precision: float = 0.98) -> tuple[BoostedTrees, tuple[float, ...]]:
    """The trees, and per candidate kind the lowest threshold that reaches ``precision``
    on the half of the examples held out from fitting (above 1 if none does)."""
    x, y = example_sentences(examples)
    half = len(x) // 2
    model = fit_boosted_trees(x[:half], y[:half])
    p, kinds, truth = model.probability(x[half:]), x[half:, 0], y[half:]
    thresholds = []
    for kind in range(len(CANDIDATE_KINDS)):
        order = np.argsort(-p[kinds == kind])
        hits = np.cumsum(truth[kinds == kind][order]) / (np.arange(len(order)) + 1)
        good = np.flatnonzero(hits >= precision)
        thresholds.append(max(0.5, float(p[kinds == kind][order][good[-1]])) if len(good) else 2.0)
    return model, tuple(thresholds)


def find_spans(text: str, model: BoostedTrees, thresholds: tuple[float, ...]) -> tuple[list, list]:
    """(base spans, added spans). Added spans overlap neither base spans nor each other:
    of overlapping candidates the likeliest stays."""
    base = base_spans(text)
    proposed = candidates(text)
    if not proposed:
        return base, []
    p = model.probability(np.array([features(text, *c) for c in proposed], dtype=np.float64))
    taken, added = np.zeros(len(text), dtype=bool), []
    for _, a, b in base:
        taken[a:b] = True
    for i in np.argsort(-p, kind="stable"):
        kind, a, b = proposed[i]
        if p[i] >= thresholds[CANDIDATE_KINDS.index(kind)] and not taken[a:b].any():
            taken[a:b] = True
            added.append((kind, a, b))
    return base, added


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def personal_data(docs: DataFrame) -> Column:
    """A struct per text: counts of base spans, their digest, all spans, and their number."""
    model, thresholds = span_model()
    order = {k: i for i, k in enumerate(BASE_KINDS + CANDIDATE_KINDS)}

    def scan(texts: list[str]) -> list[dict]:
        rows = []
        for text in texts:
            base, added = find_spans(text, model, thresholds)
            kinds = [k for k, _, _ in base]
            rows.append({**{f"n_{k}": kinds.count(k) for k in BASE_KINDS},
                         "base_sha256": hashlib.sha256(_joined(base).encode()).hexdigest(),
                         "spans": _joined(sorted(base + added, key=lambda s: (order[s[0]], s[1]))),
                         "n_added": len(added)})
        return rows

    return per_text(docs, scan, "struct<n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
                                "base_sha256:string,spans:string,n_added:bigint>")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document; texts without any (null and empty too) get
    zero counts and an empty span list."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", personal_data(docs).alias("_p")).select("doc_id", "_p.*")


def redacted(text: str, model: BoostedTrees, thresholds: tuple[float, ...]) -> str:
    """``text`` with every found span replaced by its kind in brackets, such as [EMAIL]."""
    base, added = find_spans(text, model, thresholds)
    parts, end = [], 0
    for kind, a, b in sorted(base + added, key=lambda s: (s[1], -s[2])):
        if a >= end:
            parts += [text[end:a], f"[{kind.upper()}]"]
        end = max(end, b)
    return "".join([*parts, text[end:]]) if parts else text


@keeps_columns("text", "n_chars")
def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text`` and ``n_chars`` brought up to date
    where the text changed. Null texts stay null; all rows stay."""
    model, thresholds = span_model()
    clean = per_text(docs, lambda texts: [redacted(t, model, thresholds) for t in texts], "string")
    done = docs.withColumn("_clean", clean)
    changed = F.coalesce(F.col("_clean") != F.col("text"), F.lit(False))
    columns = {"text": F.when(changed, F.col("_clean")).otherwise(F.col("text")),
               "n_chars": F.when(changed, F.length("_clean").cast(docs.schema["n_chars"].dataType))
               .otherwise(F.col("n_chars"))}
    return done.select(*[columns[c].alias(c) if c in columns else F.col(c) for c in docs.columns])
