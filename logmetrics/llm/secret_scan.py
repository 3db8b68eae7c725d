"""Credentials in free text, found by one automaton for all rules.

One pass over a text's bytes tells which rules match in it. Texts without a
match, nearly all, are done then; in the others, the rules that were reported
determine the exact spans.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession

from logmetrics.llm.automaton import Automaton, compile_rules
from logmetrics.llm.common import per_text
from logmetrics.sources import read_table

BASE_KINDS = ("assign", "access", "hex")
_KEYWORDS = r"(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?"

# Kind: what the automaton looks for (enough of a match to be worth a closer look),
# whether letters match in either case, the exact expression, and the least length
# of its last group or, without groups, of the match. The last two are exact up to what _matches adds.
RULES: dict[str, tuple[str, bool, re.Pattern, int]] = {
    "assign": (_KEYWORDS + r"[A-Za-z0-9+/_.=-]{6}", True,
               re.compile(_KEYWORDS + r"([A-Za-z0-9+/_.=-]+)", re.I | re.A), 12),
    "access": (r"AKIA[A-Z0-9]{4}", False, re.compile(r"AKIA[A-Z0-9]+"), 18),
    "hex": (r"[0-9a-f]{10}", False, re.compile(r"[0-9a-f]+"), 16),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", False,
                    re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"), 1),
    "platform_token": (r"(gh[oprsu]_|xox[abprs]-|sk_live_)[A-Za-z0-9]{4}", False,
                       re.compile(r"(?:gh[oprsu]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]+"), 24),
    "web_token": (r"eyJ[A-Za-z0-9_-]+\.eyJ", False,
                  re.compile(r"eyJ[A-Za-z0-9_-]++(?:\.(eyJ)[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+)?"), 40),
    "login_url": (r"://[A-Za-z0-9._-]+:[^ \t-\r/@]+@", False,
                  re.compile(r"://[A-Za-z0-9._-]+:[^\s/@]+@[A-Za-z0-9.-]+"), 1),
}
_SCHEME_CHARS = frozenset(string.ascii_letters + string.digits + "+.-")


@lru_cache(maxsize=1)
def rule_automaton() -> Automaton:
    """The automaton of all rules, compiled once per process."""
    return compile_rules([(rule[0], rule[1]) for rule in RULES.values()])


def _matches(kind: str, exact: re.Pattern, least: int, text: str) -> Iterator[tuple[int, int]]:
    """Spans of one kind, in time that grows with the text's length alone.

    Web tokens: a run of letters that is not followed by a second part is
    passed over as a whole. Login addresses: found from each '://', with the
    scheme before it read backwards.
    """
    end = 0
    for m in exact.finditer(text):
        if kind == "web_token":
            if m[1] and m.end() - m.start() >= least:
                yield m.span()
        elif kind == "login_url":
            start = m.start()
            while start > end and text[start - 1] in _SCHEME_CHARS:
                start -= 1
            while start < m.start() and text[start] not in string.ascii_letters:
                start += 1
            if start < m.start():
                yield start, m.end()
                end = m.end()
        elif len(m[m.lastindex or 0]) >= least:
            yield m.span()


def find_secrets(text: str, automaton: Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then kind as in RULES.

    Matches of one kind are leftmost and do not overlap; those that are too
    short are dropped. Different kinds may overlap.
    """
    reported = automaton.scan(text.encode("utf-8", "surrogatepass"))
    if not reported:
        return []
    spans = []
    for i, (kind, (_, _, exact, least)) in enumerate(RULES.items()):
        if reported >> i & 1:
            spans += [(start, i, end, kind) for start, end in _matches(kind, exact, least, text)]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def secrets(docs: DataFrame) -> Column:
    """A struct per text: counts and digest of the base kinds, and all spans."""
    automaton = rule_automaton()

    def scan(texts: list[str]) -> list[dict]:
        rows = []
        for text in texts:
            spans = find_secrets(text, automaton)
            base = [s for s in spans if s[0] in BASE_KINDS]
            rows.append({**{f"n_{k}": sum(s[0] == k for s in base) for k in BASE_KINDS},
                         "base_sha256": hashlib.sha256(_joined(base).encode()).hexdigest(), "spans": _joined(spans)})
        return rows

    return per_text(docs, scan, "struct<n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document; texts without any (null and empty too) get zero
    counts and an empty span list."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", secrets(docs).alias("_s")).select("doc_id", "_s.*")
