"""Detect credentials in text by matching their parts and linking them by proximity.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong parts are
distinctive enough to report on their own. Weak parts, such as a username or a random-looking
string, are common in harmless text and are reported only when a complementary part occurs nearby
in the same scope. A scope is a paragraph or a section of a configuration file.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.batches import annotate, text_or_empty

MAX_GAP_CHARS = 200
PLACEHOLDER = "[REDACTED]"
IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

_FINDINGS_SCHEMA = (
    "secrets array<struct<"
    "kind string, role string, start long, end long, partner long, match_start long>>"
)
_SCOPE_BREAK = re.compile(r"\n(?=[ \t\r]*\n|\[[^\]\n]*\]\r?\n|---)")
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""


def _looks_random(value: str) -> bool:
    return all(
        re.search(char_class, value) for char_class in ("[a-z]", "[A-Z]", "[0-9+/]")
    )


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of credential part.

    The pattern's only capture group is the part, and it must work in both RE2 and ``re``.
    A rule with ``needs`` is weak: it requires a nearby part with one of those roles.
    """

    kind: str
    role: str
    pattern: str
    needs: tuple[str, ...] = ()
    accepts: Callable[[str], bool] = bool

    def vouches_for(self, other: Rule) -> bool:
        """Return whether this rule confirms ``other``. Two weak rules must need each other."""
        return self.role in other.needs and (not self.needs or other.role in self.needs)


RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        accepts=lambda value: len(value) >= 6,
    ),
    Rule("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})"),
    Rule("hex", SECRET, r"([0-9a-f]{24,})"),
    Rule(
        "password",
        SECRET,
        r"(?i)(?:\b|_)(?:password|passwd|passphrase|pass|pwd|pin)"
        rf"""{_ASSIGNMENT_PATTERN}([^\s"';,\[]{{3,}})""",
        needs=(IDENTIFIER, ENDPOINT),
    ),
    Rule("opaque", SECRET, r"([A-Za-z0-9+/]{24,}={0,2})", (IDENTIFIER,), _looks_random),
    Rule(
        "url_password",
        SECRET,
        r"://[^\s:/@]*:([^\s/@\[]+)@",
        needs=(IDENTIFIER, ENDPOINT),
    ),
    Rule("url_user", IDENTIFIER, r"://([^\s:/@\[]+):[^\s/@]+@", needs=(SECRET,)),
    Rule(
        "account",
        IDENTIFIER,
        rf"(?i)(?:\b|_)(?:user(?:_?name|_?id)?|uid|login|(?:client|account|app|key)_?id)"
        rf"{_ASSIGNMENT_PATTERN}([\w.@-]{{2,}})",
        needs=(SECRET,),
    ),
    Rule(
        "url",
        ENDPOINT,
        r"[A-Za-z0-9]://(?:[^\s/@]*@)?([\w.-]+(?::[0-9]+)?)",
        needs=(SECRET,),
    ),
    Rule(
        "host",
        ENDPOINT,
        rf"(?i)(?:\b|_)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w-]+\.[\w.-]+(?::[0-9]+)?)",
        needs=(SECRET,),
    ),
)
# Kinds that are always reported, regardless of context.
STRONG_KINDS = tuple(rule.kind for rule in RULES if not rule.needs)


class Part(NamedTuple):
    """The span captured by a rule, as code point offsets with ``end`` exclusive."""

    start: int
    end: int
    rule: Rule
    match_start: int


class Finding(NamedTuple):
    """A reported part. For a weak part, ``partner`` is the start of the part that confirms it.

    ``match_start`` is the start of the full regex match, which for an assignment is its keyword.
    """

    kind: str
    role: str
    start: int
    end: int
    partner: int | None
    match_start: int


def find_secrets(
    docs: DataFrame, max_gap: int = MAX_GAP_CHARS, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``secrets`` column of :class:`Finding` values, ordered by start and then by rule.

    A span covers only the value, not the name it is assigned to. Null and empty texts have no
    findings. Each row is scanned independently and in full, including duplicates, and an existing
    ``secrets`` column is replaced. Scopes never cross rows, so no shuffle is needed.
    """

    def scan_batch(texts: pa.Array) -> list:
        findings_by_row = {row: findings for row, _, findings in _scan(texts, max_gap)}
        return [[findings_by_row.get(row, []) for row in range(len(texts))]]

    return annotate(
        docs, text_or_empty("text"), _FINDINGS_SCHEMA, lambda: scan_batch, keep
    )


def redact_secrets(
    docs: DataFrame, max_gap: int = MAX_GAP_CHARS, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Redact reported secrets and identifiers in ``text``, preserving all rows and columns.

    Overlapping findings share one placeholder. Endpoints and null texts are left unchanged.
    """

    def redact_batch(texts: pa.Array) -> list:
        redacted_by_row = {
            row: _redact(text, findings, placeholder)
            for row, text, findings in _scan(texts, max_gap)
        }
        return [[redacted_by_row.get(row) for row in range(len(texts))]]

    scanned = annotate(
        docs, text_or_empty("text"), "_redacted_text string", lambda: redact_batch
    )
    return scanned.withColumn("text", F.coalesce("_redacted_text", "text")).drop(
        "_redacted_text"
    )


def _scan(texts: pa.Array, max_gap: int) -> Iterator[tuple[int, str, list[Finding]]]:
    """Prefilter (text, rule) pairs quickly with Arrow, then extract spans only for the matches."""
    rules_by_row = defaultdict(list)
    for rule in RULES:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            rules_by_row[row].append(rule)
    for row, rules in rules_by_row.items():
        text = texts[row].as_py()
        findings = [
            finding
            for parts in _find_parts_by_scope(text, rules)
            for finding in _link(parts, max_gap)
        ]
        if findings:
            yield row, text, findings


def _find_parts_by_scope(text: str, rules: Sequence[Rule]) -> list[list[Part]]:
    """Return the matched parts grouped by scope and sorted by start offset."""
    parts = [
        Part(*match.span(1), rule, match.start())
        for rule in rules
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if rule.accepts(match[1])
    ]
    boundaries = [match.start() for match in _SCOPE_BREAK.finditer(text)]
    scopes = defaultdict(list)
    for part in sorted(parts, key=attrgetter("start")):
        scopes[bisect_left(boundaries, part.start)].append(part)
    return list(scopes.values())


class _Intervals:
    """Build side of an interval join: sorted starts and the part with the running maximum end."""

    def __init__(self, parts: Sequence[Part]):
        self._starts = [part.start for part in parts]
        self._furthest = list(
            accumulate(parts, lambda a, b: a if a.end >= b.end else b)
        )

    def touching(self, start: int, end: int) -> Part | None:
        """Return one part overlapping or adjacent to the range, without enumerating all matches."""
        n_candidates = bisect_right(self._starts, end)
        if n_candidates and self._furthest[n_candidates - 1].end >= start:
            return self._furthest[n_candidates - 1]
        return None


def _link(parts: Sequence[Part], max_gap: int) -> Iterator[Finding]:
    """Yield a scope's strong parts, plus its weak parts semi-joined to nearby complements."""
    complements = {
        rule: _Intervals([part for part in parts if part.rule.vouches_for(rule)])
        for rule in {part.rule for part in parts}
    }
    reported = set()
    for start, end, rule, match_start in parts:
        partner = complements[rule].touching(start - max_gap, end + max_gap)
        if not rule.needs or partner and (start, end) not in reported:
            reported.add((start, end))
            yield Finding(
                rule.kind, rule.role, start, end, partner and partner.start, match_start
            )


def _redact(text: str, findings: Sequence[Finding], placeholder: str) -> str:
    pieces, cursor = [], 0
    for finding in findings:
        if finding.role != ENDPOINT:
            if finding.start >= cursor:
                pieces += [text[cursor : finding.start], placeholder]
            cursor = max(cursor, finding.end)
    return "".join([*pieces, text[cursor:]])
