"""Detect license names and notices in a single pass using a word-level suffix automaton.

For each word in a text, the automaton finds the longest template substring ending at that word.
Names must match in full. Notices are usually reflowed, filled in or abridged, so their long matches
are chained in template order, and a notice is reported if a chain meets the coverage threshold.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from importlib import resources
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlens.llm.arrays import find_true_runs
from marketlens.llm.batches import annotate, text_or_empty
from marketlens.llm.suffix_automaton import SuffixAutomaton
from marketlens.llm.words import ALPHANUMERIC, Words

# License names mapped to their labels.
COMMON_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
OTHER_NAMES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "all rights reserved": "rights-reserved",
}
# A name alone may only be a mention of the license, so it scores lower than a notice.
NAME_SCORE = 0.5

_FIELDS = (
    "n_words long, score double, licenses"
    " array<struct<start long, end long, label string, template string, coverage double>>"
)


class Template(NamedTuple):
    """A search template: either a license name, which must match in full, or a notice."""

    title: str
    label: str
    text: str
    is_notice: bool


class Finding(NamedTuple):
    """A matched ``[start, end)`` word span and the fraction of the template it covers."""

    start: int
    end: int
    label: str
    template: str
    coverage: float


@dataclass(frozen=True)
class ChainingConfig:
    """Minimum match length, maximum gap in text and template, and minimum coverage for chains."""

    min_match_words: int = 4
    max_gap_words: int = 40
    min_coverage: float = 0.5


def read_templates(notices_dir: str | None = None) -> list[Template]:
    """Load known names and one notice per ``<label>.txt`` in ``notices_dir`` (default: bundled)."""
    names = COMMON_NAMES | OTHER_NAMES
    directory = (
        Path(notices_dir) if notices_dir else resources.files(__package__) / "licenses"
    )
    files = {
        file.name: file for file in directory.iterdir() if file.name.endswith(".txt")
    }
    return [Template(name, label, name, False) for name, label in names.items()] + [
        Template(name, name.removesuffix(".txt"), files[name].read_text("utf-8"), True)
        for name in sorted(files)
    ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    chaining: ChainingConfig = ChainingConfig(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_words``, ``score`` and ``licenses``, a sorted array of :class:`Finding` values.

    The score is the highest notice coverage, with a minimum of 0.5 if there is any finding, and 0
    otherwise. Overlapping notices are resolved by highest coverage, then longest span, then
    earliest position. Null or empty text has no words. Rows are scanned independently, without
    truncation or deduplication. Existing columns with the output names are replaced. Each task
    holds all templates in memory.
    """
    templates = read_templates() if templates is None else list(templates)
    return annotate(
        docs,
        text_or_empty("text"),
        _FIELDS,
        lambda: _Scanner(templates, chaining).scan,
        keep,
    )


class _Chain(NamedTuple):
    """A chain of matches ordered in both text and template, with its covered word count."""

    start: int
    end: int
    template_end: int
    covered: int


class _Scanner:
    def __init__(self, templates: Sequence[Template], chaining: ChainingConfig):
        texts = pa.array([template.text for template in templates], pa.string())
        words = Words.of(texts, ALPHANUMERIC, lower=True)
        encoded = words.values.dictionary_encode()
        tokens = encoded.indices.to_pylist()
        sequences = [
            tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
        ]
        self._templates = templates
        self._chaining = chaining
        self._vocabulary = encoded.dictionary
        self._sizes = words.counts.tolist()
        self._shortest = min([chaining.min_match_words, *filter(None, self._sizes)])
        self._automaton = SuffixAutomaton(sequences)
        self._occurrences = cache(self._automaton.occurrences)
        self._names_at: dict[int, list[int]] = {}
        for template_id, sequence in enumerate(sequences):
            if sequence and not templates[template_id].is_notice:
                *_, (final_state, _) = self._automaton.matching_statistics(sequence)
                for state in self._automaton.ending_with(final_state):
                    self._names_at.setdefault(state, []).append(template_id)

    def scan(self, texts: pa.Array) -> list:
        """Return the word count, score and findings for each text.

        Out-of-vocabulary words reset the automaton, so only runs of known words are scanned.
        """
        words = Words.of(texts, ALPHANUMERIC, lower=True)
        tokens = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        starts, ends = find_true_runs(tokens >= 0, words.offsets)
        starts, ends = (arr[ends - starts >= self._shortest] for arr in (starts, ends))
        names = defaultdict(list)
        matches = defaultdict(list)
        row_offsets = words.offsets.tolist()
        for row, start, end in zip(
            words.owners[starts].tolist(), starts.tolist(), ends.tolist()
        ):
            run = tokens[start:end].tolist()
            self._read_run(run, start - row_offsets[row], names[row], matches[row])

        scores, findings = [], []
        for row, n_words in enumerate(words.counts.tolist()):
            notices = self._notices(matches[row], n_words) if matches[row] else []
            findings.append(sorted(names[row] + notices))
            min_score = NAME_SCORE if findings[-1] else 0.0
            scores.append(max([min_score, *(notice.coverage for notice in notices)]))
        return [words.counts, scores, findings]

    def _read_run(
        self, tokens: list[int], start: int, names: list, matches: list
    ) -> None:
        """Append a run's name findings to ``names`` and its maximal matches to ``matches``.

        Matches are ``(end, length, state)`` tuples spanning at least ``min_match_words`` words.
        """
        statistics = self._automaton.matching_statistics(tokens)
        for end, (state, length) in enumerate(statistics, start + 1):
            for template_id in self._names_at.get(state, ()):
                if self._sizes[template_id] <= length:
                    names.append(
                        self._finding(
                            template_id, end - self._sizes[template_id], end, 1.0
                        )
                    )
            if length >= self._chaining.min_match_words:
                if matches and matches[-1][:2] == (end - 1, length - 1):
                    matches.pop()
                matches.append((end, length, state))

    def _notices(
        self, matches: Sequence[tuple[int, int, int]], n_words: int
    ) -> list[Finding]:
        by_template = defaultdict(list)
        for end, length, state in matches:
            for template_id, template_end in self._occurrences(state):
                if self._templates[template_id].is_notice:
                    by_template[template_id].append(
                        _Chain(end - length, end, template_end, length)
                    )
        candidates = [
            self._finding(
                template_id,
                chain.start,
                chain.end,
                chain.covered / self._sizes[template_id],
            )
            for template_id, template_matches in by_template.items()
            for chain in _best_chains(template_matches, self._chaining.max_gap_words)
            if chain.covered >= self._chaining.min_coverage * self._sizes[template_id]
        ]
        selected, is_covered = [], np.zeros(n_words, bool)
        for finding in sorted(
            candidates, key=lambda f: (-f.coverage, f.start - f.end, f)
        ):
            if not is_covered[finding.start : finding.end].any():
                is_covered[finding.start : finding.end] = True
                selected.append(finding)
        return selected

    def _finding(
        self, template_id: int, start: int, end: int, coverage: float
    ) -> Finding:
        template = self._templates[template_id]
        return Finding(start, end, template.label, template.title, coverage)


def _best_chains(matches: Sequence[_Chain], max_gap: int) -> Iterator[_Chain]:
    """Yield the highest-coverage chain ending at each match of one template, in text order."""
    recent_chains: deque[_Chain] = deque()
    for match in matches:
        while recent_chains and recent_chains[0].end + max_gap < match.start:
            recent_chains.popleft()
        best = match
        for chain in recent_chains:
            template_advance = match.template_end - chain.template_end
            gain = min(match.covered, match.end - chain.end, template_advance)
            can_extend = gain > 0 and template_advance - match.covered <= max_gap
            if can_extend and chain.covered + gain > best.covered:
                best = match._replace(start=chain.start, covered=chain.covered + gain)
        recent_chains.append(best)
        yield best
