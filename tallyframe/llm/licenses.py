"""License scanning that finds short notices despite typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds. By the pigeonhole principle, any match
contains at least one seed unchanged. One Aho-Corasick pass finds the seeds of all notices, and
only a small window around each seed is verified with the ``regex`` library's fuzzy matching.

Texts and notices are normalized to lowercase words separated by single spaces, so differences in
case, punctuation and line breaks do not count as edits.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping
from functools import cached_property, lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tallyframe.llm.batches import map_each_text
from tallyframe.llm.columns import text_of, with_fields
from tallyframe.llm.words import NORMALIZATION_TABLE, PLAIN_WORD

# License names mapped to their labels. Names must match exactly after normalization.
NAMES = {
    "MIT License": "mit",
    "Apache License": "apache",
    "General Public License": "gpl",
}

# Common short notices mapped to their labels.
NOTICES = {
    "Released under the MIT License": "mit-notice",
    "Licensed under the MIT License": "mit-notice",
    "Permission is hereby granted, free of charge, to any person": "mit-notice",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "GNU General Public License, version 2": "gpl-2.0",
    "GNU General Public License, version 3": "gpl-3.0",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "Redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the Mozilla Public License": "mpl",
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-ND 4.0": "cc-by-nd",
    "Creative Commons Attribution 4.0": "cc-by",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "released into the public domain": "public-domain",
    "All rights reserved": "all-rights-reserved",
}

# Score for a text that contains a license name but no notice.
_NAME_SCORE = 0.5
_CHARACTERS_PER_EDIT = 10
_WINDOW_CACHE_SIZE = 2**15

_SPAN = {
    "label": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "edits": pa.int32(),
}
_RESULT = pa.struct(
    {
        "n_words": pa.int64(),
        "license_names": pa.list_(
            pa.struct({"word": pa.int64(), "label": pa.string()})
        ),
        "license_notices": pa.list_(pa.struct(_SPAN)),
        "license_score": pa.float64(),
    }
)


def _normalize_text(text: str) -> str:
    return b" ".join(text.encode().translate(NORMALIZATION_TABLE).split()).decode()


class _Match(NamedTuple):
    """A match in normalized text. Matches sort best first: fewest edits, then longest notice."""

    edits: int
    minus_length: int
    start: int
    end: int
    label: str


class _NoticeMatcher:
    def __init__(self, notice_text: str, label: str, max_edits: int):
        self.plain = _normalize_text(notice_text)
        self.label = label
        self.edits = min(len(self.plain) // _CHARACTERS_PER_EDIT, max_edits)

    def seeds(self) -> list[tuple[str, int]]:
        """Return each seed with its end offset in the notice."""
        bounds = [
            i * len(self.plain) // (self.edits + 1) for i in range(self.edits + 2)
        ]
        return [(self.plain[start:end], end) for start, end in pairwise(bounds)]

    @cached_property
    def patterns(self) -> list[regex.Pattern]:
        """Fuzzy patterns for the notice, indexed by the maximum number of edits allowed."""
        literal = regex.escape(self.plain)
        return [
            regex.compile(f"(?:{literal}){{e<={edits}}}")
            for edits in range(self.edits + 1)
        ]

    def verify(self, normalized: str, start: int) -> _Match | None:
        """Return the match with the fewest edits that begins near ``start``, if any."""
        low = max(start - self.edits, 0)
        high = start + len(self.plain) + self.edits
        if not (best_match := _find_best_fuzzy_match(self, normalized[low:high])):
            return None
        edits, match_start, match_end = best_match
        return _Match(
            edits, -len(self.plain), low + match_start, low + match_end, self.label
        )


@lru_cache(_WINDOW_CACHE_SIZE)
def _find_best_fuzzy_match(
    matcher: _NoticeMatcher, window: str
) -> tuple[int, int, int] | None:
    """Return ``(edits, start, end)`` for the match in ``window`` with the fewest edits, if any.

    Fuzzy matching is slowest when there is no match. An edit changes at most two of the notice's
    character bigrams, so the bigrams missing from the window give a lower bound that prunes most
    attempts. Results are cached because boilerplate repeats.
    """
    n_missing = sum(
        first + second not in window for first, second in pairwise(matcher.plain)
    )
    for edits in range((n_missing + 1) // 2, matcher.edits + 1):
        if match := matcher.patterns[edits].search(window):
            return edits, *match.span()
    return None


class _LicenseScanner:
    def __init__(
        self, names: Mapping[str, str], notices: Mapping[str, str], max_edits: int
    ):
        if not all(map(_normalize_text, [*names, *notices])) or not (names or notices):
            raise ValueError("give at least one name or notice, and words in each")
        self._names = {
            f" {_normalize_text(name)} ": label for name, label in names.items()
        }
        self._seeds = defaultdict(list)
        for notice_text, label in notices.items():
            matcher = _NoticeMatcher(notice_text, label, max_edits)
            for seed, end in matcher.seeds():
                self._seeds[seed].append((matcher, end))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for key in [*self._names, *self._seeds]:
            automaton.add_word(key, key)
        automaton.make_automaton()
        return automaton

    def __call__(self, text: str) -> tuple:
        normalized = _normalize_text(text)
        padded = f" {normalized} "
        names = []
        candidates = set()
        for last, key in self._automaton.iter(padded):
            if key in self._names:
                names.append((last + 2 - len(key), self._names[key]))
            candidates.update(
                (matcher, last + 1 - end) for matcher, end in self._seeds.get(key, ())
            )
        verified = {matcher.verify(padded, start) for matcher, start in candidates}
        matches = _resolve_overlaps(verified - {None})
        n_words = normalized.count(" ") + bool(normalized)
        return (
            (n_words, *_build_scan_result(text, names, matches))
            if names or matches
            else (n_words, [], [], 0.0)
        )


def _resolve_overlaps(matches: set[_Match]) -> list[_Match]:
    """Greedily select the best non-overlapping matches and return them in text order."""
    covered, selected = set(), []
    for match in sorted(matches):
        if covered.isdisjoint(range(match.start, match.end)):
            covered.update(range(match.start, match.end))
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)


def _build_scan_result(
    text: str, names: list[tuple[int, str]], matches: list[_Match]
) -> tuple:
    """Return the names, notices and score, mapping normalized offsets to positions in ``text``."""
    spans = [word.span() for word in re.finditer(PLAIN_WORD, text)]
    normalized_starts = list(
        accumulate((end - start + 1 for start, end in spans[:-1]), initial=1)
    )

    def word_index(offset: int) -> int:
        return bisect_right(normalized_starts, offset) - 1

    notices = [
        (
            m.label,
            spans[word_index(m.start + 1)][0],
            spans[word_index(m.end - 1)][1],
            m.edits,
        )
        for m in matches
    ]
    score = max((1 + m.edits / m.minus_length for m in matches), default=_NAME_SCORE)
    return (
        sorted((word_index(offset), label) for offset, label in names),
        notices,
        score,
    )


def scan_licenses(
    docs: DataFrame,
    text_column: str = "text",
    *,
    names: Mapping[str, str] = NAMES,
    notices: Mapping[str, str] = NOTICES,
    max_edits: int = 3,
) -> DataFrame:
    """Add ``n_words``, ``license_names``, ``license_notices`` and ``license_score``.

    ``license_names`` lists every match of ``names`` by the zero-based index of its first word.
    ``license_notices`` lists the matches of ``notices`` with their edit counts and half-open,
    word-aligned spans in code points. A notice allows one edit per ten characters, up to
    ``max_edits``. Overlaps are resolved by fewest edits, then longest notice, earliest span and
    label sort order. The score is the best notice's fraction of unedited characters, 0.5 if only
    names match, and 0 otherwise.

    Null and empty texts have no words and no findings. Texts are never truncated and rows are
    scanned independently, so duplicate rows get identical results. No shuffle is required.
    """
    scanner = _LicenseScanner(names, notices, max_edits)
    return with_fields(docs, map_each_text(scanner, _RESULT, text_of(text_column)))
