"""Detect the licenses declared in a batch of files by cosine similarity between passages and templates.

High similarity only shows that two texts have similar wording, as versions and variants of a license do. A match
therefore also requires identical *markers*: license names, qualifiers, version numbers and negations.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.arrays import mix64
from factorloom.llm.license_templates import (
    EXTENDED,
    FAMILY_WORDS,
    QUALIFIERS,
    PROPRIETARY,
    UNRECOGNIZED,
)
from factorloom.llm.template_index import TemplateIndex, term_hashes
from factorloom.llm.texts import Texts, Words, alphanumeric_mask, between

DECLARED_LICENSES_TYPE = "struct<names: array<string>, cosine: double>"

_NEGATIONS = frozenset({"not", "no", "never", "isn", "aren", "formerly", "previously"})
_LICENSING_WORDS = frozenset({"license", "licensed", "licenses", "under"})
_VERSION_PREFIX_WORDS = (
    FAMILY_WORDS | QUALIFIERS | {"license", "version", "v", "by", "attribution"}
)
# The first phrase always introduces license terms. The others only do if "license" or a license name follows closely.
_GRANT_PHRASES = (
    *(
        f"{verb} under"
        for verb in "licensed released distributed redistributed available provided published".split()
    ),
    *("governed by", "covered by", "subject to"),
)
_CLAIM_WORDS = 12
# A negation applies to a notice if it is in the same sentence and at most this many words before it.
_NEGATION_WINDOW = 3
# Similarity at which a passage matches a template even without a licensing keyword.
_VERBATIM_THRESHOLD = 0.9
# Minimum word count for a sentence in a license file to be a possible condition. Copyright lines are excluded.
_CONDITION_WORDS = 5
# Types of boundary that can precede a word, from weakest to strongest.
_LINE_BREAK = 1
_FULL_STOP = 2
_BLANK_LINE = 3
_TEXT_START = 4

Markers = frozenset[str]


class _Notice(NamedTuple):
    file: int
    start: int
    end: int
    name: str
    cosine: float
    marks: Markers


def tokenize_license_text(column: pa.Array) -> Words:
    """Split into lowercase tokens. ``2.1`` stays one token, ``2.0`` becomes ``2``, and ``GPLv2`` becomes ``gpl 2``."""
    texts = Texts.of(pc.replace_substring(pc.ascii_lower(column), "licenc", "licens"))
    data = texts.padded
    token_mask = alphanumeric_mask(texts)
    is_digit = between(texts.padded, "0", "9")
    digit_idx = np.flatnonzero(is_digit)
    dot_idx = digit_idx[(data[digit_idx + 1] == ord(".")) & is_digit[digit_idx + 2]] + 1
    dot_zero_idx = dot_idx[(data[dot_idx + 1] == ord("0")) & ~is_digit[dot_idx + 2]]
    token_mask[dot_idx] = True
    token_mask[
        np.concatenate(
            (
                dot_zero_idx,
                dot_zero_idx + 1,
                digit_idx[data[digit_idx - 1] == ord("v")] - 1,
            )
        )
    ] = False
    return texts.split(token_mask)


def _marks(words: Sequence[str]) -> Iterator[str]:
    """The marks among the words, in order. The Library General Public License is the Lesser one's old name."""
    for prev_word, word, next_word in zip(
        ["", *words], words, [*words[1:], ""], strict=False
    ):
        if word in _NEGATIONS:
            yield "not"
        elif (word, next_word) == ("library", "general"):
            yield "lesser"
        elif word in FAMILY_WORDS or word in QUALIFIERS:
            yield word
        elif (
            word[0].isdigit()
            and len(word) <= 3
            and (prev_word in _VERSION_PREFIX_WORDS or next_word == "clause")
        ):
            yield word


def _title_markers(words: Sequence[str]) -> Markers:
    """Return the markers through the first version number, or an empty set if it is not among the first four."""
    markers = list(islice(_marks(words), 4))
    return frozenset(
        markers[
            : next((i for i, marker in enumerate(markers, 1) if marker[0].isdigit()), 0)
        ]
    )


class _TokenizedFiles:
    """A tokenized batch of texts. ``gaps`` holds the type of boundary before each word."""

    def __init__(self, texts: pa.Array):
        self.words = words = tokenize_license_text(texts)
        self.terms = term_hashes(words)
        self.bounds = words.bounds
        data = words.texts.padded
        size = len(words.starts) + 1
        periods = np.flatnonzero(data == ord("."))
        periods = periods[
            (data[periods + 1] <= ord(" ")) & (data[periods - 1] != ord("v"))
        ]
        newline_counts = np.bincount(
            np.searchsorted(words.starts, np.flatnonzero(data == ord("\n"))),
            minlength=size,
        )
        self.gaps = (newline_counts > 0).astype(np.int8) * _LINE_BREAK
        self.gaps[np.searchsorted(words.starts, periods)] = _FULL_STOP
        self.gaps[newline_counts > 1], self.gaps[words.bounds] = (
            _BLANK_LINE,
            _TEXT_START,
        )

    def passages(self, boundary_levels: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
        """Split at boundaries of at least each given level and return the starts and ends of the distinct spans."""
        boundaries = (np.flatnonzero(self.gaps >= level) for level in boundary_levels)
        spans = pd.unique(
            np.concatenate([offsets[:-1] << 32 | offsets[1:] for offsets in boundaries])
        )
        return spans >> 32, spans & 0xFFFFFFFF

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def spelled(self, start: int, end: int) -> list[str]:
        return self.words.spelled(np.arange(start, end)).to_pylist()

    def uses(
        self, words: Iterable[str], positions: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return a mask of the positions whose token is in ``words``."""
        return np.isin(
            self.words.hashes[positions],
            tokenize_license_text(pa.array(list(words))).hashes,
        )


class LicenseDetector:
    """Detects the licenses that files declare directly. See ``scan_licenses`` for the rules."""

    def __init__(
        self,
        notices: Mapping[str, Sequence[str]],
        texts: Mapping[str, str],
        min_cosine: float,
        min_text_cosine: float,
    ):
        self._min_cosine = min_cosine
        self._min_text_cosine = min_text_cosine
        self._notice_names = [name for name in sorted(notices) for _ in notices[name]]
        self._text_names = sorted(texts)
        self._wording = defaultdict(list)
        all_notices = [notice for name in sorted(notices) for notice in notices[name]]
        self._notices, template_words = self._indexed(self._notice_names, all_notices)
        self._marks = [frozenset(_marks(words)) for words in template_words]
        self._licensing = [
            not _LICENSING_WORDS.isdisjoint(words) for words in template_words
        ]
        self._texts, template_words = self._indexed(
            self._text_names, [texts[name] for name in self._text_names]
        )
        self._titles = list(map(_title_markers, template_words))

    def _indexed(
        self, names: list[str], texts: list[str]
    ) -> tuple[TemplateIndex, list[list[str]]]:
        files = _TokenizedFiles(pa.array(texts, pa.string()))
        template_words = []
        for name, start, end in zip(
            names, files.bounds, files.bounds[1:], strict=False
        ):
            self._wording[name].append(files.terms[2 * start : 2 * end])
            template_words.append(files.spelled(start, end))
        return TemplateIndex(names, files.words), template_words

    def read(self, rows: pa.StructArray) -> pa.Array:
        """Map each ``(text, license_file)`` row to its sorted license ``names`` and their minimum ``cosine``."""
        files = _TokenizedFiles(rows.field("text"))
        is_license_file = rows.field("license_file").to_numpy(zero_copy_only=False)
        full_text_matches = self._by_full_text(files)
        declared = self._by_notices(files, is_license_file) | full_text_matches
        for file in set(np.flatnonzero(is_license_file)) - full_text_matches.keys():
            if file not in declared or self._has_other_terms(
                files, file, declared[file]
            ):
                declared[file] = {UNRECOGNIZED: None}
        results = [declared.get(file, {}) for file in range(len(rows))]
        names = pa.array(map(sorted, results), pa.list_(pa.string()))
        cosines = pa.array(
            (min(filter(None, scores.values()), default=None) for scores in results),
            pa.float64(),
        )
        return pa.StructArray.from_arrays([names, cosines], ["names", "cosine"])

    def _by_full_text(
        self, files: _TokenizedFiles
    ) -> dict[int, dict[str, float | None]]:
        """Match files that contain only one full license text. A title naming another version is unrecognized."""
        starts, ends = files.passages([_TEXT_START])
        matches = self._texts.matches(files.terms, starts, ends, self._min_text_cosine)
        best_matches = matches.sort_values(["cosine", "template"]).drop_duplicates(
            "passage", keep="last"
        )
        declared = {}
        for passage, template, cosine in best_matches.itertuples(index=False):
            file = files.text_at(starts[passage])
            name = self._text_names[template]
            expected = self._titles[template]
            if (
                expected
                and (
                    title := _title_markers(
                        files.spelled(starts[passage], ends[passage])
                    )
                )
                and title != expected
            ):
                declared[file] = {UNRECOGNIZED: None}
            elif not self._has_other_terms(files, file, [name]):
                declared[file] = {name: cosine}
        return declared

    def _by_notices(
        self, files: _TokenizedFiles, is_license_file: np.ndarray
    ) -> dict[int, dict[str, float | None]]:
        accepted = defaultdict(dict)
        ambiguous = defaultdict(list)
        matched_markers = defaultdict(set)
        covered = np.zeros(len(files.gaps), bool)
        for file, start, end, name, cosine, markers in self._notices_in(
            files, is_license_file
        ):
            if name == UNRECOGNIZED:
                ambiguous[file].append((start, end, markers))
            else:
                accepted[file][name] = max(cosine, accepted[file].get(name, 0))
                matched_markers[file] |= markers
                covered[start:end] |= name != PROPRIETARY
        for start, end, markers in _find_license_claims(files):
            ambiguous[files.text_at(start)].append(
                (start, end, markers or frozenset([UNRECOGNIZED]))
            )

        # Headers often mention their license again informally. Ignore such mentions unless they add a new marker.
        for file, passages in ambiguous.items():
            uncovered_markers = (
                markers
                for start, end, markers in passages
                if not covered[start:end].any()
            )
            if any(
                markers - {"not"} - matched_markers[file]
                for markers in uncovered_markers
            ):
                accepted[file][UNRECOGNIZED] = None
        for names in accepted.values():
            for implied in [name for name in EXTENDED if name in names][:-1] + [
                PROPRIETARY
            ] * (len(names) > 1):
                names.pop(implied, None)
        return dict(accepted)

    def _notices_in(
        self, files: _TokenizedFiles, is_license_file: np.ndarray
    ) -> Iterator[_Notice]:
        """Yield the passages that are similar to a template. Classifications are cached for duplicate passages."""
        starts, ends = files.passages(
            [_LINE_BREAK, _FULL_STOP, _BLANK_LINE, _TEXT_START]
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(mix64(files.terms)))
        content_ids = pd.factorize(prefix_sums[2 * ends - 1] - prefix_sums[2 * starts])[
            0
        ]
        unique_idx = np.flatnonzero(
            content_ids > np.append(-1, np.maximum.accumulate(content_ids))[:-1]
        )
        matches = self._notices.matches(
            files.terms, starts[unique_idx], ends[unique_idx], self._min_cosine
        )
        candidates, cache = defaultdict(list), {}
        for content_id, template, cosine in matches.itertuples(index=False):
            candidates[content_id].append((cosine, template))

        matched_idx = np.flatnonzero(np.isin(content_ids, list(candidates)))
        lookback = starts[matched_idx, None] - np.arange(_NEGATION_WINDOW)
        in_sentence = np.logical_and.accumulate(
            files.gaps.take(lookback, mode="clip") < _FULL_STOP, axis=1
        )
        negated = (
            files.uses(_NEGATIONS, np.maximum(lookback - 1, 0)) & in_sentence
        ).any(axis=1)
        for passage, file, is_negated in zip(
            matched_idx, files.text_at(starts[matched_idx]), negated, strict=True
        ):
            if (
                key := (content_ids[passage], is_negated, is_license_file[file])
            ) not in cache:
                words = ["not"] * int(is_negated) + files.spelled(
                    starts[passage], ends[passage]
                )
                cache[key] = self._judge(
                    words, candidates[content_ids[passage]], is_license_file[file]
                )
            if cache[key]:
                yield _Notice(file, starts[passage], ends[passage], *cache[key])

    def _judge(
        self, words: list[str], matches: list[tuple[float, int]], in_license_file: bool
    ) -> tuple[str, float, Markers] | None:
        """Return the best match with the same markers, an unrecognized result if only the family matches, or None."""
        markers = frozenset(_marks(words))
        has_context = in_license_file or not _LICENSING_WORDS.isdisjoint(words)
        matches = [
            match
            for match in matches
            if has_context
            or match[0] >= _VERBATIM_THRESHOLD
            or not self._licensing[match[1]]
        ]
        for cosine, template in sorted(matches, reverse=True):
            if self._marks[template] == markers:
                return self._notice_names[template], cosine, markers
        same_family = any(
            markers & self._marks[template] & FAMILY_WORDS for _, template in matches
        )
        return (UNRECOGNIZED, 0.0, markers) if same_family else None

    def _has_other_terms(
        self, files: _TokenizedFiles, file: int, names: Iterable[str]
    ) -> bool:
        """Check for an added condition: a sentence whose bigrams are mostly absent from these licenses' templates."""
        start, end = files.bounds[file : file + 2]
        known_terms = [
            np.zeros(0, np.uint64),
            *(terms for name in (*names, PROPRIETARY) for terms in self._wording[name]),
        ]
        known = np.isin(
            files.terms[2 * start + 1 : 2 * end : 2], np.concatenate(known_terms)
        )
        line_ids = np.cumsum(files.gaps[start:end] >= _LINE_BREAK)
        included = ~np.isin(
            line_ids, line_ids[files.uses(["copyright"], slice(start, end))]
        )
        sentence_starts = np.flatnonzero(files.gaps[start:end] >= _FULL_STOP)
        lengths, known_counts = (
            np.add.reduceat(mask.astype(int), sentence_starts)
            for mask in (included, included & known)
        )
        return bool(
            ((lengths >= _CONDITION_WORDS) & (2 * known_counts < lengths - 1)).any()
        )


def _find_license_claims(files: _TokenizedFiles) -> Iterator[tuple[int, int, Markers]]:
    """Yield the spans that declare license terms, whether or not they match a template."""
    is_grant = np.isin(
        files.terms[1::2],
        term_hashes(tokenize_license_text(pa.array(_GRANT_PHRASES)))[1::4],
    )
    for start in np.flatnonzero(is_grant & (files.gaps[1:] < _FULL_STOP)):
        is_boundary = np.append(
            files.gaps[start + 2 : start + _CLAIM_WORDS] >= _FULL_STOP, True
        )
        words = files.spelled(start, end := start + 2 + is_boundary.argmax())
        mentions_license = words[0] == "licensed" or not (
            FAMILY_WORDS | {"license"}
        ).isdisjoint(words)
        # "Under the License" refers to a license that is named elsewhere.
        if mentions_license and not (
            words[2:3] in (["the"], ["this"]) and words[3:4] == ["license"]
        ):
            yield start, end, frozenset(_marks(words)) - {"not"}
