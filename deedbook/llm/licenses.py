"""Detect license notices in documents using the Dice coefficient over word bigrams.

A notice is usually a small part of its document, so every window of consecutive words is a candidate. Two sets can
reach a Dice coefficient of ``t`` only if the smaller is at least ``t / (2 - t)`` times the size of the larger. This
bound prunes the search in two ways. A template is skipped if the document contains too few of its bigrams, which
filters out most documents in a few array operations. A window is extended only while its distinct bigram count stays
within the bound. Repeated text adds no distinct bigrams and is skipped at no cost, so window length is unbounded.

SPDX tags are exact by design, so they are parsed rather than fuzzy-matched.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deedbook.llm.words import (
    WORD_PATTERN,
    Words,
    offsets,
    map_text_batches,
    concat_ranges,
    find_runs,
    split_terms,
)

TEMPLATE_FOLDER = Path(__file__).with_name("license_templates")
UNKNOWN_LICENSE = "LicenseRef-Unknown"

# Maps spelling variants in license text to their canonical form.
SPELLING_VARIANTS = {
    "licenc": "licens",
    "neighbour": "neighbor",
    "organis": "organiz",
    "authoris": "authoriz",
    "https": "http",
}
# Keywords that distinguish licenses with nearly identical text.
LICENSE_NAME_KEYWORDS = set(
    """affero apache artistic attribution boost bsd cc cc0 eclipse font gnu isc lesser library mit mozilla nc nd
    noderivatives noncommercial perl sa sharealike""".split()
)

_SPDX_NAME = r"[a-z0-9][a-z0-9.+:-]*(?<![.:-])"
_SPDX_OPERATOR = r"[ \t)]+(and|or|with)[ \t(]+"
_SPDX_TAG = re.compile(
    rf"SPDX-License-Identifier:[ \t(]*({_SPDX_NAME}(?:{_SPDX_OPERATOR}{_SPDX_NAME})*)\)*",
    re.I,
)
_EPSILON = 1e-9
_NOTICES_SCHEMA = "array<struct<license: string, dice: double, start: long, end: long>>"


class LicenseTemplate(NamedTuple):
    """One reference text for a license."""

    license: str
    text: str


class _EncodedTemplate(NamedTuple):
    """An integer-encoded template. A notice must contain all ``key_terms`` to be assigned this license."""

    license: str
    bigrams: np.ndarray
    length: int
    key_terms: list[int]


class _Catalog(NamedTuple):
    """The encoded templates and an inverted index from each bigram to the templates that contain it."""

    wordings: list[_EncodedTemplate]
    vocabulary: pa.Array
    bigrams: np.ndarray
    holder_bounds: np.ndarray
    holders: np.ndarray


class _Match(NamedTuple):
    """A matched window from term ``first`` to term ``last``, inclusive. Field order makes the best match sort first."""

    is_unknown: bool
    disagreement: int
    length_gap: int
    first: int
    license: str
    last: int
    dice: float


def load_templates(folder: str | Path = TEMPLATE_FOLDER) -> list[LicenseTemplate]:
    """Load templates from one ``<SPDX identifier>.txt`` file per license, split on ``---`` lines.

    A template is a notice, the full text of a short license, or a passage unique to one long license.
    """
    files = sorted(Path(folder).glob("*.txt"))
    return [
        LicenseTemplate(file.stem, text)
        for file in files
        for text in file.read_text(encoding="utf-8").split("\n---\n")
    ]


def with_license_notices(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
    name: str = "notices",
) -> DataFrame:
    """Add or replace the column ``name`` with the license notices found in each document's full text, best first.

    A notice is a struct of ``license``, ``dice`` and the character offsets ``start`` and ``end``. Matching ignores
    case, punctuation, line breaks and British spellings. A notice missing its template's version or any of its
    ``LICENSE_NAME_KEYWORDS`` is reported as ``UNKNOWN_LICENSE``. An SPDX tag yields one notice per license it lists.

    SPDX tags rank first, then known licenses. Matches are further ranked by the number of bigrams shared with the
    template minus the number that differ. Ties are broken by closeness to the template's length, then position, then
    license identifier. A notice that overlaps a higher-ranked one is dropped. Null and empty texts have no notices.
    Rows are processed independently, other columns are preserved, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")
    scan_batch = partial(
        _scan,
        _build_catalog(load_templates() if templates is None else templates),
        threshold,
    )
    return docs_df.withColumn(
        name, map_text_batches("text", _NOTICES_SCHEMA, lambda: scan_batch)
    )


def _normalize_terms(texts: pa.Array) -> Words:
    """Split texts into normalized terms. A version is a single term, so "2", "2.0" and "v2" are equivalent."""
    version_replacements = {
        r"\bv(\d)\b": r"\1",
        r"\b(\d)\.0\b": r"\1",
        r"\b(\d)\.(\d)\b": r"\1point\2",
    }
    ids, bounds, terms = split_terms(texts, version_replacements)
    for variant, canonical in SPELLING_VARIANTS.items():
        terms = pc.replace_substring(terms, variant, canonical)
    return Words(ids, bounds, terms)


def _encode_bigrams(ids: np.ndarray) -> np.ndarray:
    return ids[:-1].astype(np.int64) << 32 | ids[1:]


def _build_catalog(templates: Sequence[LicenseTemplate]) -> _Catalog:
    versions = [
        " ".join(re.findall(r"\b\d\.\d\b", template.license)) for template in templates
    ]
    words = _normalize_terms(
        pa.array([template.text for template in templates] + versions, pa.string())
    )
    words = words.numbered_as(words.vocabulary.unique())
    keyword_ids = [
        idx
        for idx, term in enumerate(words.vocabulary.to_pylist())
        if term in LICENSE_NAME_KEYWORDS
    ]
    term_ids = [words.ids[start:end] for start, end in pairwise(words.bounds)]
    encoded_templates = [
        _EncodedTemplate(
            template.license,
            np.unique(_encode_bigrams(ids)),
            len(ids),
            sorted({*keyword_ids, *version} & {*ids}),
        )
        for template, ids, version in zip(
            templates, term_ids, term_ids[len(templates) :]
        )
    ]
    postings = sorted(
        (bigram, idx)
        for idx, encoded in enumerate(encoded_templates)
        for bigram in encoded.bigrams.tolist()
    )
    bigrams, template_ids = np.array(postings, np.int64).reshape(-1, 2).T
    run_starts, run_lengths = find_runs(bigrams)
    return _Catalog(
        encoded_templates,
        words.vocabulary,
        bigrams[run_starts],
        offsets(run_lengths),
        template_ids,
    )


def _scan(catalog: _Catalog, threshold: float, texts: pa.Array) -> list[list[tuple]]:
    notices = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(
        pc.match_substring(texts, "SPDX-License-Identifier:", ignore_case=True)
    ):
        notices[row] += _find_spdx_tags(catalog, texts[row].as_py())
    words = _normalize_terms(texts)
    words = words.numbered_as(
        pa.concat_arrays(
            [catalog.vocabulary, words.vocabulary.cast(pa.string())]
        ).unique()
    )
    for row, candidates in _find_candidate_templates(
        catalog, _size_ratio(threshold), words
    ):
        terms = words.ids[words.bounds[row] : words.bounds[row + 1]]
        prev_indices = _find_previous_occurrences(_encode_bigrams(terms))
        if matches := sorted(
            match
            for template in candidates
            for match in _find_matches(template, threshold, terms, prev_indices)
        ):
            notices[row] += _resolve_overlaps(matches, notices[row], texts[row].as_py())
    return notices


def _find_spdx_tags(catalog: _Catalog, text: str) -> Iterator[tuple]:
    """Yield a notice for each license in the text's SPDX expressions, skipping exceptions that follow WITH."""
    canonical_names = {
        template.license.lower(): template.license for template in catalog.wordings
    }
    for tag in _SPDX_TAG.finditer(text):
        parts = ["or", *re.split(_SPDX_OPERATOR, tag[1], flags=re.I)]
        names = (
            name
            for operator, name in zip(parts[0::2], parts[1::2])
            if operator.lower() != "with"
        )
        yield from (
            (canonical_names.get(name.lower(), name), 1.0, *tag.span())
            for name in dict.fromkeys(names)
        )


def _find_candidate_templates(
    catalog: _Catalog, size_ratio: float, words: Words
) -> Iterator[tuple[int, list[_EncodedTemplate]]]:
    """Yield ``(row, templates)`` for each text that shares enough distinct bigrams with at least one template."""
    starts = words.ngram_starts(2)
    in_vocabulary = words.ids < len(catalog.vocabulary)
    starts = starts[in_vocabulary[starts] & in_vocabulary[starts + 1]]
    bigram_ids = (
        pc.index_in(_encode_bigrams(words.ids)[starts], pa.array(catalog.bigrams))
        .fill_null(-1)
        .to_numpy()
    )
    row_bigram_keys = np.unique(
        words.text_at(starts[bigram_ids >= 0]) << 32 | bigram_ids[bigram_ids >= 0]
    )
    rows, bigrams = np.divmod(row_bigram_keys, 1 << 32)
    fanout = np.diff(catalog.holder_bounds)[bigrams]
    pairs = (
        np.repeat(rows, fanout) << 32
        | catalog.holders[concat_ranges(catalog.holder_bounds[bigrams], fanout)]
    )
    pairs, shared_counts = np.unique(pairs, return_counts=True)
    rows, template_ids = np.divmod(pairs, 1 << 32)
    is_candidate = (
        shared_counts
        >= size_ratio
        * np.array([len(template.bigrams) for template in catalog.wordings])[
            template_ids
        ]
    )
    rows, template_ids = rows[is_candidate], template_ids[is_candidate]
    for start, count in zip(*find_runs(rows)):
        yield int(rows[start]), [
            catalog.wordings[template_id]
            for template_id in template_ids[start : start + count]
        ]


def _find_previous_occurrences(codes: np.ndarray) -> np.ndarray:
    """Return the index of each code's previous occurrence, or -1 if there is none."""
    order = np.argsort(codes, kind="stable")
    prev_indices = np.full(len(codes), -1)
    prev_indices[order[1:]] = np.where(np.diff(codes[order]) == 0, order[:-1], -1)
    return prev_indices


def _find_matches(
    template: _EncodedTemplate,
    threshold: float,
    terms: np.ndarray,
    prev_indices: np.ndarray,
) -> Iterator[_Match]:
    """Yield the highest-Dice window starting at each occurrence of a template bigram, if it meets the threshold."""
    size = len(template.bigrams)
    is_shared = np.isin(_encode_bigrams(terms), template.bigrams)
    key_positions = [
        np.append(np.flatnonzero(terms == term), len(terms))
        for term in template.key_terms
    ]
    # Iterate in reverse so the positions of a window's distinct bigrams can be derived from the previous window's.
    distinct_positions = np.zeros(0, int)
    end = len(prev_indices)
    for first in np.flatnonzero(is_shared)[::-1].tolist():
        distinct_positions = np.append(np.arange(first, end), distinct_positions)
        end = first
        distinct_positions = distinct_positions[
            prev_indices[distinct_positions] < first
        ][: int(size / _size_ratio(threshold))]
        shared_counts = is_shared[distinct_positions].cumsum()
        dice_scores = (
            2 * shared_counts / (size + np.arange(1, len(distinct_positions) + 1))
        )
        best = dice_scores.argmax()
        if dice_scores[best] < threshold:
            continue
        # Trailing words that only repeat earlier bigrams leave the set unchanged but are still part of the notice.
        last = (
            distinct_positions[best]
            + 1
            + is_shared[distinct_positions[best] + 1 : first + template.length - 1]
            .cumprod()
            .sum()
        )
        is_unknown = any(
            positions[positions.searchsorted(first)] > last
            for positions in key_positions
        )
        sort_key = (
            is_unknown,
            best + 1 + size - 3 * shared_counts[best],
            abs(last + 1 - first - template.length),
        )
        yield _Match(
            *sort_key,
            first,
            UNKNOWN_LICENSE if is_unknown else template.license,
            last,
            dice_scores[best],
        )


def _resolve_overlaps(
    matches: list[_Match], tags: list[tuple], text: str
) -> list[tuple]:
    """Convert sorted matches to word-aligned notices, dropping any that overlap an SPDX tag or a better match."""
    words = list(re.finditer(WORD_PATTERN, text))
    term_counts = _normalize_terms(
        pa.array([word[0] for word in words], pa.string())
    ).counts
    starts, ends = np.repeat([word.span() for word in words], term_counts, axis=0).T
    is_covered = np.zeros(len(starts), bool)
    notices = []
    for *_, start, end in tags:
        is_covered[ends.searchsorted(start, "right") : starts.searchsorted(end)] = True
    for match in matches:
        if not (window := is_covered[match.first : match.last + 1]).any():
            window[:] = True
            notices.append(
                (match.license, match.dice, starts[match.first], ends[match.last])
            )
    return notices


def _size_ratio(threshold: float) -> float:
    return threshold / (2 - threshold) - _EPSILON
