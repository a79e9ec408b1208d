"""License detection: MinHash LSH retrieves candidate templates, shingle containment verifies them.

A notice is a small part of its document, so the two have low Jaccard similarity. Texts are
therefore scanned in sliding windows slightly longer than the templates, with one window size per
range of template lengths. A window that contains enough of a template then has a known minimum
Jaccard similarity with it, which determines the number of LSH bands needed to meet the configured
false negative rate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidecast.llm.batches import (
    add_text_columns,
    lengths_to_offsets,
    lengths_to_group_ids,
    concat_ranges,
)
from tidecast.llm.license_templates import LICENSE_TEMPLATES
from tidecast.llm.words import TokenizedTexts, letters_and_digits, mix64

_MATCHES_SCHEMA = (
    "licenses array<struct<license:string,start:int,end:int,containment:double>>"
)
# Every hash function scans all of a chunk's shingles, so keep chunks small enough for the CPU cache.
_CHUNK_BYTES = 500_000
_FILTER_BITS = 16
# Alignment penalty per unmatched shingle. One match outweighs the gap caused by an edited word.
_GAP_COST = 0.25


@dataclass(frozen=True)
class LicenseSettings:
    """Settings for license detection.

    A window matches if it contains at least the ``containment`` fraction of a template's distinct
    word shingles. LSH retrieval misses such a window with probability at most ``miss_probability``.
    Templates are shipped to every task, so their total size is capped at ``max_template_words``.
    """

    shingle_words: int = 3
    containment: float = 0.8
    band_rows: int = 2
    miss_probability: float = 1e-4
    max_template_words: int = 1_000_000


class _Match(NamedTuple):
    license: str
    start: int
    end: int
    containment: float


@dataclass(frozen=True)
class _Template:
    license: str
    hashes: np.ndarray
    shingles: frozenset[tuple[str, ...]]
    needed: int
    positions: dict[tuple[str, ...], list[int]]


def min_lsh_bands(similarity: float, band_rows: int, miss_probability: float) -> int:
    """Return the fewest bands giving a miss rate of at most ``miss_probability`` at ``similarity``."""
    if similarity >= 1:
        return 1
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**band_rows)))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    settings: LicenseSettings = LicenseSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Add ``licenses``: the (license, start, end, containment) of every notice, in text order.

    ``templates`` are (license name, template text) pairs. Matching ignores punctuation and ASCII
    case. Among overlapping matches, the one with the highest count of matched minus missing
    shingles is kept, with ties going to the longest and then the first by name. Null and empty
    texts have no matches. Each row is scanned independently and in full, so duplicate rows are
    preserved and empty input gives empty output. An existing ``licenses`` column is replaced.
    """
    indexes = [
        _LshIndex(group, settings)
        for group in _group_by_length(_prepare_templates(templates, settings))
    ]

    def scan_chunk(texts: pa.Array) -> list:
        return [
            _find_matches(
                TokenizedTexts(texts, letters_and_digits),
                indexes,
                settings.shingle_words,
            )
        ]

    return add_text_columns(docs, text_col, _MATCHES_SCHEMA, scan_chunk, _CHUNK_BYTES)


class _LshIndex:
    """A MinHash LSH index over templates of similar length, queried with sliding windows.

    A window starts every ``stride`` shingles and is wide enough that any template-length passage is
    fully contained in at least one window.
    """

    def __init__(self, templates: list[_Template], settings: LicenseSettings):
        max_length = max(len(template.hashes) for template in templates)
        self.templates = templates
        self.stride = math.ceil(max_length / 2)
        self.width = self.stride * (math.ceil((max_length - 1) / self.stride) + 1)
        min_similarity = min(
            t.needed / (self.width + len(t.shingles) - t.needed) for t in templates
        )
        n_bands = min_lsh_bands(
            min_similarity, settings.band_rows, settings.miss_probability
        )
        # Multiplying by an odd factor permutes 32-bit hashes, so each factor is a MinHash function.
        factors = mix64(np.arange(n_bands * settings.band_rows)).astype(
            np.uint32
        ) | np.uint32(1)
        self._factors = factors.reshape(n_bands, settings.band_rows)
        signatures = [
            (self._factors[..., None] * t.hashes).min(axis=2) for t in templates
        ]
        self._keys = (
            (np.stack(signatures) * self._factors).sum(axis=2, dtype=np.uint32).T
        )

    def candidates(
        self, hashes: np.ndarray, shingle_counts: np.ndarray
    ) -> Iterator[tuple[int, int, _Template]]:
        """Return (text index, window offset, template) for each pair that shares a band key."""
        min_overlap = min(template.needed for template in self.templates)
        n_blocks = np.where(
            shingle_counts >= min_overlap, -(-shingle_counts // self.stride), 0
        )
        text_idx = lengths_to_group_ids(n_blocks)
        starts = concat_ranges(0, n_blocks) * self.stride
        # Pad each text by repeating its last shingle or block, which leaves the minima unchanged.
        positions = np.minimum(
            starts + np.arange(self.stride)[:, None], shingle_counts[text_idx] - 1
        )
        blocks = hashes[lengths_to_offsets(shingle_counts)[text_idx] + positions]
        block_idx = (
            np.arange(len(text_idx)) + np.arange(self.width // self.stride)[:, None]
        )
        windows = np.minimum(block_idx, lengths_to_offsets(n_blocks)[text_idx + 1] - 1)

        pairs, shift = set(), np.uint32(32 - _FILTER_BITS)
        for factors, template_keys in zip(self._factors, self._keys, strict=True):
            keys = sum(
                (blocks * f).min(axis=0).take(windows).min(axis=0) * f for f in factors
            )
            prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
            prefix_filter[template_keys >> shift] = True
            prefiltered = np.flatnonzero(prefix_filter.take(keys >> shift))
            hits, template_idx = np.nonzero(keys[prefiltered, None] == template_keys)
            pairs.update(
                zip(prefiltered[hits].tolist(), template_idx.tolist(), strict=True)
            )
        return (
            (text_idx[window], starts[window], self.templates[i]) for window, i in pairs
        )


def _prepare_templates(
    templates: Sequence[tuple[str, str]], settings: LicenseSettings
) -> list[_Template]:
    prepared, n_words = [], 0
    for name, text in templates:
        words = TokenizedTexts(pa.array([text]), letters_and_digits)
        n_words += len(words.codes)
        if len(words.codes) < settings.shingle_words:
            raise ValueError(f"The template of {name} is shorter than a shingle")
        if n_words > settings.max_template_words:
            raise ValueError(
                f"The templates have over {settings.max_template_words} words"
            )
        positions = {}
        for pos, shingle in enumerate(
            _word_shingles(words, 0, len(words.codes), settings.shingle_words)
        ):
            positions.setdefault(shingle, []).append(pos)
        shingles = frozenset(positions)
        hashes = words.shingles(settings.shingle_words)[0].astype(np.uint32)
        min_overlap = max(1, math.ceil(settings.containment * len(shingles) - 1e-9))
        prepared.append(_Template(name, hashes, shingles, min_overlap, positions))
    return prepared


def _group_by_length(templates: list[_Template]) -> list[list[_Template]]:
    """Group templates so that the longest in each group is at most twice as long as the shortest."""
    groups = []
    for template in sorted(templates, key=lambda t: len(t.hashes)):
        if not groups or len(template.hashes) > 2 * len(groups[-1][0].hashes):
            groups.append([])
        groups[-1].append(template)
    return groups


def _word_shingles(
    words: TokenizedTexts, start: int, end: int, width: int
) -> list[tuple[str, ...]]:
    tokens = words.vocabulary.take(words.codes[start:end]).to_pylist()
    return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]


def _find_matches(
    words: TokenizedTexts, indexes: list[_LshIndex], width: int
) -> list[list[_Match]]:
    hashes, shingle_counts = words.shingles(width)
    hashes = hashes.astype(np.uint32)
    word_spans, verified = [], []
    for index in indexes:
        for text_idx, offset, template in index.candidates(hashes, shingle_counts):
            window_start = words.bounds[text_idx] + offset
            window_end = min(
                window_start + index.width + width - 1, words.bounds[text_idx + 1]
            )
            window = _word_shingles(words, window_start, window_end, width)
            overlap = template.shingles.intersection(window)
            if len(overlap) >= template.needed:
                n_matched, start, stop = _align_template(window, template)
                word_spans.append(
                    (text_idx, window_start + start, window_start + stop + width - 1)
                )
                containment = len(overlap) / len(template.shingles)
                score = 2 * n_matched - len(template.hashes)
                verified.append((text_idx, template.license, containment, score))

    matches = [[] for _ in shingle_counts]
    starts, ends = words.character_spans(
        *np.array(word_spans, np.int64).reshape(-1, 3).T
    )
    for (text_idx, name, containment, score), start, end in zip(
        verified, starts, ends, strict=True
    ):
        matches[text_idx].append(
            (score, _Match(name, int(start), int(end), containment))
        )
    return [_select_non_overlapping(text_matches) for text_matches in matches]


def _align_template(
    window: list[tuple[str, ...]], template: _Template
) -> tuple[int, int, int]:
    """Align a template to a window and return (matched shingle count, start, stop).

    Licenses share phrases, so a window's first and last hits may belong to an adjacent notice. The
    alignment is the highest-scoring chain of hits in template order, with a penalty for gaps.
    """
    # Index n + 1 holds the best chain ending at template shingle n. Index 0 starts a new chain.
    scores = np.full(len(template.hashes) + 1, -np.inf)
    chains = {}
    best_score, alignment = 0, None
    for window_pos, shingle in enumerate(window):
        for template_pos in reversed(template.positions.get(shingle, ())):
            scores[0], chains[0] = _GAP_COST * window_pos, (0, window_pos)
            prev = int(scores[: template_pos + 1].argmax())
            score, (n_matched, start) = (
                scores[prev] - _GAP_COST * window_pos + 1,
                chains[prev],
            )
            if (adjusted_score := score + _GAP_COST * (window_pos + 1)) > scores[
                template_pos + 1
            ]:
                scores[template_pos + 1], chains[template_pos + 1] = adjusted_score, (
                    n_matched + 1,
                    start,
                )
            if score > best_score:
                best_score = score
                alignment = (n_matched + 1, start, window_pos + 1)
    return alignment


def _select_non_overlapping(matches: list[tuple[int, _Match]]) -> list[_Match]:
    """Greedily select the highest-scoring non-overlapping matches and return them in text order.

    ``matches`` holds (score, match) pairs, where the score is matched minus missing shingles.
    """
    selected = []
    covered = np.zeros(max((match.end for _, match in matches), default=0), bool)
    for *_, match in sorted((-score, m.start - m.end, m) for score, m in matches):
        if not covered[match.start : match.end].any():
            covered[match.start : match.end] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)
