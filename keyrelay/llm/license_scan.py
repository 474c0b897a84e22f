"""Detect license notices anywhere in long texts.

A notice is a small fraction of its document, so whole-document similarity cannot detect it.
Instead, each text is split into sliding windows of word shingles with 50% overlap, and each
window's MinHash bands are looked up in an LSH index of template passages. Candidate templates are
then verified by counting exact shingle matches in the document. Each notice gets its own span.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from keyrelay.llm.documents import texts
from keyrelay.llm.license_templates import TEMPLATES, Template
from keyrelay.llm.tasks import Batches, map_texts
from keyrelay.llm.words import Words, shingle_hashes

# Caps the total template size, since every task builds its own index.
MAX_TEMPLATE_CHARACTERS = 4_000_000

_MATCHES = (
    "array<struct<license_id: string, containment: double, start: long, end: long>>"
)
# Maps passage size (in shingles) to the number of MinHash values per band.
_BAND_ROWS_BY_PASSAGE_SIZE = {1: 1, 4: 2, 16: 2}
_SHINGLE_BATCH_SIZE = 1 << 16
_FILTER_BITS = 18


class Match(NamedTuple):
    license_id: str
    containment: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses``, and ``matches`` ordered by position.

    A template matches if the text contains at least ``min_containment`` of its distinct shingles,
    ignoring case and punctuation. A template shorter than one shingle must appear in full. Each
    span of up to twice the template length that meets the threshold is reported with ``start`` and
    ``end`` character offsets. If no such span exists, one span covering the scattered shingles is
    reported instead. Matches that mostly overlap are deduplicated, preferring the highest
    containment, then the longest span, then the first license id in sort order.

    The band count is chosen so that a passage with no more than the allowed fraction of changed
    shingles has a false negative rate of at most ``miss_probability``. Null and empty texts have
    no matches. Rows are scanned independently, even with null or duplicate ids. Empty input
    returns an empty DataFrame.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates exceed {MAX_TEMPLATE_CHARACTERS} characters; scan in parts"
        )
    settings = tuple(templates), shingle_words, min_containment, miss_probability
    matches_type = to_arrow_type(DataType.fromDDL(_MATCHES))

    def scan_batches(batches: Batches) -> Batches:
        scanner = _load_scanner(*settings)
        for batch in batches:
            matches = pa.array(scanner.scan(batch["text"].to_pylist()), matches_type)
            yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})

    matches_df = map_texts(
        texts(docs), scan_batches, f"doc_id long, matches {_MATCHES}"
    )
    licenses = array_sort(array_distinct("matches.license_id"))
    return matches_df.select("doc_id", licenses.alias("licenses"), "matches")


def bands_needed(similarity: float, band_rows: int, miss_probability: float) -> int:
    """Return the minimum band count with a false negative rate of at most ``miss_probability``.

    The false negative rate is ``(1 - similarity ** band_rows) ** num_bands``.
    """
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**band_rows)))


class BandIndex:
    """MinHash LSH index over passages of ``size`` shingles, probed with windows twice as long.

    Windows have a stride of ``size`` shingles, so any passage is fully contained in one of them.
    """

    def __init__(
        self,
        passages: np.ndarray,
        pattern_ids: list[int],
        min_overlap: int,
        miss_probability: float,
    ):
        self.size = size = passages.shape[1]
        band_rows = _BAND_ROWS_BY_PASSAGE_SIZE[size]
        num_bands = bands_needed(
            min_overlap / (3 * size - min_overlap), band_rows, miss_probability
        )
        # Each odd multiplier permutes the 32-bit shingle hashes.
        rng = np.random.default_rng(0)
        self._multipliers = (
            rng.integers(1 << 32, size=(num_bands, band_rows), dtype=np.uint32) | 1
        )
        self._owners: dict[int, set[int]] = defaultdict(set)
        for multipliers in self._multipliers:
            keys = _band_keys(
                [(passages * multiplier).min(axis=1) for multiplier in multipliers]
            )
            for key, pattern_id in zip(keys.tolist(), pattern_ids):
                self._owners[key].add(pattern_id)
        self._keys = np.array(sorted(self._owners), np.uint32)
        self._may_be_key = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_key[self._keys % len(self._may_be_key)] = True

    def probe(self, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (window start, pattern id) for each band collision of a window with a passage."""
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            chunk = shingles[start : start + _SHINGLE_BATCH_SIZE + self.size]
            chunk = np.pad(chunk, (0, -len(chunk) % self.size + self.size), "edge")
            half_windows = chunk.reshape(-1, self.size).T.copy()
            for multipliers in self._multipliers:
                half_minhashes = (
                    (half_windows * multiplier).min(axis=0)
                    for multiplier in multipliers
                )
                keys = _band_keys(
                    [
                        np.minimum(minhash[:-1], minhash[1:])
                        for minhash in half_minhashes
                    ]
                )
                windows = np.flatnonzero(
                    self._may_be_key.take(keys & (len(self._may_be_key) - 1))
                )
                nearest_keys = self._keys.take(
                    self._keys.searchsorted(keys[windows]), mode="clip"
                )
                for window in windows[nearest_keys == keys[windows]].tolist():
                    for pattern_id in self._owners[int(keys[window])]:
                        yield start + window * self.size, pattern_id


class _Pattern(NamedTuple):
    """A template's distinct ``width``-word shingles, as a shingle-to-id map and as hashes."""

    license_id: str
    width: int
    shingles: dict[bytes, int]
    hashes: np.ndarray


class LicenseScanner:
    def __init__(
        self,
        templates: Sequence[Template],
        shingle_words: int,
        min_containment: float,
        miss_probability: float,
    ):
        self._min_containment = min_containment
        self._patterns = [
            p
            for template in templates
            if (p := _compile_template(template, shingle_words))
        ]
        groups = defaultdict(list)
        for pattern_id, pattern in enumerate(self._patterns):
            size, min_overlap = _passage_size(len(pattern.hashes), min_containment)
            passages = pattern.hashes[: len(pattern.hashes) // size * size].reshape(
                -1, size
            )
            groups[pattern.width, size] += [
                (passage, pattern_id, min_overlap) for passage in passages
            ]
        self._indexes = []
        for (width, _), entries in groups.items():
            passages, pattern_ids, min_overlap = zip(*entries)
            index = BandIndex(
                np.stack(passages), pattern_ids, min(min_overlap), miss_probability
            )
            self._indexes.append((width, index))

    def scan(self, batch: list[str]) -> list[list[Match]]:
        """Return the matches for each text. Texts are concatenated for vectorised probing."""
        documents = [Words(text) for text in batch]
        word_hashes = np.concatenate([document.hashes for document in documents])
        doc_ends = np.cumsum([len(document.hashes) for document in documents])
        candidates = set()
        for width, index in self._indexes:
            for start, pattern_id in set(
                index.probe(shingle_hashes(word_hashes, width))
            ):
                first, last = doc_ends.searchsorted(
                    [start, start + 2 * index.size - 1], "right"
                )
                candidates.update(
                    (row, pattern_id) for row in range(first, min(last + 1, len(batch)))
                )

        matches = [[] for _ in batch]
        for row, pattern_id in candidates:
            matches[row] += self._verify(documents[row], self._patterns[pattern_id])
        return [_resolve_overlapping_matches(doc_matches) for doc_matches in matches]

    def _verify(self, document: Words, pattern: _Pattern) -> Iterator[Match]:
        hashes = shingle_hashes(document.hashes, pattern.width)
        num_shingles = len(pattern.shingles)
        hit_positions = np.flatnonzero(np.isin(hashes, pattern.hashes))
        min_shingles = _shingles_needed(num_shingles, self._min_containment)
        if len(hit_positions) < min_shingles:
            return
        hit_shingles = (
            document.spell(position, pattern.width) for position in hit_positions
        )
        shingle_ids = np.array(
            [pattern.shingles.get(shingle, -1) for shingle in hit_shingles]
        )
        find_spans = partial(
            _best_matching_spans,
            hit_positions[shingle_ids >= 0],
            shingle_ids[shingle_ids >= 0],
            min_shingles,
        )
        for first, last, num_matched in find_spans(
            2 * (num_shingles + pattern.width)
        ) or find_spans(len(hashes)):
            start = document.starts[first]
            end = document.ends[last + pattern.width - 1]
            yield Match(
                pattern.license_id, num_matched / num_shingles, int(start), int(end)
            )


def _best_matching_spans(
    places: np.ndarray, shingles: np.ndarray, needed: int, reach: int
) -> list[tuple[int, int, int]]:
    """Return non-overlapping spans that contain at least ``needed`` distinct shingles.

    Each span is (first position, last position, distinct shingle count) and is at most ``reach``
    long. Spans are selected greedily by highest count, then earliest start within the template,
    then shortest length.
    """
    indices = np.arange(len(places))
    shingle_order = np.argsort(shingles, kind="stable")
    is_duplicate = np.diff(shingles[shingle_order]) == 0
    prev_occurrence = np.full(len(places), -1)
    prev_occurrence[shingle_order[1:][is_duplicate]] = shingle_order[:-1][is_duplicate]
    # An occurrence adds to the distinct count of spans starting between this index and its own.
    earliest_start = np.maximum(
        prev_occurrence + 1, places.searchsorted(places - reach, "right")
    )
    distinct_counts = (
        np.bincount(earliest_start, minlength=len(places)).cumsum() - indices
    )
    span_ends = indices.copy()
    np.maximum.at(span_ends, earliest_start, indices)
    span_ends = np.maximum.accumulate(span_ends)

    spans = []
    is_covered = np.zeros(len(places), bool)
    ranked_starts = np.lexsort((places[span_ends] - places, shingles, -distinct_counts))
    for start in ranked_starts[distinct_counts[ranked_starts] >= needed]:
        span_covered = is_covered[start : span_ends[start] + 1]
        if not span_covered.any():
            span_covered[:] = True
            spans.append(
                (places[start], places[span_ends[start]], int(distinct_counts[start]))
            )
    return spans


@lru_cache(maxsize=1)
def _load_scanner(*settings) -> LicenseScanner:
    return LicenseScanner(*settings)


def _compile_template(template: Template, shingle_words: int) -> _Pattern | None:
    words = Words(template.text)
    if not (width := min(shingle_words, len(words.hashes))):
        return None
    hashes = shingle_hashes(words.hashes, width)
    hash_by_shingle = {
        words.spell(position, width): value for position, value in enumerate(hashes)
    }
    shingle_ids = {
        shingle: shingle_id for shingle_id, shingle in enumerate(hash_by_shingle)
    }
    return _Pattern(
        template.license_id, width, shingle_ids, np.array([*hash_by_shingle.values()])
    )


def _shingles_needed(shingles: int, min_containment: float) -> int:
    return 1 + bisect_left(
        range(1, shingles + 1), min_containment, key=lambda n: n / shingles
    )


def _passage_size(shingles: int, min_containment: float) -> tuple[int, int]:
    """Return the passage size and its minimum overlap with a match, both in shingles.

    Picks the largest size at which any match must contain at least 75% of some passage.
    """
    min_shingles = _shingles_needed(shingles, min_containment)
    for size in sorted(_BAND_ROWS_BY_PASSAGE_SIZE, reverse=True):
        if size <= shingles:
            min_overlap = size - (shingles - min_shingles) // (shingles // size)
            if 4 * min_overlap >= 3 * size:
                break
    return size, min_overlap


def _band_keys(minhashes: list[np.ndarray]) -> np.ndarray:
    keys = minhashes[0]
    for minhash in minhashes[1:]:
        keys = keys * np.uint32(0x9E3779B1) + minhash
    return keys


def _resolve_overlapping_matches(matches: list[Match]) -> list[Match]:
    """Deduplicate matches that mostly overlap, keeping the best-ranked one.

    Related licenses share most of their wording, so one notice can match several templates.
    """
    deduplicated = []
    for group in _overlapping_groups(matches):
        selected = []
        for match in sorted(group, key=lambda m: (-m.containment, m.start - m.end, m)):
            if not any(_mostly_overlap(match, other) for other in selected):
                selected.append(match)
        deduplicated += selected
    return sorted(deduplicated, key=lambda match: (match.start, match))


def _overlapping_groups(matches: list[Match]) -> list[list[Match]]:
    groups, end = [], 0
    for match in sorted(matches, key=lambda match: match.start):
        if match.start >= end:
            groups.append([])
        groups[-1].append(match)
        end = max(end, match.end)
    return groups


def _mostly_overlap(left: Match, right: Match) -> bool:
    overlap = min(left.end, right.end) - max(left.start, right.start)
    lengths = left.end - left.start, right.end - right.start
    return 2 * overlap > (
        min(lengths) if left.license_id == right.license_id else max(lengths)
    )
