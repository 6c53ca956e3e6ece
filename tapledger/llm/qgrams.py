"""Approximate matching of benchmark passages in a batch of texts, within a maximum edit distance.

The q-gram lemma: a passage of ``m`` characters that occurs with at most ``k`` edits shares at least
``m + 1 - q * (k + 1)`` q-grams with that occurrence, all on ``k + 1`` adjacent diagonals. Shared
q-grams are counted in bands of diagonals that overlap by at least that much, so a band below the
threshold cannot contain a match (Rasmussen, Stoye and Myers, 2006). In each remaining band, a local
alignment finds candidate start offsets in the item, and each is verified by banded edit distance.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tapledger.llm.batches import (
    SPACE,
    TextSegment,
    to_code_points,
    expand_ranges,
    case_folding_table,
    batch_text_segments,
)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 1 << 19
_NUM_COUNTERS = 1 << 18
_ALIGNMENT_BATCH_SIZE = 1 << 12
_SECTION_OFFSETS = 128
# Unrelated texts differ in over half of their characters, so this penalty drives their score down.
_EDIT_PENALTY = 2


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a benchmark item in a text.

    Both are lowercased, and each run of non-alphanumeric characters is collapsed to one space.
    A passage is any substring of an item with at least ``passage_chars`` characters. A shorter item
    is a single passage, and items under ``min_chars`` are skipped as too common to be evidence. A
    passage matches with up to ``edit_rate`` insertions, deletions and substitutions per character.
    The q-gram length ``q`` affects only the speed of the filter, never the result.
    """

    passage_chars: int = 50
    min_chars: int = 24
    edit_rate: float = 0.1
    q: int = 7

    def __post_init__(self):
        if self.min_chars > self.passage_chars or self.q < 1 or self.edit_rate < 0:
            raise ValueError(
                "need q >= 1, edit_rate >= 0 and min_chars <= passage_chars"
            )
        if self.shared_grams(np.arange(self.min_chars, self.longest + 1)).min() < 1:
            raise ValueError("a match could share no q-gram; lower q or the edit rate")

    @property
    def longest(self) -> int:
        """Maximum passage length to align. If a longer passage matches, so does one of its halves."""
        return 2 * self.passage_chars - 1

    def edits(self, length: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for each passage length."""
        return np.floor(length * self.edit_rate + 1e-9).astype(np.int64)

    def shared_grams(self, length: np.ndarray) -> np.ndarray:
        """Return the q-gram lemma's lower bound on shared q-grams for each passage length."""
        return length + 1 - self.q * (self.edits(length) + 1)


def _normalize(
    texts: Sequence[str], folding_table: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Case-fold the texts and collapse consecutive separators.

    Returns the normalized characters, the text boundaries within them, the raw position of each
    normalized character, and the raw text boundaries.
    """
    code_points, raw_bounds = to_code_points(texts)
    folded = folding_table.take(code_points)
    keep_mask = folded != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    raw_positions = np.flatnonzero(keep_mask)
    return (
        folded.take(raw_positions),
        np.searchsorted(raw_positions, raw_bounds),
        raw_positions,
        raw_bounds,
    )


def _advance_diagonals(
    cells: np.ndarray, mismatches: np.ndarray, edit_cost: np.integer
) -> None:
    """Advance each diagonal's cost in place by one pattern character, adding ``edit_cost`` per edit."""
    deletion_costs = cells[1:] + edit_cost
    cells += mismatches * edit_cost
    np.minimum(cells[:-1], deletion_costs, out=cells[:-1])
    for power in range(len(cells).bit_length() - 1):
        gap = 1 << power
        np.minimum(cells[gap:], cells[:-gap] + edit_cost * gap, out=cells[gap:])


def _local_alignment_scores(patterns: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return the best score of an alignment starting at each row and column of ``patterns``.

    The score is the number of pattern characters minus ``_EDIT_PENALTY`` for each edit.
    """
    width = len(windows) - len(patterns) + 1
    dtype = np.min_scalar_type(-_EDIT_PENALTY * len(windows))
    cells = np.zeros((width, patterns.shape[1]), dtype)
    scores = np.empty(patterns.shape, dtype)
    for step in reversed(range(len(patterns))):
        _advance_diagonals(
            cells,
            windows[step : step + width][::-1] != patterns[step],
            dtype.type(_EDIT_PENALTY),
        )
        np.minimum(cells - 1, np.zeros_like(cells), out=cells)
        scores[step] = -cells.min(axis=0)
    return scores


def _banded_edit_distances(
    patterns: np.ndarray, windows: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Align every prefix of each column of ``patterns`` within its band of ``windows``.

    Returns one row per column that has a prefix within ``max_edits``: the column index, the minimum
    edit distance of such prefixes, and the length, start diagonal and end diagonal of the longest.
    The computation is vectorized across columns, one character per step. Each cell is encoded as
    ``edits * width`` plus its start diagonal, counted from the last, so one minimum tracks both.
    """
    width = len(windows) - len(patterns) + 1
    num_patterns = patterns.shape[1]
    diagonals = np.arange(width, dtype=np.min_scalar_type((len(windows) + 2) * width))
    cells = np.repeat(diagonals[::-1, None], num_patterns, axis=1)
    last_row = cells.copy()
    length = np.zeros(num_patterns, int)
    min_edits = np.full(num_patterns, len(patterns))
    for step, character in enumerate(patterns):
        _advance_diagonals(
            cells,
            windows[step : step + width] != character,
            diagonals.dtype.type(width),
        )
        edits = cells.min(axis=0) // width
        if (is_match := edits <= max_edits[step]).any():
            np.minimum(min_edits, edits, out=min_edits, where=is_match)
            np.copyto(last_row, cells, where=is_match)
            length[is_match] = step + 1
    start_diagonal = width - 1 - last_row.min(axis=0) % width
    end_diagonal = last_row.argmin(axis=0)
    return np.column_stack(
        [np.arange(num_patterns), min_edits, length, start_diagonal, end_diagonal]
    )[length > 0]


def _iter_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _ALIGNMENT_BATCH_SIZE]
        for start in range(0, len(rows), _ALIGNMENT_BATCH_SIZE)
    )


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Sort (text, item, start, end, edits) rows and merge overlapping spans per text and item."""
    if not len(matches):
        return matches
    matches = matches[np.lexsort(matches.T[2::-1])]
    pair_id = np.cumsum(np.diff(matches[:, :2], axis=0, prepend=-1).any(axis=1))
    start, end = matches[:, 2:4].T + pair_id * (matches[:, 3].max() + 1)
    group_starts = np.flatnonzero(
        np.append(True, start[1:] > np.maximum.accumulate(end)[:-1])
    )
    ends = np.maximum.reduceat(matches[:, 3], group_starts)
    edits = np.minimum.reduceat(matches[:, 4], group_starts)
    return np.column_stack([matches[group_starts, :3], ends, edits])


class PassageIndex:
    """An inverted q-gram index over a block of benchmark items.

    To bound the alignment size, each item's start offsets are split into sections. A section extends
    one maximum passage length from its last offset, so every passage is fully contained in a section.
    """

    def __init__(self, items: Sequence[str], rule: MatchRule):
        self.rule = rule
        self.folding = case_folding_table()
        self.chars, bounds, _, _ = _normalize(items, self.folding)
        lengths = np.maximum(np.diff(bounds) - 1, 0)
        is_searchable = lengths >= rule.min_chars

        # A band spans two strips of diagonals, so adjacent bands overlap by one full strip.
        self.strip = max(int(rule.edits(rule.longest)), 1)
        self.longest_match = rule.longest + self.strip
        self.item_start = bounds[:-1]
        self.shortest = np.minimum(lengths, rule.passage_chars)

        # Each filter threshold is the minimum over all passage lengths, so no match is missed.
        passage_lengths = np.minimum(
            lengths[:, None], np.arange(rule.passage_chars, rule.longest + 1)
        )
        self.needed = rule.shared_grams(passage_lengths).min(axis=1)
        self.least_score = (
            passage_lengths - _EDIT_PENALTY * rule.edits(passage_lengths)
        ).min(axis=1)

        sections_per_item = np.where(
            is_searchable, (lengths - self.shortest) // _SECTION_OFFSETS + 1, 0
        )
        self.section_item, section_idx = expand_ranges(
            np.zeros_like(sections_per_item), sections_per_item
        )
        self.section_start = bounds[self.section_item] + section_idx * _SECTION_OFFSETS
        self.section_end = np.minimum(
            self.section_start + _SECTION_OFFSETS - 1 + rule.longest,
            (self.item_start + lengths)[self.section_item],
        )

        gram_item, gram_start = expand_ranges(
            bounds[:-1], np.where(is_searchable, lengths - rule.q + 1, 0)
        )
        self.slot_bits = min(max(len(gram_start).bit_length() + 3, 8), 24)
        slots = self._slots(self.chars)[gram_start]
        order = np.argsort(slots, kind="stable")
        self.gram_item = gram_item[order]
        self.gram_start = gram_start[order]
        self.gram_shift = (
            self.gram_item * _HASH_MULTIPLIER * self.strip - self.gram_start
        )
        counts = np.bincount(slots, minlength=1 << self.slot_bits)
        self.slot_used = counts > 0
        self.slot_start = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Return each q-gram's hash slot. Collisions only inflate counts, so no match is missed."""
        num_grams = max(len(chars) - self.rule.q + 1, 0)
        hashes = np.zeros(num_grams, np.uint32)
        for offset in range(self.rule.q):
            hashes += chars[offset : offset + num_grams]
            hashes *= _HASH_MULTIPLIER
        return hashes >> np.uint32(32 - self.slot_bits)

    def _hits(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of shared q-grams as text positions and index entries.

        Consecutive batches overlap by the maximum match length.
        """
        slots = self._slots(chars)
        positions = np.flatnonzero(self.slot_used.take(slots))
        hit_slots = slots.take(positions).astype(np.intp)
        entry_starts = self.slot_start.take(hit_slots)
        counts = self.slot_start.take(hit_slots + 1) - entry_starts
        cumulative_counts = np.cumsum(counts)
        batch_starts = np.searchsorted(
            cumulative_counts, np.arange(0, counts.sum(), _HITS_AT_ONCE), "right"
        )
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(positions)]):
            batch = slice(start, stop + self.longest_match)
            position_idx, entries = expand_ranges(entry_starts[batch], counts[batch])
            yield positions[batch].take(position_idx), entries

    def _in_full_bands(self, positions: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Return the indices of hits in bands where the item as a whole meets the q-gram threshold.

        The strips of all items share a circular array of counters. As with hash slots, collisions
        only inflate counts.
        """
        counter_idx = (positions + self.gram_shift.take(entries)) // self.strip & (
            _NUM_COUNTERS - 1
        )
        counts = np.bincount(counter_idx, minlength=_NUM_COUNTERS).astype(np.int32)
        counts += np.maximum(np.roll(counts, 1), np.roll(counts, -1))
        max_band_counts = counts.take(counter_idx)
        candidates = np.flatnonzero(
            max_band_counts >= self.needed[self.section_item].min()
        )
        return candidates[
            max_band_counts[candidates]
            >= self.needed[self.gram_item[entries[candidates]]]
        ]

    def _regions(
        self, positions: np.ndarray, entries: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return (text, section, band) rows where the section meets the q-gram threshold.

        Diagonals are relative to the start of the text and the item, so band boundaries do not
        depend on other texts or items.
        """
        candidates = self._in_full_bands(positions, entries)
        positions = positions[candidates]
        gram_start = self.gram_start[entries[candidates]]
        item = self.gram_item[entries[candidates]]
        text = np.searchsorted(bounds, positions, "right") - 1
        strip = (
            positions - bounds[text] - gram_start + self.item_start[item]
        ) // self.strip
        min_band = strip.min(initial=0) - 1
        shape = (
            len(bounds),
            len(self.section_item),
            strip.max(initial=0) - min_band + 1,
        )

        first_section = np.searchsorted(self.section_end, gram_start + self.rule.q)
        hit, section = expand_ranges(
            first_section,
            np.searchsorted(self.section_start, gram_start, "right") - first_section,
        )
        band_keys = np.ravel_multi_index(
            (text[hit], section, strip[hit] - min_band), shape
        )
        bands, counts = np.unique(
            np.concatenate([band_keys, band_keys - 1]), return_counts=True
        )
        regions = np.column_stack(np.unravel_index(bands, shape)) + [0, 0, min_band]
        return regions[counts >= self.needed[self.section_item[regions[:, 1]]]]

    def _columns(
        self, candidates: np.ndarray, rows: int, chars: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Build the alignment inputs, with one column per (text, section, band, offset) candidate.

        Returns up to ``rows`` characters of each section, the text window covered by its band, and
        the start position of that window. Padding never matches.
        """
        text, section, band, offset = candidates.T
        pattern_start = self.section_start[section] + offset
        pattern_end = self.section_end[section]
        text_start = bounds[text]
        text_end = bounds[text + 1] - 1
        window_start = (
            text_start
            + pattern_start
            - self.item_start[self.section_item[section]]
            + band * self.strip
        )
        pattern_idx = (
            pattern_start
            + np.arange(min(rows, (pattern_end - pattern_start).max()))[:, None]
        )
        window_idx = (
            window_start + np.arange(len(pattern_idx) + 2 * self.strip - 1)[:, None]
        )
        patterns = np.where(
            pattern_idx < pattern_end, self.chars.take(pattern_idx, mode="clip"), 1
        )
        windows = np.where(
            (window_idx >= text_start) & (window_idx < text_end),
            chars.take(window_idx, mode="clip"),
            0,
        )
        return patterns, windows, window_start

    def _starts(
        self, regions: np.ndarray, chars: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Expand each region into one row per section offset where a matching passage could start."""
        candidates = np.pad(regions, ((0, 0), (0, 1)))
        rows = _SECTION_OFFSETS + self.rule.longest
        patterns, windows, _ = self._columns(candidates, rows, chars, bounds)
        scores = _local_alignment_scores(patterns, windows)[:_SECTION_OFFSETS]
        offset, region = np.nonzero(
            scores >= self.least_score[self.section_item[regions[:, 1]]]
        )
        return np.column_stack([regions[region], offset])

    def _align(
        self, candidates: np.ndarray, chars: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Verify the candidates and return a (text, item, start, end, edits) row for each match."""
        text, section, _, offset = candidates.T
        item = self.section_item[section]
        patterns, windows, window_start = self._columns(
            candidates, self.rule.longest, chars, bounds
        )
        prefix_lengths = np.arange(1, len(patterns) + 1)[:, None]
        remaining_chars = (
            self.section_end[section] - self.section_start[section] - offset
        )
        is_passage = (prefix_lengths >= self.shortest[item]) & (
            prefix_lengths <= remaining_chars
        )
        max_edits = np.where(is_passage, self.rule.edits(prefix_lengths), -1)

        matched_idx, edits, length, start_diagonal, end_diagonal = (
            _banded_edit_distances(patterns, windows, max_edits).T
        )
        text = text[matched_idx]
        window_start = window_start[matched_idx]
        start = np.maximum(window_start + start_diagonal, bounds[text])
        end = np.minimum(window_start + length + end_diagonal, bounds[text + 1] - 1)
        return np.column_stack([text, item[matched_idx], start, end, edits])

    def _occurrences(self, segments: Sequence[TextSegment]) -> Iterator[np.ndarray]:
        """Yield batches of (text, item, start, end, edits) matches, with offsets into the raw text."""
        chars, bounds, raw_positions, raw_bounds = _normalize(
            [segment.text for segment in segments], self.folding
        )
        text_ids = np.array([segment.owner for segment in segments], int)
        offsets = (
            np.array([segment.start for segment in segments], int) - raw_bounds[:-1]
        )
        for positions, entries in self._hits(chars):
            for regions in _iter_batches(self._regions(positions, entries, bounds)):
                for candidates in _iter_batches(self._starts(regions, chars, bounds)):
                    segment_idx, item, start, end, edits = self._align(
                        candidates, chars, bounds
                    ).T
                    start = raw_positions[start] + offsets[segment_idx]
                    end = raw_positions[end - 1] + 1 + offsets[segment_idx]
                    yield _merge_overlapping_matches(
                        np.column_stack(
                            [text_ids[segment_idx], item, start, end, edits]
                        )
                    )

    def search(self, texts: Sequence[str]) -> list[list[tuple[int, int, int, int]]]:
        """Return the matches in each text as (item index, start, end, edits) tuples.

        Overlapping passages of the same item are merged into one match with their minimum edit count.
        """
        match_batches = [np.empty((0, 5), int)]
        for segments in batch_text_segments(texts, overlap=self.longest_match):
            match_batches += self._occurrences(segments)
        matches = [[] for _ in texts]
        for text, *match in _merge_overlapping_matches(
            np.concatenate(match_batches)
        ).tolist():
            matches[text].append(tuple(match))
        return matches
