"""Benchmark decontamination by q-gram filtering and banded alignment.

A passage starts at every offset of a benchmark item, so an excerpt from any part of the item can be
detected; ``ContaminationRule`` sets its minimum length. Adjacent passages are indexed together as
one section.

A passage of ``n`` characters that occurs with at most ``k`` edits shares at least
``n + 1 - q * (k + 1)`` q-grams with the text, on at most ``k + 1`` adjacent diagonals (Jokinen
and Ukkonen, 1991). Only diagonal bands that reach this threshold are aligned, which introduces no
false negatives. The corpus is never shuffled: it is scanned once per bounded benchmark slice.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    expand_lengths,
    hash_to_slots,
)
from quotelake.llm.frames import (
    Columns,
    doc_id,
    map_text_batches,
    valid_utf8_text,
    checkpoint_and_cleanup,
    text_hash,
    exclude_documents,
)

_HITS_AT_ONCE = 2**20
_BAND_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a text to a benchmark item, after normalising case and whitespace.

    The text must contain a passage of ``passage_chars`` characters from the item, or the entire
    item if it is shorter, with at most ``edit_percent`` edits per 100 characters. Items shorter
    than ``min_chars``, such as "yes", are skipped because they would match by chance.

    Missing characters count as edits, so the shortest verbatim excerpt that is always detected has
    ``passage_chars - budget(passage_chars)`` characters: 90 by default.
    """

    passage_chars: int = 100
    edit_percent: int = 10
    min_chars: int = 20

    def __post_init__(self):
        if not (
            0 <= self.edit_percent < 50 and 1 <= self.min_chars <= self.passage_chars
        ):
            raise ValueError(
                "need 0 <= edit_percent < 50 and 1 <= min_chars <= passage_chars"
            )

    def budget(self, length):
        """Return the maximum edit distance allowed for a passage of the given length."""
        return length * self.edit_percent // 100

    def sections(self, text: str) -> set[str]:
        """Split an item into overlapping sections so that every passage is contained in one."""
        text, stride = normalise_text(text), math.ceil(self.passage_chars / 2)
        starts = range(0, max(len(text) - self.passage_chars, 0) + 1, stride)
        width = self.passage_chars + stride - 1
        return {
            text[start : start + width]
            for start in starts
            if len(text) >= self.min_chars
        }


def normalise_text(text: str) -> str:
    """Case-fold and trim the text, collapsing each run of whitespace to a single space."""
    return " ".join(text.casefold().split())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    slice_chars: int = 500_000,
) -> DataFrame:
    """Find the items of ``benchmark`` (``item_id``, ``text``) that occur in ``docs``.

    Returns ``doc_id``, ``text_hash``, ``item_id`` and ``edits`` (the minimum edit distance over the
    item's passages) for each matching row and item. Null and empty texts match nothing, null IDs
    are preserved, and duplicate documents are reported once per occurrence. The benchmark is sent
    to tasks in slices of about ``slice_chars`` characters.
    """
    items = checkpoint_and_cleanup(
        benchmark.select("item_id", valid_utf8_text()).distinct()
    )
    num_slices = max(
        math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / slice_chars), 1
    )
    texts = docs.select(doc_id(), text_hash(), valid_utf8_text())
    schema = StructType.fromDDL("doc_id long, text_hash long")
    schema = schema.add("item_id", items.schema["item_id"].dataType).add(
        "edits", "integer"
    )
    match_dfs = []
    for slice_id in range(num_slices):
        slice_items = items.filter(
            F.pmod(F.xxhash64("text"), F.lit(num_slices)) == slice_id
        ).collect()
        search = partial(_search_batch, _build_indexes(slice_items, rule), rule)
        match_dfs.append(
            checkpoint_and_cleanup(map_text_batches(texts, search, schema))
        )
    return reduce(DataFrame.union, match_dfs)


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``contaminated``, sorted ``item_ids`` and minimum ``edits`` for each document."""
    per_document = matches.groupBy(F.struct("doc_id", "text_hash").alias("key")).agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("edits"),
    )
    keys = docs.select(F.struct(doc_id(), text_hash()).alias("key"))
    return keys.join(per_document, "key", "left").select(
        "key.doc_id",
        F.col("edits").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "edits",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop rows of ``docs`` that match a ``benchmark`` item, leaving other rows unchanged."""
    return exclude_documents(docs, find_contamination(docs, benchmark, rule))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_qgrams(code_points: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only add candidate hits."""
    return sliding_uint64((code_points ^ (code_points >> 8)).astype(np.uint8)) << (
        64 - 8 * q
    )


class _QGramIndex:
    """An inverted index from q-grams of a fixed length to their positions in sections."""

    def __init__(
        self, sections: list[tuple[object, str]], q: int, rule: ContaminationRule
    ):
        self.q = q
        self.item_ids = [item_id for item_id, _ in sections]
        sizes = np.array([len(text) for _, text in sections])
        self.lengths = np.minimum(sizes, rule.passage_chars)
        self.passage_counts = sizes - self.lengths + 1
        self.budgets = rule.budget(self.lengths)
        self.needed = self.lengths + 1 - q * (self.budgets + 1)
        self.longest, self.lane_width = int(sizes.max()), int(self.budgets.max()) + 1
        padded = _code_points("".join(text.ljust(self.longest) for _, text in sections))
        self.points = padded.reshape(len(sections), self.longest)

        section_ids, offsets = expand_lengths(sizes - q + 1)
        grams = _hash_qgrams(padded, q)[section_ids * self.longest + offsets]
        self.bits = min(len(grams).bit_length() + 3, 22)
        slots = hash_to_slots(grams, self.bits)
        order = np.argsort(slots)
        self.grams = grams[order]
        self.section = section_ids[order].astype(np.int32)
        self.offset = offsets[order].astype(np.int32)
        self.slot_bounds = lengths_to_offsets(
            np.bincount(slots, minlength=2**self.bits)
        ).astype(np.int32)
        self.occupied = np.diff(self.slot_bounds) > 0

    def matches(self, code_points: np.ndarray) -> Iterator[tuple[object, int, int]]:
        """Yield (item ID, end position, edit distance) for each band's best match within budget."""
        grams = _hash_qgrams(code_points, self.q)
        for section_ids, diagonals in self._dense_bands(grams):
            for i in range(0, len(section_ids), _BAND_BATCH_SIZE):
                batch_sections, batch_diagonals = (
                    arr[i : i + _BAND_BATCH_SIZE] for arr in (section_ids, diagonals)
                )
                edits, ends = self._closest_passages(
                    code_points, grams, batch_sections, batch_diagonals
                )
                for band in np.flatnonzero(edits <= self.budgets[batch_sections]):
                    yield self.item_ids[batch_sections[band]], int(ends[band]), int(
                        edits[band]
                    )

    def _hits(self, grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the section IDs and diagonals of all shared q-grams, in overlapping text chunks."""
        slots = hash_to_slots(grams, self.bits)
        candidates = np.flatnonzero(self.occupied[slots])
        slot_starts = self.slot_bounds[slots[candidates]]
        counts = self.slot_bounds[slots[candidates] + 1] - slot_starts
        hit_offsets, start = lengths_to_offsets(counts), 0
        while start < len(candidates):
            next_start = min(
                np.searchsorted(hit_offsets, hit_offsets[start] + _HITS_AT_ONCE),
                len(candidates),
            )
            end = np.searchsorted(
                candidates, candidates[next_start - 1] + self.longest + self.lane_width
            )
            positions, entry_offsets = expand_lengths(counts[start:end])
            entries = slot_starts[start + positions] + entry_offsets
            positions = candidates[start + positions]
            is_match = self.grams[entries] == grams[positions]
            yield self.section[entries[is_match]], positions[is_match] - self.offset[
                entries[is_match]
            ]
            start = next_start

    def _dense_bands(
        self, grams: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the section IDs and first diagonals of bands that meet the q-gram threshold.

        Each band spans two adjacent lanes of ``lane_width`` diagonals.
        """
        num_lanes = (len(grams) + self.longest) // self.lane_width + 2
        for section_ids, diagonals in self._hits(grams):
            hit_cells = (
                section_ids.astype(np.int64) * num_lanes
                + (diagonals + self.longest) // self.lane_width
            )
            cells, hit_counts = np.unique(hit_cells, return_counts=True)
            hit_counts[:-1] += np.where(np.diff(cells) == 1, hit_counts[1:], 0)
            section_ids, lane_ids = np.divmod(cells, num_lanes)
            is_candidate = hit_counts >= self.needed[section_ids]
            yield section_ids[is_candidate], lane_ids[
                is_candidate
            ] * self.lane_width - self.longest

    def _closest_passages(
        self,
        code_points: np.ndarray,
        grams: np.ndarray,
        section_ids: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each band's minimum edit distance and match end position, if within budget."""
        bands, starts, shared_counts = self._shared_grams(grams, section_ids, diagonals)
        lower_bounds = (self.lengths[section_ids[bands]] - shared_counts) // self.q
        min_edits = self.budgets[section_ids] + 1
        best_ends = np.zeros(len(section_ids), np.int64)
        # Align each band's most promising passage first, then prune those that cannot beat it.
        pending = np.lexsort((-shared_counts, bands))
        while len(
            pending := pending[lower_bounds[pending] < min_edits[bands[pending]]]
        ):
            is_next = np.diff(bands[pending], prepend=-1) > 0
            next_bands = bands[pending[is_next]]
            next_starts = starts[pending[is_next]]
            edits, ends = self._align(
                code_points, section_ids[next_bands], next_starts, diagonals[next_bands]
            )
            improved = edits < min_edits[next_bands]
            min_edits[next_bands[improved]], best_ends[next_bands[improved]] = (
                edits[improved],
                ends[improved],
            )
            pending = pending[~is_next]
        return min_edits, best_ends

    def _shared_grams(
        self, grams: np.ndarray, section_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's band, start offset and count of q-grams matched in that band."""
        section_grams = _hash_qgrams(self.points[section_ids].ravel(), self.q).reshape(
            -1, self.longest
        )
        band_width = 2 * self.lane_width
        text_grams = grams.take(
            diagonals[:, None] + np.arange(self.longest + band_width), mode="clip"
        )
        is_match = np.zeros(section_grams.shape, bool)
        for shift in range(band_width):
            is_match |= text_grams[:, shift : shift + self.longest] == section_grams
        bands, starts = expand_lengths(self.passage_counts[section_ids])
        flat_starts = bands * self.longest + starts
        prefix_sums = lengths_to_offsets(is_match.ravel())
        flat_ends = flat_starts + self.lengths[section_ids[bands]] - self.q + 1
        return bands, starts, prefix_sums[flat_ends] - prefix_sums[flat_starts]

    def _align(
        self,
        code_points: np.ndarray,
        section_ids: np.ndarray,
        starts: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each passage's minimum edit distance and end position by banded alignment."""
        band_offsets = np.arange(4 * self.lane_width, dtype=np.int32)[:, None]
        window_starts = diagonals + starts - self.lane_width
        lengths = self.lengths[section_ids]
        rows = np.arange(lengths.max())[:, None]
        text = code_points.take(
            window_starts + np.arange(len(rows) + len(band_offsets))[:, None],
            mode="clip",
        )
        costs = np.zeros((len(band_offsets), len(section_ids)), np.int32)
        final_costs = np.empty_like(costs)
        for row, pattern_chars in enumerate(self.points[section_ids, starts + rows]):
            next_costs = costs + (text[row : row + len(band_offsets)] != pattern_chars)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            final_costs[:, lengths == row + 1] = costs[:, lengths == row + 1]
        return (
            final_costs.min(axis=0),
            window_starts + final_costs.argmin(axis=0) + lengths,
        )


def _build_indexes(
    items: Iterable[tuple[object, str]], rule: ContaminationRule
) -> list[_QGramIndex]:
    """Index each section using the largest q, up to 8, that gives a positive q-gram threshold."""
    sections_by_q = defaultdict(list)
    for item_id, text in items:
        for section in rule.sections(text):
            length = min(len(section), rule.passage_chars)
            q = min(length // (rule.budget(length) + 1), 8)
            sections_by_q[q].append((item_id, section))
    return [_QGramIndex(sections, q, rule) for q, sections in sections_by_q.items()]


def _search_batch(
    indexes: list[_QGramIndex], rule: ContaminationRule, batch: pa.RecordBatch
) -> Columns:
    # Passages contain no newlines, so no match within the edit budget can span the padding. A
    # section's passages overlap, so this much padding confines a band's matches to one document.
    padding = "\n" * 3 * (rule.budget(rule.passage_chars) + 1)
    texts = [
        padding + normalise_text(text) + padding for text in batch["text"].to_pylist()
    ]
    code_points = _code_points("".join(texts))
    offsets = lengths_to_offsets([len(text) for text in texts])
    min_edits = {}
    for index in indexes:
        for item_id, end, edits in index.matches(code_points):
            match_key = int(np.searchsorted(offsets, end)) - 1, item_id
            min_edits[match_key] = min(edits, min_edits.get(match_key, edits))
    row_indices = pa.array([row for row, _ in min_edits], pa.int64())
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "text_hash": batch["text_hash"].take(row_indices),
        "item_id": [item_id for _, item_id in min_edits],
        "edits": list(min_edits.values()),
    }
