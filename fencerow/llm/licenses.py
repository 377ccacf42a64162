"""Detect license notices in texts using a suffix automaton built from license templates."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fencerow.llm.batches import (
    Batches,
    EncodedWords,
    get_text_buffers,
    pack_lists,
    run_bounds,
    split_batches,
    split_words,
)
from fencerow.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from fencerow.llm.suffix_automaton import SuffixAutomaton
from fencerow.llm.tables import select_clean_text

# Lowercases A-Z and maps every non-alphanumeric ASCII character to a space.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(
        code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
    ).lower(),
    np.uint8,
)
_SPANS_SCHEMA = (
    "array<struct<start long, stop long, label string, is_base boolean, coverage double, "
    "template_start long, template_stop long>>"
)


class _MatchChain(NamedTuple):
    """Matches that occur in the same order in a text and a template. Positions are word offsets."""

    covered: int
    start: int
    stop: int
    template_start: int
    template_stop: int


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str],
    templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    min_match: int = 3,
    max_gap: int = 12,
) -> DataFrame:
    """Scan documents for base ``phrases`` (a phrase-to-label mapping) and license ``templates``.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. A phrase
    matches wherever its words occur consecutively, including overlaps. For a template, matches of
    at least ``min_match`` words are chained across gaps of up to ``max_gap`` words. Matching one
    passage is enough to assign the label, but coverage is measured against the whole template. A
    passage that matches several licenses equally well gets all of their labels.

    Returns ``doc_id``, ``n_words``, the phrase match count ``n_base`` with its ``first_word``,
    ``last_word`` and ``base_labels``, all ``labels``, the highest coverage as ``score``, and the
    matched ``spans``. Every row is scanned in full, including duplicates and rows with a null id.
    A null or empty text has no words, empty labels, null positions and a score of 0. Other columns
    are ignored, and empty input produces empty output.
    """
    scanner = _LicenseScanner(phrases, templates, min_match, max_gap)
    spans_type = to_arrow_type(DataType.fromDDL(_SPANS_SCHEMA))

    def scan_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = _tokenize_license_texts(batch["text"])
            spans = pa.array(scanner.spans(words), spans_type)
            columns = {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "spans": spans,
            }
            yield pa.record_batch(columns)

    scanned = select_clean_text(docs).mapInArrow(
        scan_batches, f"doc_id long, n_words long, spans {_SPANS_SCHEMA}"
    )
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["is_base"])
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _concat_distinct_labels("base.label").alias("base_labels"),
        _concat_distinct_labels("spans.label").alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
        "spans",
    )


class _LicenseScanner:
    """Suffix automaton matcher over all templates; the first ``len(phrases)`` are base phrases."""

    def __init__(
        self,
        phrases: Mapping[str, str],
        templates: Sequence[LicenseTemplate],
        min_match: int,
        max_gap: int,
    ) -> None:
        self._templates = [
            *(LicenseTemplate(label, text) for text, label in phrases.items()),
            *templates,
        ]
        words = _tokenize_license_texts(
            pa.array([template.text for template in self._templates], pa.string())
        )
        tokens = [
            words.codes[start:stop].tolist() for start, stop in pairwise(words.bounds)
        ]
        if not (tokens and all(tokens) and min_match > 0):
            raise ValueError(
                "there must be wordings, all with words, and a positive min_match"
            )
        self._vocabulary = words.vocabulary
        self._automaton = SuffixAutomaton(tokens)
        self._sizes = [len(template_tokens) for template_tokens in tokens]
        self._passages = [
            _passage_bounds(template.text) for template in self._templates
        ]
        self._n_base = len(phrases)
        self._max_gap = max_gap
        # Templates that require full coverage must also match contiguously.
        self._min_match = [
            size if template.min_coverage >= 1 else min(size, min_match)
            for template, size in zip(self._templates, self._sizes)
        ]

    def spans(self, words: EncodedWords) -> list[list[tuple]]:
        """Return the matched spans of each text, sorted by position."""
        spans_by_row: list[list[tuple]] = [[] for _ in words.bounds[1:]]
        for row, matches in self._matches(words).items():
            spans_by_row[row] = sorted(
                self._span(*selected) for selected in self._choose(matches)
            )
        return spans_by_row

    def _matches(
        self, words: EncodedWords
    ) -> dict[int, dict[tuple[int, int, int], int]]:
        """Map each row to its maximal matches, as (template id, start, template start): length."""
        min_length = min(self._min_match)
        vocab_ids = pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1)
        tokens = vocab_ids.to_numpy()[words.codes]
        rows = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        # Out-of-vocabulary words reset the automaton, so only the runs between them need scanning.
        bounds = run_bounds(tokens >= 0, rows)
        candidate_runs = np.flatnonzero(
            (np.diff(bounds) >= min_length) & (tokens[bounds[:-1]] >= 0)
        )
        matches = defaultdict(dict)
        for run_start, run_stop in zip(
            bounds[candidate_runs].tolist(), bounds[candidate_runs + 1].tolist()
        ):
            statistics = self._automaton.matching_statistics(
                tokens[run_start:run_stop].tolist()
            )
            for stop_in_batch, (state, max_length) in enumerate(
                statistics, run_start + 1
            ):
                if max_length < min_length:
                    continue
                row = int(rows[run_start])
                stop = stop_in_batch - int(words.bounds[row])
                occurrences = self._automaton.places(state, max_length, min_length)
                for (template_id, template_stop), length in occurrences.items():
                    if length >= self._min_match[template_id]:
                        matches[row][
                            template_id, stop - length, template_stop - length
                        ] = length
        return matches

    def _choose(
        self, matches: dict[tuple[int, int, int], int]
    ) -> Iterator[tuple[int, _MatchChain]]:
        """Yield all exact phrase matches, then chains, resolving overlaps by most words covered."""
        segments = defaultdict(list)
        for (template_id, start, template_start), length in sorted(matches.items()):
            segment = _MatchChain(
                length, start, start + length, template_start, template_start + length
            )
            if self._templates[template_id].min_coverage >= 1:
                yield template_id, segment
            else:
                segments[template_id].append(segment)
        chains_by_rank = defaultdict(dict)
        for template_id in sorted(segments, key=self._sizes.__getitem__):
            for chain in self._quotes(template_id, segments[template_id]):
                rank = (
                    -chain.covered,
                    self._reach(template_id, chain),
                    chain.start,
                    chain.stop,
                )
                chains_by_rank[rank].setdefault(
                    self._templates[template_id].label, (template_id, chain)
                )
        used_positions: set[int] = set()
        for (*_, start, stop), by_label in sorted(chains_by_rank.items()):
            if used_positions.isdisjoint(range(start, stop)):
                used_positions.update(range(start, stop))
                yield from by_label.values()

    def _quotes(
        self, template_id: int, segments: Sequence[_MatchChain]
    ) -> Iterator[_MatchChain]:
        """Yield chains that reach ``min_coverage`` in a passage, and longer chains containing them."""
        stop_by_start: dict[int, int] = {}
        for passage_start, passage_stop in self._passages[template_id]:
            for chain in _best_chains(
                _within(segments, passage_start, passage_stop), self._max_gap
            ):
                if chain.covered >= self._templates[template_id].min_coverage * (
                    passage_stop - passage_start
                ):
                    stop_by_start.setdefault(chain.start, chain.stop)
                    yield chain
        for chain in _best_chains(segments if stop_by_start else [], self._max_gap):
            if any(
                stop_by_start[pos] <= chain.stop
                for pos in range(chain.start, chain.stop)
                if pos in stop_by_start
            ):
                yield chain

    def _reach(self, template_id: int, chain: _MatchChain) -> int:
        """Return the total word count of the passages that a chain overlaps."""
        return sum(
            passage_stop - passage_start
            for passage_start, passage_stop in self._passages[template_id]
            if passage_start < chain.template_stop
            and chain.template_start < passage_stop
        )

    def _span(self, template_id: int, chain: _MatchChain) -> tuple:
        label = self._templates[template_id].label
        coverage = chain.covered / self._sizes[template_id]
        template_range = chain.template_start, chain.template_stop
        return (
            chain.start,
            chain.stop,
            label,
            template_id < self._n_base,
            coverage,
            *template_range,
        )


def _best_chains(
    segments: Sequence[_MatchChain], max_gap: int
) -> Iterator[_MatchChain]:
    """Yield the best chain ending at each of one template's matched segments, in text order."""
    active_chains: list[_MatchChain] = []
    for segment in segments:
        active_chains = [
            chain for chain in active_chains if segment.start - chain.stop <= max_gap
        ]
        best = segment
        for chain in active_chains:
            extension = min(
                segment.stop - chain.stop, segment.template_stop - chain.template_stop
            )
            if (
                extension > 0
                and segment.template_start - chain.template_stop <= max_gap
            ):
                covered = chain.covered + min(extension, segment.covered)
                new_stops = {
                    "stop": segment.stop,
                    "template_stop": segment.template_stop,
                }
                best = max(best, chain._replace(covered=covered, **new_stops))
        active_chains.append(best)
        yield best


def _within(
    segments: Sequence[_MatchChain], passage_start: int, passage_stop: int
) -> list[_MatchChain]:
    """Clip matched segments to a range of the template and return them in text order."""
    clipped = []
    for segment in segments:
        start = max(segment.template_start, passage_start)
        stop = min(segment.template_stop, passage_stop)
        if start < stop:
            offset = segment.start - segment.template_start
            clipped.append(
                _MatchChain(stop - start, start + offset, stop + offset, start, stop)
            )
    return sorted(clipped, key=lambda segment: segment.start)


def _passage_bounds(template_text: str) -> list[tuple[int, int]]:
    return list(
        pairwise(
            _tokenize_license_texts(
                pa.array(template_text.split("\n\n"))
            ).bounds.tolist()
        )
    )


def _tokenize_license_texts(texts: pa.Array) -> EncodedWords:
    bounds, data = get_text_buffers(texts)
    return split_words(
        pack_lists(bounds, _BYTE_NORMALIZATION_TABLE[data]).view(pa.string())
    )


def _concat_distinct_labels(labels_col: str) -> Column:
    return array_join(sort_array(array_distinct(labels_col)), ",")
