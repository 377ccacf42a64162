"""License phrase detection matches a brute-force search, and edited notices are recognised."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fencerow.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from fencerow.llm.licenses import scan_licenses
from fencerow.llm.queries import LICENSE_PHRASES, license_labels
from fencerow.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    ascii_lower,
    make_edge_case_documents,
    make_random_text,
    read_sample_texts,
)

TOKENS = st.lists(st.integers(0, 2), min_size=1, max_size=12)


def assert_detects_phrases(results, rows, phrases=LICENSE_PHRASES):
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        matches = [
            (start, label)
            for phrase, label in phrases.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (doc_id, len(words), len(matches), *start_bounds, ",".join(labels))
        )
    assert_same_rows([row[:6] for row in results], expected)
    for row in results:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_detects_phrases_in_sample_documents(spark, supplied_tables):
    results = license_labels(spark, supplied_tables).collect()
    assert_detects_phrases(results, read_sample_texts(supplied_tables))
    assert any(row.labels == "gpl-3" and not row.n_base for row in results)


def test_handles_edge_cases_punctuation_and_phrase_at_end_of_long_text(spark):
    texts = [
        "CC-BY_NC; cc by cc by nc. UNDER the\nMIT license, Apache License, Version 2.0",
        "under the mit licensed écc by nc apache license version 20",
        make_random_text(Random(0), 50_000) + " cc by nc",
        "ends in cc by",
        "nc begins this",
    ]
    rows = [*make_edge_case_documents(), *enumerate(texts, 100)]
    docs = documents(spark, rows).orderBy("doc_id").coalesce(1)
    assert_detects_phrases(scan_licenses(docs, LICENSE_PHRASES).collect(), rows)


def test_counts_overlapping_and_nested_phrases(spark):
    rng = Random(6)
    phrases = {"a a": "twice", "a b a": "round", "b": "single", "c a b a c": "long"}
    rows = [(n, " ".join(rng.choices("aabbcx", k=40))) for n in range(200)]
    results = scan_licenses(documents(spark, rows), phrases, templates=[]).collect()
    assert_detects_phrases(results, rows, phrases)


def test_each_notice_matches_only_its_own_label(spark):
    rows = [
        (n, f"some words {notice.text} more")
        for n, notice in enumerate(NOTICE_TEMPLATES)
    ]
    results = sorted(scan_licenses(documents(spark, rows), LICENSE_PHRASES).collect())
    assert [(row.labels, row.score) for row in results] == [
        (notice.label, 1) for notice in NOTICE_TEMPLATES
    ]


def test_labels_later_paragraph_without_rest_of_notice(spark):
    texts = [
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
        "3. Neither the name of the University nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
        "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
        "See the GNU General Public License for more details.",
        "For more information, please refer to the above copyright notice.",
    ]
    results = sorted(
        scan_licenses(documents(spark, enumerate(texts)), LICENSE_PHRASES).collect()
    )
    assert [row.labels for row in results] == ["mit", "bsd", "gpl-2,gpl-3", ""]


def test_each_passage_is_labelled_but_scores_below_full_notice(spark):
    passages = [
        (notice.label, text)
        for notice in NOTICE_TEMPLATES
        for text in notice.text.split("\n\n")
    ]
    docs = documents(spark, enumerate(text for _, text in passages))
    results = sorted(scan_licenses(docs, {}, NOTICE_TEMPLATES).collect())
    for (label, _), row in zip(passages, results, strict=True):
        assert label in row.labels.split(",") and 0 < row.score < 1


def test_detects_edited_notice_but_not_shuffled_notice(spark):
    rng = Random(1)
    [mit_text] = [notice.text for notice in NOTICE_TEMPLATES if notice.label == "mit"]
    shuffled_text = " ".join(rng.sample(mit_text.split(), len(mit_text.split())))
    docs = documents(
        spark, enumerate([replace_random_words(rng, mit_text, 4), shuffled_text])
    )
    edited_row, shuffled_row = sorted(scan_licenses(docs, LICENSE_PHRASES).collect())
    assert (edited_row.labels, edited_row.base_labels, shuffled_row.labels) == (
        "mit",
        "",
        "",
    )
    assert 0.6 < edited_row.score < 1


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("x a b c y y e f g h", [(1, 10, "letters", False, 0.7, 0, 8)]),
        ("a b c d x c d e f", [(0, 9, "letters", False, 0.6, 0, 6)]),
        ("e f g h x a b c", []),
        ("a b c y y y y e f g h", []),
        ("a b c x a b c x a b c", []),
    ],
)
def test_matches_chain_only_in_order_and_within_max_gap(spark, text, spans):
    template = LicenseTemplate("letters", "a b c d e f g h i j", min_coverage=0.6)
    [row] = scan_licenses(
        documents(spark, [(1, text)]), {}, [template], max_gap=3
    ).collect()
    assert row.spans == spans


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, []), LICENSE_PHRASES).collect() == []


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(TOKENS, min_size=1, max_size=4), TOKENS)
def test_suffix_automaton_finds_all_common_substrings(templates, text):
    def common_suffix_length(left, right):
        return max(
            n
            for n in range(len(left) + 1)
            if left[len(left) - n :] == right[-n:] or not n
        )

    automaton = SuffixAutomaton(templates)
    for text_end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        expected = {
            (template_index, template_end): match_length
            for template_index, template in enumerate(templates)
            for template_end in range(1, len(template) + 1)
            if (
                match_length := common_suffix_length(
                    text[:text_end], template[:template_end]
                )
            )
        }
        assert automaton.places(state, length, least=1) == expected
        assert length == max(expected.values(), default=0)
