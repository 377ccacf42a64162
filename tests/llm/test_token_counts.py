"""Token counts match the encoding lengths from the tokenizers library."""

import json
from random import Random

import pytest
from tokenizers import Tokenizer

from fencerow.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_counts
from fencerow.llm.token_counts import count_tokens, merged_length
from fencerow.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, resolve_tokenizer_path
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.corpus import documents, make_edge_case_documents, read_sample_texts

# Combinations of these fragments cover every branch of the pre-tokenizer regex.
FRAGMENTS = [
    *[" ", " ", " ", "\n", "\t", "\r\n", "\u00a0", "\u2003", "\x1c", "\x85", "\0"],
    *["the", "ing", "aaa", "A", "é", "漢", "\U0001f600", "\u0301", "12", "½"],
    *["'", "'s", "'ll", "'S", ".", "!!", "<|endoftext|>", "<|", "|>"],
]


def reference_token_counts(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))
    for doc_id, text in rows:
        count = len(tokenizer.encode(text or "", add_special_tokens=False))
        yield doc_id, len((text or "").encode()), count, count > 512


def collect_token_counts(spark, rows):
    return count_tokens(
        documents(spark, rows), resolve_tokenizer_path(COUNTING_TOKENIZER)
    ).collect()


def test_counts_sample_document_tokens_without_shuffle(spark, supplied_tables):
    counts_df = token_counts(spark, supplied_tables)
    assert "Exchange" not in get_query_plan(counts_df)
    assert_same_rows(
        counts_df.collect(), reference_token_counts(read_sample_texts(supplied_tables))
    )


def test_counts_match_reference_for_edge_cases_and_random_texts(spark):
    rng = Random(2)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate([" a" * 512, " a" * 513, *random_texts], 100),
    ]
    assert_same_rows(collect_token_counts(spark, rows), reference_token_counts(rows))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert collect_token_counts(spark, rows) == [(1, 0, 0, False)] * len(rows)


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert merged_length({("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}, "abc") == 2
    assert merged_length({("a", "a"): 0, ("aa", "a"): 1}, "aaa") == 1
    assert merged_length({("a", "a"): 0, ("a", "aa"): 1}, "aaa") == 2


def test_supports_legacy_string_merge_format(spark, tmp_path):
    config = json.loads(
        Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER)).to_str()
    )
    config["model"]["merges"] = [" ".join(pair) for pair in config["model"]["merges"]]
    (tmp_path / "older.json").write_text(json.dumps(config))
    rows = [(1, "Some ordinary words.")]
    counts_df = count_tokens(
        documents(spark, rows), resolve_tokenizer_path("older.json", str(tmp_path))
    )
    assert counts_df.collect() == list(reference_token_counts(rows))


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError, match="only byte-level BPE"):
        count_tokens(documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER))


def test_missing_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(RuntimeError, match=TOKENIZER_DIR_ENV_VAR):
        resolve_tokenizer_path(COUNTING_TOKENIZER)
