"""Each stage of the corpus pipeline processes the full output of the previous stage."""

import struct
import zlib
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

import corpus_pipeline
from fencerow.frames import create_small_dataframe
from fencerow.llm.queries import PACKING_TOKENIZER
from fencerow.sources.store import read_stored_table, replace_table
from tests.llm.corpus import (
    replace_random_words,
    make_edge_case_documents,
    make_random_text,
    supplied,
    with_clashing_columns,
    words_of,
)
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.test_packing import assert_valid_packing, tokenize_rows

SCHEMA = "doc_id long, text string, source string"


def test_each_stage_processes_previous_stage_output(spark, supplied_tables, tmp_path):
    packed = corpus_pipeline.run(spark, supplied_tables, str(tmp_path)).collect()
    raw = supplied(supplied_tables, "documents")
    filtered, exact_deduped, near_deduped, mixed = stage_outputs = [
        read_stored_table(spark, f"{tmp_path}/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert (
        set(zip(*raw.to_pydict().values()))
        > set(filtered)
        > set(exact_deduped)
        > set(near_deduped)
        > set(mixed)
    )
    assert all(list(rows[0].asDict()) == raw.column_names for rows in stage_outputs)

    labels = supplied(supplied_tables, "labels").to_pandas()
    pass_rate = (
        labels.doc_id.isin([row.doc_id for row in filtered])
        .groupby(labels.quality)
        .mean()
    )
    assert pass_rate[0] < 0.05 and pass_rate[1] > 0.99
    assert len(exact_deduped) == len(
        {b"".join(row.text.encode().split()) for row in filtered}
    )
    clusters = brute_force_clusters([row[:2] for row in exact_deduped])
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        {row[2] for row in clusters}
    )
    words_in, words_out = (
        sum(len(words_of(row.text)) for row in rows) for rows in (near_deduped, mixed)
    )
    assert words_out == pytest.approx(words_in, rel=0.01) and max(
        Counter(mixed).values()
    ) in (2, 3)
    assert_valid_packing(packed, [row[:2] for row in mixed])


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_does_not_modify_edge_case_rows_or_clashing_columns(
    spark, supplied_tables, stage
):
    rows = [(*row, None) for row in make_edge_case_documents()]
    docs = with_clashing_columns(create_small_dataframe(spark, rows, SCHEMA))
    result_df = stage(spark, docs, supplied_tables)
    assert result_df.dtypes == docs.dtypes
    actual = result_df.collect()
    assert set(actual) <= {row for row in docs.collect() if row.doc_id is not None}
    assert 0 < len(actual) == len(set(actual))


def test_removes_duplicates_and_keeps_partially_overlapping_documents(spark, tmp_path):
    rng = Random(4)
    text = make_random_text(rng, 300)
    passage = make_random_text(rng, 60)
    texts = [text, text + "\n", replace_random_words(rng, text, 2), None, ""]
    texts += [f"{passage} {make_random_text(rng, 40)}" for _ in range(2)]
    docs = create_small_dataframe(
        spark, [(n, text, "web") for n, text in enumerate(texts)], SCHEMA
    )
    exact_deduped_df = corpus_pipeline.drop_exact_copies(spark, docs, str(tmp_path))
    assert sorted(row.doc_id for row in exact_deduped_df.collect()) == [1, 2, 3, 5, 6]
    near_deduped_df = corpus_pipeline.drop_near_copies(
        spark, exact_deduped_df, str(tmp_path)
    )
    assert sorted(row.doc_id for row in near_deduped_df.collect()) == [1, 3, 5, 6]


def test_packing_stage_preserves_all_token_ids(spark, tmp_path):
    rows = [(1, make_random_text(Random(5), 3000)), (2, "a short text"), (3, None)]
    docs = create_small_dataframe(spark, [(*row, None) for row in rows], SCHEMA)
    packed_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).orderBy(
        "doc_id", "piece"
    )
    actual = [(row.doc_id, token) for row in packed_df.collect() for token in row.ids]
    assert actual == [
        (n, token) for n, ids in tokenize_rows(rows, PACKING_TOKENIZER) for token in ids
    ]


def test_training_sequences_match_packing_layout(spark, tmp_path):
    rows = [(*row, None) for row in make_edge_case_documents()]
    mixed_df = replace_table(
        create_small_dataframe(spark, rows, SCHEMA), f"{tmp_path}/source_mixing"
    )
    layout_df = corpus_pipeline.pack_sequences(spark, mixed_df, str(tmp_path))
    replace_table(layout_df, f"{tmp_path}/best_fit_packing")
    piece_counts = Counter()
    for row in corpus_pipeline.store_training_sequences(spark, str(tmp_path)).collect():
        for doc_id, (start, stop) in zip(
            row.doc_ids, pairwise([*row.offsets, len(row.ids)])
        ):
            checksum = zlib.crc32(
                struct.pack(f"<{stop - start}I", *row.ids[start:stop])
            )
            piece_counts[row.sequence_id, start, doc_id, checksum] += 1
    expected = layout_df.select(
        "sequence_id", "offset", "doc_id", "ids_crc32"
    ).collect()
    assert piece_counts == Counter(map(tuple, expected))


def test_empty_input_returns_no_sequences(spark, tmp_path):
    create_small_dataframe(spark, [], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_small_dataframe(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
