"""The quality classifier is accurate on held-out labels, which do not leak into training."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from fencerow.frames import create_small_dataframe
from fencerow.llm import quality
from fencerow.llm.boosting import GradientBoostingTrainer
from fencerow.llm.quality import (
    classify_quality,
    load_quality_model,
    save_quality_model,
    score_quality,
)
from fencerow.llm.queries import classify_documents, quality_scores, read_corpus_table
from fencerow.llm.text_statistics import STATISTICS, text_statistics
from tests.brute_force import pairwise_auc
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    supplied,
    read_sample_texts,
)

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def scores(spark, supplied_tables):
    return quality_scores(spark, supplied_tables).toPandas()


def test_predicts_held_out_labels_accurately(supplied_tables, scores):
    assert len(scores) == len(supplied(supplied_tables, "documents"))
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores.doc_id
    ]
    assert list(scores.predicted) == list(scores.score >= 0.5)
    holdout = scores[scores.held_out].merge(
        supplied(supplied_tables, "labels").to_pandas()
    )
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.9
    assert pairwise_auc(holdout.score, holdout.quality) > 0.97


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, supplied_tables, scores
):
    flipped = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels = read_corpus_table(spark, supplied_tables, "labels").withColumn(
        "quality", flipped
    )
    rescored_df = classify_documents(
        documents(spark, read_sample_texts(supplied_tables)), labels
    )
    assert sorted(rescored_df.collect()) == sorted(
        scores.itertuples(index=False, name=None)
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    labels = create_small_dataframe(
        spark, [(0, 0), (3, 1), (3, 1), (4, None), (5, 7), (None, 1)], LABEL_SCHEMA
    )
    results = classify_quality(
        documents(spark, make_edge_case_documents()), labels
    ).collect()
    assert_same_rows(
        [row[:1] for row in results], [row[:1] for row in make_edge_case_documents()]
    )
    assert all(0 < row.score < 1 for row in results)


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(0, 1)], 1), ([(0, 0)], 0)]
)
def test_single_label_predicts_its_class_and_no_labels_predict_positive(
    spark, labels, predicted
):
    docs = documents(spark, enumerate(["some text", "other text!"]))
    scored_df = classify_quality(
        docs, create_small_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert [row.predicted for row in scored_df.collect()] == [predicted] * 2


def test_empty_input_returns_no_scores(spark):
    labels = create_small_dataframe(spark, [(1, 1)], LABEL_SCHEMA)
    assert classify_quality(documents(spark, []), labels).collect() == []


def test_saved_model_round_trips_and_rejects_mismatched_features(
    spark, tmp_path, monkeypatch
):
    features = np.random.default_rng(1).uniform(size=(500, len(STATISTICS)))
    model = GradientBoostingTrainer().fit(
        features, (features[:, :5].sum(axis=1) > 2.5).astype(float)
    )
    save_quality_model(spark, model, str(tmp_path))
    statistics_df = text_statistics(documents(spark, make_edge_case_documents()))
    expected = score_quality(statistics_df, model).collect()
    assert len({row.score for row in expected}) > 1
    loaded_model = load_quality_model(spark, str(tmp_path))
    assert_same_rows(score_quality(statistics_df, loaded_model).collect(), expected)

    monkeypatch.setattr(quality, "STATISTICS", list(STATISTICS)[::-1])
    with pytest.raises(ValueError, match="other statistics"):
        load_quality_model(spark, str(tmp_path))


def test_statistics_are_computed_over_full_text(spark):
    rows = [
        (0, None),
        (1, "Go go go go.\n42 NOW!\n\n42 NOW!"),
        (2, "a " * 50_000 + "#"),
    ]
    empty_stats, short_stats, long_stats = (
        dict(zip(STATISTICS, row.statistics, strict=True))
        for row in sorted(text_statistics(documents(spark, rows)).collect())
    )
    expected = {
        "size": 29,
        "digit_bytes": 4 / 29,
        "word_count": 8,
        "letterless_words": 2 / 8,
        "upper_case_words": 2 / 8,
        "repeated_words": 3 / 8,
        "repeated_pair_words": 1 / 8,
        "line_count": 3,
        "repeated_lines": 1 / 3,
    }
    assert {name: short_stats[name] for name in expected} == pytest.approx(expected)
    assert set(empty_stats.values()) == {0} and long_stats["symbol_bytes"] > 0


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (features[:, 0] > 0.3) != (features[:, 2] > -0.5)
    model = GradientBoostingTrainer().fit(features[:2000], labels[:2000].astype(float))
    probabilities = model.probabilities(features[2000:])
    assert ((probabilities >= 0.5) == labels[2000:]).mean() > 0.97

    def get_leaf_value(tree, row):
        node = 0
        while node < model.features.shape[1]:
            node = (
                2 * node
                + 1
                + (row[model.features[tree, node]] > model.thresholds[tree, node])
            )
        return model.leaves[tree, node - model.features.shape[1]]

    for row, probability in zip(features[2000:2020], probabilities):
        margin = model.prior + sum(
            get_leaf_value(tree, row) for tree in range(len(model.leaves))
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))
