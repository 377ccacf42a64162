"""Test embedding clusters against brute force, including recall at the similarity threshold."""

import math

import numpy as np
import pytest

from fencerow.frames import create_small_dataframe
from fencerow.llm import embeddings, tables
from fencerow.llm.binary_codes import fit_coder, learn_rotation, normalize_rows
from fencerow.llm.embeddings import EmbeddingDedup
from fencerow.llm.hamming_tables import cut_into_tiles
from fencerow.llm.queries import embedding_duplicates
from tests.llm.corpus import (
    reference_connected_components,
    supplied,
    with_clashing_columns,
)


def classes(spark, rows, **settings):
    df = with_clashing_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )
    return sorted(EmbeddingDedup(**settings).classes(df.repartition(3)).collect())


def brute_force_clusters(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    components = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    return sorted(
        (n, degree, components[n], components[n] == n)
        for n, degree in zip(ids, adjacency.sum(axis=1))
    )


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_sample_embeddings_match_brute_force(spark, supplied_tables):
    table = supplied(supplied_tables, "embeddings").to_pydict()
    expected = brute_force_clusters(table["vec_id"], np.array(table["embedding"]))
    assert sorted(embedding_duplicates(spark, supplied_tables).collect()) == expected


@pytest.mark.parametrize(("width", "shift"), [(64, 0), (64, 1), (200, 0.3), (6, 0)])
def test_high_recall_just_above_threshold_and_no_matches_below(spark, width, shift):
    rng = np.random.default_rng(width)
    anchors = normalize_rows(rng.normal(size=(400, width)) + shift)
    vectors = np.vstack(
        [
            anchors,
            make_vectors_at_cosine(anchors, 0.901, rng),
            make_vectors_at_cosine(anchors, 0.899, rng),
        ]
    )
    actual = classes(spark, enumerate(vectors.tolist()))
    expected_degrees = np.array(
        [row[1] for row in brute_force_clusters(range(len(vectors)), vectors)]
    )
    actual_degrees = np.array([row.n_links for row in actual])
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.95 * expected_degrees.sum() >= 0.95 * 800


def test_finds_all_matches_in_dense_cluster_and_chain(spark, many_partitions):
    rng = np.random.default_rng(5)
    base_vectors = normalize_rows(rng.normal(size=(200, 32)))
    cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 100, axis=0), 0.99, rng
    )
    chain = [base_vectors[1:2]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(chain[-1], 0.94, rng))
    vectors = np.vstack([base_vectors, cluster, cluster[:20], 3 * cluster[:5], *chain])
    ids = (rng.permutation(len(vectors)) - 50).tolist()
    actual = classes(spark, zip(ids, vectors.tolist()), block_rows=16, recall=1.0)
    assert actual == brute_force_clusters(ids, vectors)


def test_dense_clusters_avoid_all_pairs_comparison(spark, monkeypatch):
    rng, rows_per_entry = np.random.default_rng(6), []
    base_vectors = normalize_rows(rng.normal(size=(300, 32)))
    near_duplicates = make_vectors_at_cosine(
        np.repeat(base_vectors[:2], [1500, 600], axis=0), 0.997, rng
    )
    vectors = np.vstack([base_vectors, near_duplicates, near_duplicates[:30]])

    def spy_cut_into_tiles(codes, cliques, block_rows):
        tiles = cut_into_tiles(codes, cliques, block_rows)
        rows_per_entry.append(
            tiles.count() / codes.selectExpr("sum(size(code))").first()[0]
        )
        return tiles

    monkeypatch.setattr(embeddings, "cut_into_tiles", spy_cut_into_tiles)
    actual = classes(spark, enumerate(vectors.tolist()), block_rows=32)
    assert actual == brute_force_clusters(range(len(vectors)), vectors)
    assert max(rows_per_entry) < 1.5


def test_vectors_at_cluster_boundary_match_brute_force(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    # On an arc, the distance bound is tight for two vectors on opposite sides of a pivot.
    angles = np.random.default_rng(7).normal(scale=0.3, size=400)
    vectors = np.column_stack(
        [np.cos(angles), np.sin(angles), np.zeros((len(angles), 6))]
    )
    actual = classes(spark, enumerate(vectors.tolist()), block_rows=32, recall=1.0)
    assert actual == brute_force_clusters(range(len(vectors)), vectors)


def test_invalid_vectors_have_no_matches(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [-1.0, -1.0],
        [2.0],
        [3.0],
        [1.0] * 3,
    ]
    rows = [*enumerate(invalid + valid), (12, valid[0]), (None, valid[0])]
    expected = (
        [(0, n) for n in range(12)]
        + [(2, 12)] * 3
        + [(0, 15), (1, 16), (1, 16), (0, 18)]
    )
    assert [(row.n_links, row.component_id) for row in classes(spark, rows)] == expected


def test_empty_input_returns_no_rows(spark):
    assert classes(spark, []) == []


def test_learned_rotation_has_lower_quantisation_loss_than_random():
    rng = np.random.default_rng(0)
    baseline, true_rotation = (
        np.linalg.qr(rng.normal(size=(8, 8)))[0] for _ in range(2)
    )
    points = (
        rng.choice([-1, 1], (2000, 8)) + 0.2 * rng.normal(size=(2000, 8))
    ) @ true_rotation

    def loss(rotation):
        return np.mean((np.abs(points @ rotation) - 1) ** 2)

    learned = learn_rotation(points, rng)
    assert learned @ learned.T == pytest.approx(np.eye(8)) and loss(
        learned
    ) < 0.8 * loss(baseline)


def test_bits_are_balanced_for_vectors_far_from_the_origin():
    vectors = np.random.default_rng(0).normal(size=(2000, 32)) + 1
    keys = fit_coder(vectors, key_bits=8, threshold=0.9, recall=0.9).keys(vectors)
    assert (keys[:, :, None] >> np.arange(8) & 1).mean(axis=0) == pytest.approx(
        0.5, abs=0.1
    )
