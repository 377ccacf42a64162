"""Source mixing meets its targets using whole documents, and allocation is a min-cost max flow."""

import math
from collections import Counter
from itertools import cycle, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fencerow.frames import create_small_dataframe
from fencerow.llm import mixing
from fencerow.llm.mixing import mix_sources
from fencerow.llm.queries import source_mix
from fencerow.llm.quotas import STEPS_PER_PASS, allocate_quotas, allocate_words
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    largest_task_share,
    make_edge_case_documents,
    supplied,
    with_clashing_columns,
    words_of,
)

SCHEMA = "doc_id long, text string, source string"


def compute_redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(names, cycle([1, 2, 3])))
    capped = {}
    while True:
        rate = (sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = [
            name for name, weight in weights.items() if rate * weight > 3 * sizes[name]
        ]
        if not over_cap:
            return capped | {name: rate * weight for name, weight in weights.items()}
        for name in over_cap:
            capped[name] = 3.0 * sizes[name]
            del weights[name]


def assert_valid_mixture(mixed_rows, rows, tolerance):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = compute_redistributed_targets(sizes)
    expected = [
        (n, len(words_of(text)), sizes[name], targets[name]) for n, text, name in rows
    ]
    assert_same_rows([row[:4] for row in mixed_rows], expected)
    for row in mixed_rows:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, rel=tolerance)


def test_sample_documents_meet_source_targets(spark, supplied_tables):
    table = supplied(supplied_tables, "documents").to_pydict()
    rows = list(zip(table["doc_id"], table["text"], table["source"]))
    assert_valid_mixture(
        source_mix(spark, supplied_tables).collect(), rows, tolerance=0.02
    )


def test_handles_edge_case_rows_and_capped_null_and_empty_sources(spark, tmp_path):
    rng = Random(8)
    sources = ["hot", "hot", "B", "\uff5e", "\U0001f600", None]
    rows = [
        (100 + n, "w " * rng.randrange(400), rng.choice(sources)) for n in range(3000)
    ]
    rows += [(*row, "hot") for row in make_edge_case_documents()] + [
        (-1, "a b", "tiny"),
        (-2, None, ""),
    ]
    with_clashing_columns(create_small_dataframe(spark, rows, SCHEMA)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_valid_mixture(
        source_mix(spark, str(tmp_path)).collect(), rows, tolerance=0.001
    )


def test_mix_is_deterministic_per_seed_and_hot_source_causes_no_skew(
    spark, many_partitions
):
    columns = [
        "id AS doc_id",
        "'tied in size' AS text",
        "if(id < 9000, 'a', 'b') AS source",
    ]

    def run_mix(num_partitions, seed):
        docs = spark.range(0, 10_000, 1, num_partitions).selectExpr(*columns)
        return mix_sources(docs, {"a": 3, "b": 1}, seed=seed).documents

    mixed_df = run_mix(1, seed=0)
    assert largest_task_share(mixed_df) < 1 / 3
    assert (
        sorted(run_mix(7, 0).collect())
        == sorted(mixed_df.collect())
        != sorted(run_mix(1, 1).collect())
    )


def test_heavily_duplicated_row_causes_no_skew_and_meets_target(spark, many_partitions):
    columns = [
        "if(id < 900, id, null) AS doc_id",
        "'a b' AS text",
        "string(id DIV 9000) AS source",
    ]

    def run_mix(num_partitions):
        docs = spark.range(0, 10_000, 1, num_partitions).selectExpr(*columns)
        return mix_sources(docs, {"0": 3, "1": 1}).documents

    def count_outcomes(df):
        return Counter((row.doc_id, *row.sources, row.taken) for row in df.collect())

    mixed_df = run_mix(1)
    assert largest_task_share(mixed_df) < 1 / 3
    assert count_outcomes(mixed_df) == count_outcomes(run_mix(7))
    totals_df = mixed_df.groupBy("sources").agg(count("*"), F.sum("taken"))
    assert sorted(totals_df.collect()) == [(["0"], 9000, 15_000), (["1"], 1000, 5000)]


def test_multi_source_documents_are_allocated_to_avoid_upsampling(spark):
    memberships = [["web"]] * 40 + [["web", "books"], ["books", "web", "web"]] * 10
    memberships += [["books"]] * 20 + [None, [], ["unweighted"], ["unweighted"]] * 20
    rows = [(n, "five words in each text", tags) for n, tags in enumerate(memberships)]
    docs = create_small_dataframe(
        spark, rows, "doc_id long, text string, tags array<string>"
    )
    mix = mix_sources(docs, {"web": 1, "books": 1}, col("tags"), budget_share=0.5)
    assert [row.copies for row in sorted(mix.documents.collect())] == [1] * 80 + [
        0
    ] * 80
    expected = [
        ("books", 200, 200, 200),
        ("unweighted", 200, 0, 0),
        ("web", 300, 200, 200),
    ]
    assert sorted(mix.sources.collect()) == expected


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(create_small_dataframe(spark, [], SCHEMA), {"a": 1})
    assert mix.documents.collect() == mix.sources.collect() == []


@pytest.mark.parametrize("bound", ["MAX_PATTERNS", "MAX_PATTERN_BYTES"])
def test_rejects_too_many_source_patterns(spark, monkeypatch, bound):
    monkeypatch.setattr(mixing, bound, 2)
    with pytest.raises(ValueError, match="group the sources"):
        mix_sources(
            create_small_dataframe(spark, [(n, "a", str(n)) for n in range(3)], SCHEMA),
            {},
        )


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    targets = allocate_quotas(
        {"a": 1, "b": 12, "c": 87}, dict.fromkeys("abc", 1), 100, 3
    )
    assert targets == {"a": 3, "b": 36, "c": 61}


@pytest.mark.parametrize("seed", range(25))
def test_allocation_matches_brute_force_min_cost_max_flow(seed):
    rng = Random(seed)
    patterns = rng.sample(["a", "b", "c", "ab", "bc", "ac", "abc"], 4)
    sizes = {tuple(pattern): rng.choice([1, 2, 4]) for pattern in patterns}
    quotas = {source: rng.randrange(7) for source in "abc"}

    def score(allocation):
        costs = [
            math.ceil(word * STEPS_PER_PASS / size)
            for words, size in zip(allocation, sizes.values())
            for word in range(1, words + 1)
        ]
        return sum(allocation), -sum(costs)

    def is_feasible(allocation):
        return all(
            sum(
                words
                for words, pattern in zip(allocation, sizes)
                if set(pattern) <= set(subset)
            )
            <= sum(quotas[source] for source in subset)
            for subset in ["a", "b", "c", "ab", "bc", "ac", "abc"]
        )

    flow = allocate_words(sizes, quotas, max_repeats=2)
    for source, quota in quotas.items():
        allocated = [words.get(source, 0) for words in flow.values()]
        assert min(allocated) >= 0 and sum(allocated) <= quota
    feasible = filter(
        is_feasible, product(*[range(2 * size + 1) for size in sizes.values()])
    )
    assert score([sum(words.values()) for words in flow.values()]) == max(
        map(score, feasible)
    )
