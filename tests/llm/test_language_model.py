"""Test the suffix tree language model.

Scores must match a reference implementation and beat a unigram baseline on held-out texts, and
next-token probabilities must sum to one.
"""

import math
import struct
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fencerow.frames import create_small_dataframe
from fencerow.llm import language_model, suffix_tree
from fencerow.llm.gains import sum_gains
from fencerow.llm.keyed_tokens import SortedKeyIndex, split_tokens
from fencerow.llm.language_model import (
    END,
    SuffixTreeLearner,
    SuffixTreeModel,
    _count_ngrams,
)
from fencerow.llm.queries import language_model_scores
from fencerow.llm.suffix_tree import ngram_keys, word_keys
from fencerow.session import get_shared_folder
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    read_sample_texts,
    words_of,
)


def tokens_of(text):
    return (*words_of(text), END)


def reference_base_metrics(text, counts):
    tokens = tokens_of(text)
    denominator = counts.total() + len(counts) + 1
    base_score = sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), base_score


def build_reference_scorer(texts, learner):
    """Build a pure-Python scorer that recursively backs off from each context to its suffix."""
    ngram_counts = Counter(
        tokens[start : start + length]
        for tokens in map(tokens_of, texts)
        for length in range(1, learner.depth + 2)
        for start in range(len(tokens) - length + 1)
    )
    unigram_counts = [count for ngram, count in ngram_counts.items() if len(ngram) == 1]
    successors = defaultdict(list)
    for ngram, count in ngram_counts.items():
        if len(ngram) > 1 and count >= learner.min_count:
            successors[ngram[:-1]].append(ngram[-1])

    def residual_mass(context, next_words):
        return 1 - sum(probability(context, word) for word in next_words)

    def probability(context, word):
        if not context:
            return (ngram_counts[word,] + 1) / (
                sum(unigram_counts) + len(unigram_counts) + 1
            )
        backoff_prob = probability(context[1:], word)
        next_words = successors.get(context, [])
        if word not in next_words:
            return (
                backoff_prob
                * residual_mass(context, next_words)
                / residual_mass(context[1:], next_words)
            )
        count = ngram_counts[(*context, word)] - learner.discount
        return (count + learner.prior * backoff_prob) / (
            ngram_counts[context] + learner.prior
        )

    states = {()}
    for context, next_words in successors.items():
        context_probs, backoff_probs = (
            [
                residual_mass(suffix, next_words),
                *(probability(suffix, word) for word in next_words),
            ]
            for suffix in (context, context[1:])
        )
        kl_divergence = sum(
            p * math.log(p / q) for p, q in zip(context_probs, backoff_probs)
        )
        if ngram_counts[context] * kl_divergence >= learner.min_divergence * len(
            next_words
        ):
            states.update(context[start:] for start in range(len(context)))

    def score(text):
        tokens, log_prob = tokens_of(text), 0
        for pos, word in enumerate(tokens):
            contexts = [tokens[max(pos - n, 0) : pos] for n in range(learner.depth + 1)]
            log_prob += math.log10(
                probability(max(states.intersection(contexts), key=len), word)
            )
        return log_prob

    return score


def make_patterned_texts(n_texts, seed):
    """Generate texts where the word after 'b' depends on the word before 'b'; 'x' has no signal."""
    rng = Random(seed)
    phrases = ["a b c", "d b e", "x", "y", "z"]
    return [" ".join([*rng.choices(phrases, k=20), f"rare{n}"]) for n in range(n_texts)]


@pytest.fixture(scope="module")
def model(spark):
    return SuffixTreeLearner().fit(
        documents(spark, enumerate(make_patterned_texts(60, seed=0)))
    )


def test_sample_document_scores_beat_exact_unigram_baseline(spark, supplied_tables):
    rows = read_sample_texts(supplied_tables)
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id, _ in rows}
    counts = Counter(
        token for n, text in rows if not held_out[n] for token in tokens_of(text)
    )
    expected = [
        (n, held_out[n], counts.total(), *reference_base_metrics(text, counts))
        for n, text in rows
    ]
    scored = language_model_scores(spark, supplied_tables).toPandas()
    baseline = scored[
        ["doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"]
    ]
    assert_same_rows(baseline.itertuples(index=False), expected)
    eval_set = scored[scored.held_out]
    assert (scored.score < 0).all() and (
        eval_set.score > eval_set.base_score
    ).mean() > 0.9


def test_scores_match_reference_implementation(spark, model):
    score = build_reference_scorer(
        make_patterned_texts(60, seed=0), SuffixTreeLearner()
    )
    texts = [
        *make_patterned_texts(5, seed=1),
        "A b e d b c b b unseen c",
        "b",
        "rare3 rare3",
    ]
    rows = [*make_edge_case_documents(), *enumerate(texts, 100)]
    scored = model.score(documents(spark, rows)).select("doc_id", "score").collect()
    assert_same_rows(scored, [(doc_id, score(text)) for doc_id, text in rows])


@pytest.mark.parametrize("hot", [0, 5, 60])
def test_scores_are_independent_of_broadcast_size(spark, model, many_partitions, hot):
    score = build_reference_scorer(
        make_patterned_texts(60, seed=0), SuffixTreeLearner()
    )
    rows = [
        *make_edge_case_documents(),
        *enumerate(make_patterned_texts(5, seed=1), 100),
    ]
    scored = model.score(documents(spark, rows), hot_words=hot, hot_grams=hot)
    expected = [(doc_id, score(text)) for doc_id, text in rows]
    assert_same_rows(scored.select("doc_id", "score").collect(), expected)


def test_scoring_does_not_explode_ngrams(spark, model):
    plan = get_query_plan(
        model.score(documents(spark, [(1, "a b c")]), hot_words=0, hot_grams=0)
    )
    assert "explode(rare_words" in plan and "explode(rare_grams" not in plan


def test_rare_ngram_scratch_files_are_deleted_before_word_join(spark, model):
    scratch_dir = Path(get_shared_folder(spark), "fencerow-scratch")
    files_before = set(scratch_dir.rglob("*.parquet"))
    model.score(documents(spark, [(1, "a b c")]), hot_words=0, hot_grams=0)
    new_files = set(scratch_dir.rglob("*.parquet")) - files_before
    columns = {name for file in new_files for name in pq.read_schema(file).names}
    assert "rare_words" in columns and "rare_grams" not in columns


def test_only_one_slice_of_rare_ngrams_is_on_disk_at_a_time(spark, model, monkeypatch):
    scratch_dir = Path(get_shared_folder(spark), "fencerow-scratch")
    on_disk_sizes = []
    files_before = set(scratch_dir.rglob("*.parquet"))

    def spy_sum_gains(rows, gains):
        tables = map(pq.read_table, set(scratch_dir.rglob("*.parquet")) - files_before)
        columns = [
            table["rare_grams"]
            for table in tables
            if "rare_grams" in table.column_names
        ]
        on_disk_sizes.append(
            sum(len(keys) for column in columns for keys in column.to_pylist())
        )
        return sum_gains(rows, gains)

    texts = make_patterned_texts(90, seed=1)
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), (None, None), (90, "")]
    monkeypatch.setattr(
        language_model, "SLICE_BYTES", len("".join(texts)) // 2, raising=False
    )
    monkeypatch.setattr(language_model, "sum_gains", spy_sum_gains)
    scored = model.score(documents(spark, rows), hot_words=0, hot_grams=0)
    assert 0 < max(on_disk_sizes) < sum(on_disk_sizes) / 2
    score = build_reference_scorer(
        make_patterned_texts(60, seed=0), SuffixTreeLearner()
    )
    expected = [(doc_id, score(text)) for doc_id, text in rows]
    assert_same_rows(scored.select("doc_id", "score").collect(), expected)


@pytest.mark.parametrize("cells", [1, suffix_tree.MAX_FILTER_CELLS])
def test_ngram_counts_are_shuffled_one_slice_at_a_time(spark, monkeypatch, cells):
    shuffle_sizes = []
    original_by_shard = language_model.by_shard

    def spy_by_shard(df):
        if "contexts" in df.columns:
            shuffle_sizes.append(
                df.selectExpr("nvl(sum(length(contexts)), 0) div 8").first()[0]
            )
        return original_by_shard(df)

    rng = Random(5)
    learner = SuffixTreeLearner(depth=2)
    words = [f"w{n}" for n in range(200)]
    texts = [
        *(" ".join(rng.choices(words, k=100)) for _ in range(40)),
        *make_patterned_texts(9, 0),
    ]
    monkeypatch.setattr(suffix_tree, "MAX_FILTER_CELLS", cells)
    monkeypatch.setattr(language_model, "SLICE_GRAMS", 100, raising=False)
    monkeypatch.setattr(language_model, "by_shard", spy_by_shard)
    docs = documents(spark, enumerate(texts))
    fitted_model = learner.fit(docs)
    assert 0 < max(shuffle_sizes) < 0.6 * fitted_model.n_tokens
    score = build_reference_scorer(texts, learner)
    expected = [(n, score(text)) for n, text in enumerate(texts)]
    assert_same_rows(
        fitted_model.score(docs).select("doc_id", "score").collect(), expected
    )


def test_gains_are_summed_over_all_slices_and_shards(spark, many_partitions):
    rng = Random(7)
    keys = [rng.getrandbits(64) - 2**63 for _ in range(300)]
    gains = {key: rng.uniform(-1, 1) for key in keys[:200]}
    key_lists = [
        [],
        keys[200:],
        keys[:1] * 500,
        *(rng.choices(keys, k=60) for _ in range(40)),
    ]
    rows = [
        (n << 33, struct.pack(f"={len(row_keys)}q", *row_keys))
        for n, row_keys in enumerate(key_lists)
    ]
    totals_df = sum_gains(
        create_small_dataframe(spark, rows, "row_no long, keys binary"),
        create_small_dataframe(spark, gains.items(), "key long, gain double"),
        per_shard=50,
    )
    expected = [
        (n << 33, sum(gains.get(key, 0) for key in row_keys))
        for n, row_keys in enumerate(key_lists)
    ]
    assert_same_rows(totals_df.collect(), expected[2:])


def test_rare_phrases_and_long_words_are_learned_from_millions_of_tokens(spark):
    phrases = ["one rare phrase here", f"{'é' * 70} follows"]
    filler_df = spark.range(4200).selectExpr(
        "id AS doc_id", "repeat('x y ', 500) AS text"
    )
    rare_df = documents(spark, enumerate(phrases * 4)).select("doc_id", "text")
    fitted_model = SuffixTreeLearner().fit(filler_df.unionByName(rare_df))
    score = build_reference_scorer(
        ["x y " * 500] * 4200 + phrases * 4, SuffixTreeLearner()
    )
    scored = fitted_model.score(documents(spark, enumerate(phrases))).select(
        "doc_id", "score"
    )
    assert_same_rows(
        scored.collect(), [(n, score(text)) for n, text in enumerate(phrases)]
    )


def test_arrow_batches_sent_to_python_are_bounded_in_size(spark):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 8 * 2**20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    docs = spark.range(0, 3000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('x', 4000) AS text"
    )
    docs = docs.mapInArrow(check_batch_sizes, docs.schema)
    scored = SuffixTreeLearner(depth=1).fit(docs).score(docs)
    assert scored.groupBy("n_tokens", "n_known").count().collect() == [(2, 2, 3000)]


@pytest.mark.parametrize("length", [2, 3, 4])
def test_large_batch_ngram_counts_are_exact_with_bounded_memory(length):
    texts = ["", *make_patterned_texts(6000, seed=3), "x y " * 20_000, "z"]
    ngram_counts = Counter(
        ngram
        for tokens in map(tokens_of, texts)
        for ngram in zip(*(tokens[start:] for start in range(length)))
    )
    expected = []
    for ngram, count in ngram_counts.items():
        keys = word_keys(pa.array(ngram))
        while len(keys) > 2:
            keys = ngram_keys(keys[:-1], keys[1:])
        expected.append((*keys, count))

    batch = pa.array(texts)
    saturated_filters = [np.array([-1])] * (length - 1)
    tracemalloc.start()
    try:
        actual = _count_ngrams(batch, saturated_filters)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sorted(zip(*actual)) == sorted(expected)
    assert peak_bytes < 56 * ngram_counts.total()


def test_word_keys_match_spark_xxhash64_for_any_length(spark):
    rng = Random(2)
    words = [
        "".join(rng.choices(alphabet, k=n))
        for n in range(70)
        for alphabet in ("ab\0", "aé語")
    ]
    words_df = create_small_dataframe(spark, [(word,) for word in words], "word string")
    expected = dict(words_df.selectExpr("word", "xxhash64(word)").collect())
    assert dict(zip(words, word_keys(pa.array(words)))) == expected


@pytest.mark.parametrize(
    "texts", [[""], ["A\tb\x0bc\x1cd\r\n", " ", "", "É\xa0x \0", "y" * 99]]
)
def test_tokens_are_split_on_ascii_whitespace_only(texts):
    tokens = split_tokens(pa.array(["left out", *texts])[1:])
    expected = [(n, token) for n, text in enumerate(texts) for token in tokens_of(text)]
    assert list(zip(tokens.rows(), tokens.words().to_pylist())) == expected
    assert tokens.keys().tolist() == word_keys(tokens.words()).tolist()


@pytest.mark.parametrize("size", [0, 1, 3, 500])
def test_sorted_key_index_finds_exactly_the_indexed_keys(size):
    rng = Random(4)
    keys = [
        0,
        2**63 - 1,
        -(2**63),
        -1,
        1,
        *(rng.getrandbits(64) - 2**63 for _ in range(900)),
    ]
    indexed_keys = sorted(keys[:size])
    actual = SortedKeyIndex(np.array(indexed_keys, np.int64)).find(np.array(keys))
    assert actual.tolist() == [
        indexed_keys.index(key) if key in indexed_keys else -1 for key in keys
    ]


def test_load_restores_latest_saved_model(spark, model, tmp_path):
    docs = documents(
        spark, enumerate([*make_patterned_texts(5, seed=2), None, "unseen"])
    )
    for fitted_model in (SuffixTreeLearner().fit(documents(spark, [])), model):
        fitted_model.save(str(tmp_path))
        loaded_model = SuffixTreeModel.load(spark, str(tmp_path))
        assert_same_rows(
            loaded_model.score(docs).collect(), fitted_model.score(docs).collect()
        )


def test_uses_longer_context_only_when_informative(spark, model):
    likely, unlikely = sorted(
        model.score(documents(spark, enumerate(["a b c", "a b e"]))).collect()
    )
    assert likely.score > unlikely.score + 1
    is_state = model.tree.where("length = 2").toPandas().is_state
    assert 0 < is_state.sum() < len(is_state) / 2


@pytest.mark.parametrize("context", ["x a b", "c d b", "b b b", "e x y"])
def test_next_token_probabilities_sum_to_one(model, context):
    tree = model.tree.toPandas().set_index("key")
    total = 0
    for word, count in [*model.vocabulary.collect(), ("unseen", 0)]:
        keys = word_keys(pa.array([*context.split(), word]))
        lift = 0
        while len(keys) > 1:
            state = keys[-2]
            keys = ngram_keys(keys[:-1], keys[1:])
            lift += tree.back_off.get(state, 0) + tree.lift.get(keys[-1], 0)
        total += 10**lift * (count + 1) / (model.n_tokens + model.n_words + 1)
    assert total == pytest.approx(1)


@pytest.mark.parametrize(
    "training", [make_edge_case_documents(), [(1, "all words differ")], []]
)
def test_handles_edge_case_sparse_or_empty_training_data(spark, training):
    counts = Counter(token for _, text in training for token in tokens_of(text))
    fitted_model = SuffixTreeLearner().fit(documents(spark, training))
    scored = fitted_model.score(documents(spark, make_edge_case_documents())).collect()
    expected = [
        (doc_id, *reference_base_metrics(text, counts))
        for doc_id, text in make_edge_case_documents()
    ]
    assert_same_rows([row[:4] for row in scored], expected)
    assert all(-math.inf < row.score <= 0 for row in scored)


def test_empty_input_returns_no_scores(spark, model):
    assert model.score(documents(spark, [])).collect() == []
