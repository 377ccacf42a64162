"""Test that stream results are unaffected by arrival order, batching, restarts and crashes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from fencerow.sources.store import VersionedFolder
from fencerow.streaming import listings, monitors, prospects, sinks
from fencerow.streaming.copies import deduplicate_by_key
from fencerow.streaming.runner import STATE_PARTITIONS_SETTING, state_partitions
from fencerow.streaming.sinks import AppendOnlyTable, UpsertTable
from tests.compare import assert_same_rows, get_query_plan, session_settings
from tests.made_up import add_file, make_edge_case_tables, write_tables

SOURCE_BY_JOB = {
    listings.stream_listing_file_ingest: "listing_files",
    listings.stream_feed_prepare: "listing_feed",
    listings.stream_listing_upsert: "listing_feed",
    monitors.stream_feed_daily_profile: "listing_feed",
    monitors.stream_feed_category_counts: "listing_feed",
    monitors.stream_feed_price_quartiles: "listing_feed",
    monitors.stream_feed_daily_rmse: "listing_feed",
    prospects.stream_prospect_scores: "campaign_prospects",
}


def run_until_crash(run_job, is_write_completed):
    """Run a job and inject a crash after its first write, either before or after the commit."""
    original_add = VersionedFolder.add

    def add_and_crash(folder, write, number):
        if is_write_completed:
            original_add(folder, write, number)
        else:
            write(f"{folder.path}/{number:010d}-unfinished")
        raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedFolder, "add", add_and_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run_job()


@pytest.mark.parametrize("job", SOURCE_BY_JOB)
def test_restarted_stream_matches_uninterrupted_run(spark, odd_tables, tmp_path, job):
    source = SOURCE_BY_JOB[job]
    tables = make_edge_case_tables()
    source_rows = tables.pop(source)[::-1]
    data_dir = write_tables(tmp_path / "data", tables)

    def run_job():
        return job(spark, data_dir, str(tmp_path / "work"))

    add_file(Path(data_dir), source, source_rows[0::3])
    run_job()
    add_file(Path(data_dir), source, source_rows[1::3])
    run_until_crash(run_job, is_write_completed=False)
    run_until_crash(run_job, is_write_completed=True)
    add_file(Path(data_dir), source, source_rows[2::3])
    resumed_rows = run_job().collect()

    assert_same_rows(resumed_rows, job(spark, odd_tables).collect())
    assert_same_rows(run_job().collect(), resumed_rows)


def test_restart_reuses_steps_fitted_on_first_run(spark, tmp_path):
    tables = make_edge_case_tables()
    data_dir = write_tables(tmp_path / "data", tables)
    work_dir = str(tmp_path / "work")
    first_rows = listings.stream_feed_prepare(spark, data_dir, work_dir).collect()

    high_price_rows = [
        row | {"id": row["id"] + 1000, "price": 5000} for row in tables["listings"]
    ]
    resent_rows = [
        row | {"message_id": row["message_id"] + 1000} for row in tables["listing_feed"]
    ]
    add_file(Path(data_dir), "listings", high_price_rows)
    add_file(Path(data_dir), "listing_feed", resent_rows)
    second_df = listings.stream_feed_prepare(spark, data_dir, work_dir).where(
        "message_id >= 1000"
    )
    assert_same_rows(
        [row[1:] for row in second_df.collect()], [row[1:] for row in first_rows]
    )


def test_stream_leaves_session_config_unchanged(spark, odd_tables):
    original_conf = spark.conf.getAll
    monitors.stream_feed_price_quartiles(spark, odd_tables)
    assert spark.conf.getAll == original_conf


def test_state_partitions_follow_config_or_cluster_default(spark, odd_tables, tmp_path):
    with session_settings(spark, {STATE_PARTITIONS_SETTING: "3"}):
        monitors.stream_feed_price_quartiles(spark, odd_tables, str(tmp_path))
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3
    for cores, expected in [(2, 32), (400, 400)]:
        context = SimpleNamespace(master="yarn", defaultParallelism=cores)
        assert (
            state_partitions(SimpleNamespace(sparkContext=context, conf={})) == expected
        )


@pytest.mark.parametrize(
    "job",
    [
        monitors.stream_feed_category_counts,
        monitors.stream_feed_daily_profile,
        monitors.stream_feed_daily_rmse,
        listings.stream_feed_prepare,
        monitors.stream_feed_price_quartiles,
        listings.stream_listing_file_ingest,
        listings.stream_listing_upsert,
        prospects.stream_prospect_scores,
    ],
)
def test_stream_runs_on_cluster_with_shuffle_partitions_unset(
    spark, odd_tables, monkeypatch, job
):
    expected = job(spark, odd_tables).collect()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        spark.conf.unset("spark.sql.shuffle.partitions")
        assert_same_rows(job(spark, odd_tables).collect(), expected)


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path):
    spark.range(0, 9000, 1, 3).selectExpr("if(id % 3 = 0, 0, id) AS id").write.parquet(
        f"{tmp_path}/feed"
    )
    deduped_df = deduplicate_by_key(
        spark.readStream.schema("id bigint").parquet(f"{tmp_path}/feed"), "id"
    )
    query = deduped_df.writeStream.trigger(availableNow=True).start(
        format="noop", checkpointLocation=f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        6001,
        2,
    )


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), spark.range(0).schema)
    assert table.read().collect() == []
    for batch_id, batch_df in [
        (0, spark.range(2)),
        (1, spark.range(1, 3)),
        (1, spark.range(1, 3)),
    ]:
        table.append(batch_df, batch_id)
    assert sorted(table.read().collect()) == [(0,), (1,), (1,), (2,)]


def test_append_compacts_batches_without_relisting_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "FOLD_BATCHES", 3)
    for batch_ids in ([0, 1, 2], [2, 3, 4, 5, 6]):
        table = AppendOnlyTable(spark, str(tmp_path), spark.range(0).schema)
        with monkeypatch.context() as patch:
            patch.setattr(VersionedFolder, "versions", pytest.fail)
            for batch_id in batch_ids:
                table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(table.read().collect()) == list(zip(range(7)))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_upsert_table_returns_latest_rows_before_and_after_compaction(spark, tmp_path):
    columns = ["id", "md5(string(id)) AS text", "int(null) AS version"]
    initial_df = spark.range(20_000).selectExpr(*columns)
    table = UpsertTable(str(tmp_path), initial_df, ["id"], ["version"])
    snapshots = VersionedFolder(spark, f"{tmp_path}/folds")
    expected = {row.id: tuple(row) for row in initial_df.collect()}

    def merge_and_verify(batch_id, rows):
        table.merge(
            spark.createDataFrame(rows, "id bigint, text string, version int"), batch_id
        )
        for row in rows:
            if row[0] not in expected or (expected[row[0]][2] or 0) < row[2]:
                expected[row[0]] = row
        assert_same_rows(table.read().collect(), expected.values())

    merge_and_verify(0, [(1, "newer", 5), (1, "older", 4), (None, "no key", 1)])
    merge_and_verify(
        1, [(1, "late", 3), (2, None, 2), (None, "no key again", 2), (-1, "added", 1)]
    )
    merge_and_verify(2, [(2, "late", 1), (-1, "changed", 2)])
    files_before_replay = set(tmp_path.rglob("*"))
    merge_and_verify(2, [(2, "late", 1), (-1, "changed", 2)])
    assert set(tmp_path.rglob("*")) == files_before_replay
    assert list(snapshots.versions()) == [0]
    assert get_query_plan(table.read()).count("ReadSchema") == 2

    merge_and_verify(3, [(key, expected[key + 1][1], 1) for key in range(10, 5000)])
    assert list(snapshots.versions()) == [0, 3]
