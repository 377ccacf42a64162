"""Test that stored tables and fitted steps are replaced safely and read back unchanged."""

import math
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel

from fencerow.frames import checkpoint_frame, create_small_dataframe
from fencerow.operators.features import FeatureEncoder
from fencerow.operators.missing import ImputerModel, MeanImputer, ModeImputer
from fencerow.operators.models import LogisticClassifier
from fencerow.operators.outliers import IqrFilter, QuantileCap
from fencerow.operators.steps import load_or_fit, load_step, save_step
from fencerow.session import get_shared_folder
from fencerow.sources.store import read_stored_table, replace_table, stored_bytes
from fencerow.sources.tables import read_table
from tests.compare import assert_same_rows


def test_replace_table_does_not_affect_existing_readers(spark, tmp_path):
    old_df = replace_table(spark.range(3), str(tmp_path))
    replace_table(old_df.where("id > 1"), str(tmp_path))
    assert read_stored_table(spark, str(tmp_path)).collect() == [(2,)]
    assert old_df.count() == 3


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    replace_table(spark.range(1), str(tmp_path))
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('made-up failure'), id) AS id"
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        replace_table(failing_df, str(tmp_path))
    assert read_stored_table(spark, str(tmp_path)).collect() == [(0,)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stored_table(spark, str(tmp_path))


def test_saved_step_is_loaded_without_refitting(spark, tmp_path):
    original = ImputerModel({"a": math.inf, "b": None}, {"c": "\U0001f600"})
    save_step(spark, original, str(tmp_path))
    loaded = load_or_fit(spark, ImputerModel, str(tmp_path), pytest.fail)
    assert (loaded.numbers, loaded.constants) == (original.numbers, original.constants)
    save_step(spark, ImputerModel({"a": 0.1}), str(tmp_path))
    assert load_step(spark, ImputerModel, str(tmp_path)).numbers == {"a": 0.1}


def test_steps_round_trip_in_mllib_pipeline(spark, odd_tables, tmp_path):
    passengers_df = read_table(spark, odd_tables, "passengers").where(
        "survived IN (0, 1)"
    )
    stages = [
        MeanImputer(["age", "fare"]),
        ModeImputer(["sex", "embarked"]),
        QuantileCap(["fare"]),
        IqrFilter(["age"]),
        FeatureEncoder(["age", "fare"], ["sex", "embarked"]),
        LogisticClassifier("survived"),
    ]
    pipeline_model = Pipeline(stages=stages).fit(passengers_df)
    pipeline_model.save(f"{tmp_path}/pipeline")
    before, after = (
        model.transform(passengers_df).select("passenger_id", "probability").collect()
        for model in (pipeline_model, PipelineModel.load(f"{tmp_path}/pipeline"))
    )
    assert before and all(0 < row.probability < 1 for row in before)
    assert_same_rows(after, before)


def test_checkpoint_is_written_to_shared_folder(spark):
    folder = spark.conf.get("spark.checkpoint.dir")
    bytes_before = stored_bytes(spark, folder)
    assert checkpoint_frame(
        create_small_dataframe(spark, [(1,)], "id int")
    ).collect() == [(1,)]
    assert (
        get_shared_folder(spark) == folder
        and stored_bytes(spark, folder) > bytes_before
    )


@pytest.mark.parametrize("master", ["yarn", "spark://made-up-host:7077"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
