"""Streaming job that scores campaign prospects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from fencerow.functions.casts import utc_date
from fencerow.operators.steps import load_or_fit
from fencerow.plans.campaign.models import ResponseModel, fit_on_all_customers
from fencerow.plans.campaign.prospects import SCORE_COLUMNS
from fencerow.sources.store import new_run_folder
from fencerow.sources.tables import stream_table
from fencerow.streaming.copies import deduplicate_by_key
from fencerow.streaming.runner import run_stream
from fencerow.streaming.sinks import AppendOnlyTable


def stream_prospect_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append one score per new prospect to a table, and return expected responses per UTC day.

    The model is fitted and saved on the first run only, so all scores come from the same model.
    """
    work_dir = work_dir or new_run_folder(spark, data_dir, "prospect_scores_stream")
    model = load_or_fit(
        spark,
        ResponseModel,
        f"{work_dir}/model",
        lambda: fit_on_all_customers(spark, data_dir),
    )
    prospects = stream_table(spark, data_dir, "campaign_prospects")
    scored = deduplicate_by_key(
        model.transform(prospects).select(*SCORE_COLUMNS, "created_at"), "id"
    )
    scores_table = AppendOnlyTable(spark, f"{work_dir}/scores", scored.schema)
    run_stream(scored, scores_table.append, work_dir)
    return (
        scores_table.read()
        .groupBy(utc_date("created_at").alias("created_day"))
        .agg(
            count("*").alias("prospects"),
            count("probability").alias("scored_prospects"),
            coalesce(F.sum("probability"), lit(0.0)).alias("expected_responses"),
        )
    )
