"""Training the response model from a directory of files, with a per-record audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from fencerow.operators.split import TEST, key_split, train_rows
from fencerow.operators.steps import save_step
from fencerow.plans.campaign.cleaning import is_usable
from fencerow.plans.campaign.features import SPLIT_SEED
from fencerow.plans.campaign.models import fit_response_model
from fencerow.sources.delimited import OUTCOME, RECORD_KEY
from fencerow.sources.files import export_uploads, read_files
from fencerow.sources.store import output_folder, replace_table
from fencerow.sources.tables import read_table
from fencerow.sources.uploads import UPLOAD_LAYOUTS, upload_records


def run_folder_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load the campaign files in ``input_dir``, fit on the training set and score the test set.

    Returns each record's ``outcome`` ('rejected', 'unusable', 'train' or 'test'), plus a
    ``probability`` for test records. The split depends only on the file id and record number, so
    repartitioning or adding files never reassigns a record. Writes the model and the customers and
    outcomes tables to ``output_dir``. Rejected records in customers include their source file path.
    """
    records = upload_records(
        read_files(spark, input_dir), UPLOAD_LAYOUTS["campaign_files"]
    )
    customers = records.load(f"{output_dir}/customers")
    split_df = key_split(
        customers.withColumn("key", concat_ws(":", *RECORD_KEY)), "key", SPLIT_SEED
    )
    is_rejected = col(OUTCOME) == "rejected"
    usable_df = split_df.where(~is_rejected & is_usable(split_df))
    model = fit_response_model(usable_df, train_rows(usable_df))
    save_step(spark, model, f"{output_dir}/model")

    outcome = when(is_rejected, "rejected").when(is_usable(split_df), col("side"))
    scored = model.transform(split_df).withColumn(
        OUTCOME, outcome.otherwise("unusable")
    )
    outcomes = scored.select(
        "file_id",
        col("record_no").cast("bigint"),
        OUTCOME,
        when(col(OUTCOME) == TEST, col("probability")).alias("probability"),
    )
    return replace_table(outcomes, f"{output_dir}/outcomes")


def campaign_folder_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the campaign uploads to a directory, then train and score from those files."""
    output_dir = output_dir or f"{output_folder(spark, data_dir)}/folder_job"
    input_dir = export_uploads(
        read_table(spark, data_dir, "campaign_files"), f"{output_dir}/files"
    )
    return run_folder_job(spark, input_dir, output_dir)
