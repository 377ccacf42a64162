"""Applying models fitted on past customers to prospects who have not yet received the offer.

Rows with the same prospect id are exact duplicates. The output columns are selected before
deduplicating to reduce the amount of data shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fencerow.frames import checkpoint_frame
from fencerow.operators.categories import CategoryIndexer
from fencerow.operators.steps import save_step
from fencerow.operators.targets import select_top_fraction
from fencerow.plans.campaign.cleaning import CATEGORIES, read_customers
from fencerow.plans.campaign.models import ResponseModel, fit_on_all_customers
from fencerow.sources.store import output_folder, replace_table
from fencerow.sources.tables import read_table

SCORE_COLUMNS = ["id", "is_scored", "probability", "prediction"]
TARGET_SHARE = 0.1


def score_prospects(prospects: DataFrame, model: ResponseModel) -> DataFrame:
    """Score prospects and deduplicate the results by id."""
    return model.transform(prospects).select(*SCORE_COLUMNS).dropDuplicates(["id"])


def prospect_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index prospect categories using an indexer fitted on past customers.

    Missing or unseen values get the next unused index.
    """
    indexer_model = CategoryIndexer(CATEGORIES).fit(read_customers(spark, data_dir))
    indexed = indexer_model.transform(read_table(spark, data_dir, "campaign_prospects"))
    unseen_predicates = [
        f"({name} IS NOT NULL AND {name}_index IS NULL)" for name in CATEGORIES
    ]
    return indexed.select(
        "id",
        *[
            indexer_model.index_or_next(name).alias(f"{name}_index")
            for name in CATEGORIES
        ],
        expr(" OR ".join(unseen_predicates)).alias("has_unseen"),
    ).dropDuplicates(["id"])


def prospect_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload the response model, then write a score for every prospect."""
    output_dir = output_dir or output_folder(spark, data_dir)
    model = fit_on_all_customers(spark, data_dir)
    model_path = save_step(spark, model, f"{output_dir}/response_model")
    prospects = read_table(spark, data_dir, "campaign_prospects")
    scores = score_prospects(prospects, ResponseModel.load(model_path))
    return replace_table(scores, f"{output_dir}/prospect_scores")


def prospect_top_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 10% of prospects by response probability, with cumulative expected responses."""
    prospects = read_table(spark, data_dir, "campaign_prospects")
    scores = score_prospects(prospects, fit_on_all_customers(spark, data_dir))
    scores = checkpoint_frame(scores.select("id", "probability"))
    return select_top_fraction(scores, "probability", "id", TARGET_SHARE).selectExpr(
        "rank AS target_rank",
        "id",
        "probability",
        "cumulative_score AS expected_responses",
    )
