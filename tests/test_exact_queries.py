"""Test that each exact query matches the schema and rows of its DuckDB reference SQL."""

import pytest

from fencerow.plans.campaign import cleaning as campaign_cleaning
from fencerow.plans.campaign import features as campaign_features
from fencerow.plans.campaign import profiling as campaign_profiling
from fencerow.plans.campaign import prospects as campaign_prospects
from fencerow.plans.campaign import sql as campaign_sql
from fencerow.plans.intake import checks as intake_checks
from fencerow.plans.intake import loads as intake_loads
from fencerow.plans.intake import sql as intake_sql
from fencerow.plans.listings import cleaning as listing_cleaning
from fencerow.plans.listings import features as listing_features
from fencerow.plans.listings import models as listing_models
from fencerow.plans.listings import profiling as listing_profiling
from fencerow.plans.listings import sql as listing_sql
from fencerow.plans.passengers import cleaning as passenger_cleaning
from fencerow.plans.passengers import features as passenger_features
from fencerow.plans.passengers import models as passenger_models
from fencerow.plans.passengers import profiling as passenger_profiling
from fencerow.plans.passengers import sql as passenger_sql
from fencerow.streaming import listings as stream_listings
from fencerow.streaming import monitors as stream_monitors
from fencerow.streaming import sql as stream_sql
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    intake_loads.campaign_file_load: intake_sql.TYPED_CAMPAIGN_RECORDS,
    intake_loads.listing_file_load: intake_sql.TYPED_LISTING_RECORDS,
    intake_loads.passenger_file_load: intake_sql.TYPED_PASSENGER_RECORDS,
    intake_checks.file_record_audit: intake_sql.RECORD_COUNTS_PER_FILE,
    intake_checks.file_broken_records: intake_sql.MALFORMED_RECORDS,
    intake_checks.file_schema_inference: intake_sql.INFERRED_SCHEMAS,
    intake_checks.column_missing_counts: intake_sql.MISSING_COUNTS,
    campaign_cleaning.campaign_missing_income_rows: campaign_sql.CUSTOMERS_WITHOUT_INCOME,
    campaign_cleaning.campaign_drop_missing_income: campaign_sql.CUSTOMERS_WITH_INCOME,
    campaign_cleaning.campaign_iqr_filter: campaign_sql.CUSTOMERS_WITHIN_FENCES,
    campaign_profiling.campaign_box_stats: campaign_sql.BOX_PLOT_STATISTICS,
    campaign_profiling.campaign_box_fliers: campaign_sql.BOX_PLOT_OUTLIERS,
    campaign_profiling.campaign_split_balance: campaign_sql.STATISTICS_PER_SPLIT,
    campaign_profiling.campaign_feature_auc: campaign_sql.AUC_PER_FEATURE,
    campaign_profiling.campaign_income_roc_curve: campaign_sql.INCOME_ROC_CURVE,
    campaign_features.campaign_one_hot: campaign_sql.ONE_HOT_CATEGORIES,
    campaign_features.campaign_features: campaign_sql.SCALED_FEATURES,
    campaign_profiling.campaign_correlations: campaign_sql.PAIRWISE_CORRELATIONS,
    campaign_prospects.prospect_category_index: campaign_sql.PROSPECT_RANKS,
    listing_cleaning.listing_feed_cast: listing_sql.TYPED_FEED,
    listing_profiling.listing_cast_losses: listing_sql.CONVERSION_LOSSES,
    listing_profiling.listing_describe: listing_sql.COLUMN_STATISTICS,
    listing_profiling.listing_category_counts: listing_sql.COMBINATION_COUNTS,
    listing_features.listing_category_index: listing_sql.CATEGORY_RANKS,
    listing_profiling.listing_price_box_by_neighbourhood: listing_sql.PRICE_BOX_PLOT_STATISTICS,
    listing_cleaning.listing_fill_values: listing_sql.FILL_VALUES,
    listing_cleaning.listing_mean_fill: listing_sql.MEAN_FILLED,
    listing_cleaning.listing_joint_mode_fill: listing_sql.JOINT_MODE_FILLED,
    listing_cleaning.listing_marginal_mode_fill: listing_sql.MARGINAL_MODE_FILLED,
    listing_cleaning.listing_prepare: listing_sql.PREPARED_LISTINGS,
    listing_cleaning.listing_outlier_reasons: listing_sql.OUTLIER_REASONS,
    listing_cleaning.listing_iqr_simultaneous: listing_sql.SIMULTANEOUS_OUTLIERS,
    listing_cleaning.listing_iqr_until_stable: listing_sql.STABLE_PRICE_FENCES,
    listing_features.listing_key_split: listing_sql.SPLIT_ASSIGNMENTS,
    listing_features.listing_feature_layout: listing_sql.FEATURE_LAYOUT,
    listing_features.listing_features: listing_sql.SPARSE_FEATURES,
    listing_models.listing_baseline_rmse: listing_sql.MEAN_PRICE_ERRORS,
    listing_profiling.listing_feed_drift: listing_sql.STABILITY_INDEXES,
    passenger_cleaning.passenger_drop_incomplete: passenger_sql.COMPLETE_PASSENGERS,
    passenger_cleaning.passenger_prepare: passenger_sql.PREPARED_PASSENGERS,
    passenger_cleaning.passenger_fare_cap: passenger_sql.CAPPED_FARES,
    passenger_profiling.passenger_missing_patterns: passenger_sql.MISSING_PATTERNS,
    passenger_profiling.passenger_quantiles_exact: passenger_sql.EXACT_QUANTILES,
    passenger_profiling.passenger_box_stats: passenger_sql.BOX_FIGURES,
    passenger_profiling.passenger_box_fliers: passenger_sql.BOX_FLIERS,
    passenger_features.passenger_features: passenger_sql.SCALED_FEATURES,
    passenger_features.passenger_features_train_fitted: passenger_sql.TRAIN_FITTED_FEATURES,
    passenger_models.passenger_baseline_metrics: passenger_sql.MAJORITY_RULE_METRICS,
    stream_listings.stream_listing_file_ingest: stream_sql.INGESTED_FILE_TOTALS,
    stream_listings.stream_listing_upsert: stream_sql.MERGED_LISTINGS,
    stream_monitors.stream_feed_daily_profile: stream_sql.DAILY_PROFILE,
    stream_monitors.stream_feed_category_counts: stream_sql.FEED_CATEGORY_COUNTS,
    stream_listings.stream_feed_prepare: stream_sql.PREPARED_FEED,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, any_tables, query):
    assert_matches_sql(query(spark, any_tables), any_tables, SQL_BY_QUERY[query])
