"""DuckDB reference SQL for the campaign queries with exact, deterministic results."""

from fencerow.plans.campaign.cleaning import (
    CATEGORIES,
    OUTLIER_FEATURES,
    NUMERIC_FEATURES,
)
from fencerow.plans.sql import (
    box_plot_statistics_sql,
    box_plot_outliers_sql,
    category_ranks,
    count_if,
    expand_template,
    known,
    unpivot_values,
    rank_of,
    sequential_fences,
    side,
    union,
)

_RANKS = f"ranks AS ({category_ranks('campaign_customers', CATEGORIES)})"
_RANK_COUNT = "(SELECT count(*) FROM ranks WHERE column_name = '@')"

CUSTOMERS_WITHOUT_INCOME = f"""
    SELECT id, income IS NOT NULL AS income_is_nan,
           * EXCLUDE (id, income, z_costcontact, z_revenue)
    FROM campaign_customers WHERE {known("income")} IS NULL
"""

CUSTOMERS_WITH_INCOME = f"""
    SELECT * EXCLUDE (z_costcontact, z_revenue)
    FROM campaign_customers WHERE {known("income")} IS NOT NULL
"""

CUSTOMERS_WITHIN_FENCES = f"""
    WITH customers AS ({CUSTOMERS_WITH_INCOME}), {sequential_fences("customers", OUTLIER_FEATURES)}
    FROM kept
"""

_PLOTTED_VALUES = unpivot_values("campaign_customers", [*NUMERIC_FEATURES, "response"])

BOX_PLOT_STATISTICS = box_plot_statistics_sql(_PLOTTED_VALUES, "column_name")

BOX_PLOT_OUTLIERS = box_plot_outliers_sql(_PLOTTED_VALUES)

_SPLIT_STATISTICS = f"""
    SELECT side, '@' AS column_name, count({known("@")}) AS value_count,
           avg({known("@")}) AS mean, stddev_samp({known("@")}) AS stddev
    FROM (VALUES ('train'), ('test')) sides(side) LEFT JOIN split USING (side) GROUP BY side
"""

STATISTICS_PER_SPLIT = f"""
    WITH split AS (
        SELECT * REPLACE (if(response IN (0, 1), response, NULL) AS response),
               {side("id", 1234)} AS side
        FROM campaign_customers
    )
    {union(_SPLIT_STATISTICS, [*NUMERIC_FEATURES, "response"])}
"""

AUC_PER_FEATURE = union(
    f"""SELECT '@' AS column_name, {count_if("response = 1")} AS positives,
               {count_if("response = 0")} AS negatives,
               (sum(response * mid_rank) - positives * (positives + 1) / 2)
                   / nullif(positives * negatives, 0) AS auc
        FROM (
            SELECT response, (rank() OVER (ORDER BY @) + count(*) OVER (ORDER BY @)) / 2 AS mid_rank
            FROM campaign_customers WHERE response IN (0, 1) AND {known("@")} IS NOT NULL
        )""",
    NUMERIC_FEATURES,
)

INCOME_ROC_CURVE = f"""
    SELECT DISTINCT income AS threshold,
           (sum(response) OVER at_or_above)::BIGINT AS true_positives,
           (sum(1 - response) OVER at_or_above)::BIGINT AS false_positives,
           true_positives / nullif(sum(response) OVER (), 0) AS tpr,
           false_positives / nullif(sum(1 - response) OVER (), 0) AS fpr
    FROM campaign_customers WHERE response IN (0, 1) AND {known("income")} IS NOT NULL
    WINDOW at_or_above AS (ORDER BY income DESC)
"""

_INDEX_AND_VECTOR = f"""
    @_index, if(@_index IS NULL, NULL, [(slot = @_index)::INT FOR slot IN range(@_count - 1)])
        AS @_vector
"""

ONE_HOT_CATEGORIES = f"""
    WITH {_RANKS}
    SELECT id, {expand_template(_INDEX_AND_VECTOR, CATEGORIES)}
    FROM (
        SELECT id, {expand_template(f"{rank_of('@')} AS @_index, {_RANK_COUNT} AS @_count", CATEGORIES)}
        FROM campaign_customers
    )
"""

PROSPECT_RANKS = f"""
    WITH {_RANKS}
    SELECT DISTINCT id,
           {expand_template(f"coalesce({rank_of('@')}, {_RANK_COUNT})::INT AS @_index", CATEGORIES)},
           {expand_template(f"(@ IS NOT NULL AND {rank_of('@')} IS NULL)", CATEGORIES, " OR ")} AS has_unseen
    FROM campaign_prospects
"""

USABLE_CUSTOMERS = f"""
    FROM campaign_customers
    WHERE response IN (0, 1) AND NOT isnan(income)
      AND {expand_template("@ IS NOT NULL", NUMERIC_FEATURES + CATEGORIES, " AND ")}
"""

UNSCALED_FEATURES = f"""
    WITH usable AS ({USABLE_CUSTOMERS}), ranks AS ({category_ranks("usable", CATEGORIES)})
    SELECT id, response, {expand_template("@", NUMERIC_FEATURES)}, {expand_template(f"{rank_of('@')} AS @", CATEGORIES)}
    FROM usable
"""

_SCALED = "if(min(@) OVER () < max(@) OVER (), @ / stddev_samp(@) OVER (), 0) AS @"

SCALED_FEATURES = f"""
    SELECT id, response, {expand_template(_SCALED, NUMERIC_FEATURES + CATEGORIES)} FROM ({UNSCALED_FEATURES})
"""

_CORRELATED = [*NUMERIC_FEATURES, "response"]

PAIRWISE_CORRELATIONS = f"""
    WITH usable AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * {USABLE_CUSTOMERS}),
    names AS (SELECT unnest({_CORRELATED}) AS name, list_position({_CORRELATED}, name) AS place),
    cells AS MATERIALIZED (
        SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
        FROM ({union("SELECT row_no, '@' AS name, @::DOUBLE AS value FROM usable", _CORRELATED)})
        WINDOW ascending AS (PARTITION BY name ORDER BY value)
    ),
    varying AS (
        SELECT a.name AS column_a, b.name AS column_b,
               corr(a.value, b.value) AS pearson, corr(a.mid_rank, b.mid_rank) AS spearman
        FROM cells a JOIN cells b USING (row_no) GROUP BY ALL
        HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
    )
    SELECT a.name AS column_a, b.name AS column_b, (SELECT count(*) FROM usable) AS row_count,
           pearson, spearman
    FROM names a JOIN names b ON a.place < b.place
    LEFT JOIN varying v ON v.column_a = a.name AND v.column_b = b.name
"""
