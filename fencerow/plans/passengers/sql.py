"""DuckDB reference SQL for the passenger queries with exact, deterministic results."""

from __future__ import annotations

from fencerow.plans.passengers.cleaning import OPTIONAL_TEXT_COLUMNS, REQUIRED_COLUMNS
from fencerow.plans.passengers.features import CATEGORIES, NUMERIC_FEATURES
from fencerow.plans.sql import (
    box_plot_statistics_sql,
    box_plot_outliers_sql,
    count_if,
    expand_template,
    known,
    unpivot_values,
    one_hot_slots,
    safe_divide,
    side,
)
from fencerow.sources.tables import PASSENGER_TYPES

_IS_COMPLETE = (
    f"{expand_template('@ IS NOT NULL', REQUIRED_COLUMNS, ' AND ')} AND NOT isnan(fare)"
)
_SPLIT = side("passenger_id", 42)

COMPLETE_PASSENGERS = f"""
    SELECT * EXCLUDE (body, home_dest) REPLACE ({known("age")} AS age), home_dest AS destination
    FROM passengers WHERE {_IS_COMPLETE}
"""

_USABLE = f"usable AS (FROM ({COMPLETE_PASSENGERS}) WHERE survived IN (0, 1))"


def _preparation_sql(fit_table: str) -> str:
    return f"""
        SELECT * REPLACE (
            coalesce(age, (SELECT quantile_disc(age, 0.5) FROM {fit_table})) AS age,
            least(fare, (SELECT quantile_disc(fare, 0.95) FROM {fit_table})) AS fare,
            {expand_template("coalesce(@, 'Unknown') AS @", OPTIONAL_TEXT_COLUMNS)}
        ) FROM usable
    """


PREPARED_PASSENGERS = f"WITH {_USABLE} {_preparation_sql('usable')}"

CAPPED_FARES = f"""
    WITH fares AS (SELECT passenger_id, {known("fare")} AS paid FROM passengers)
    SELECT passenger_id, if(paid > cap, cap, paid) AS fare, (paid > cap) IS TRUE AS was_capped
    FROM fares, (SELECT quantile_disc(paid, 0.95) AS cap FROM fares)
"""

MISSING_PATTERNS = f"""
    SELECT concat_ws(',', {expand_template("if(@ IS NULL, '@', NULL)", PASSENGER_TYPES)}) AS missing_columns,
           count(*) AS row_count, NOT bool_and({_IS_COMPLETE}) AS would_drop
    FROM (SELECT * REPLACE ({known("age")} AS age, {known("fare")} AS fare) FROM passengers)
    GROUP BY missing_columns
"""

EXACT_QUANTILES = f"""
    SELECT column_name, pct, len(sorted) AS value_count,
           sorted[(pct * len(sorted) + 99) // 100] AS quantile_value
    FROM (
        SELECT column_name, coalesce(list(value ORDER BY value) FILTER (value IS NOT NULL), [])
                   AS sorted
        FROM ({unpivot_values("passengers", ["age", "fare"])}) GROUP BY column_name
    ), (VALUES (25), (50), (75), (95)) percents(pct)
"""

_AGES_AND_FARES = f"""
    WITH complete AS ({COMPLETE_PASSENGERS}),
    filled AS (SELECT coalesce(age, quantile_disc(age, 0.5) OVER ()) AS age, fare FROM complete)
    {unpivot_values("filled", ["age", "fare"])}
"""

BOX_FIGURES = box_plot_statistics_sql(_AGES_AND_FARES, "column_name")

BOX_FLIERS = box_plot_outliers_sql(_AGES_AND_FARES)

SCALED_FEATURES = f"""
    WITH prepared AS ({PREPARED_PASSENGERS}),
    {one_hot_slots("prepared", "prepared", "passenger_id", NUMERIC_FEATURES, CATEGORIES)}
    FROM cells
"""

TRAIN_FITTED_FEATURES = f"""
    WITH {_USABLE}, usable_training AS (FROM usable WHERE {_SPLIT} = 'train'),
    prepared AS ({_preparation_sql("usable_training")}),
    training AS (FROM prepared WHERE {_SPLIT} = 'train'),
    {one_hot_slots("training", "prepared", "passenger_id", NUMERIC_FEATURES, CATEGORIES)}
    SELECT passenger_id, slot, {_SPLIT} AS side, feature, scaled_value
    FROM cells WHERE EXISTS (FROM training)
"""

MAJORITY_RULE_METRICS = f"""
    WITH split AS (
        SELECT *, {_SPLIT} AS side FROM passengers
        WHERE survived IN (0, 1) AND sex IS NOT NULL AND pclass IS NOT NULL
    ),
    rates AS (
        SELECT side, survived, avg(survived) FILTER (WHERE side = 'train') OVER () AS overall,
               avg(survived) FILTER (WHERE side = 'train') OVER (PARTITION BY sex, pclass) AS own
        FROM split
    ),
    predicted AS (
        SELECT baseline, outcome, survived,
               coalesce(if(baseline = 'overall', NULL, own), overall, 0) > 0.5 AS prediction
        FROM (VALUES ('overall'), ('sex_and_class')) baselines(baseline)
        JOIN (VALUES (0), (1)) outcomes(outcome) ON true
        LEFT JOIN rates ON side = 'test'
    ),
    classes AS (
        SELECT baseline, {count_if("survived = outcome")} AS actual,
               count(survived) FILTER (WHERE prediction::INT = outcome) AS flagged,
               {count_if("survived = outcome AND prediction::INT = outcome")} AS correct,
               {safe_divide("correct", "flagged")} AS class_precision,
               {safe_divide("correct", "actual")} AS class_recall,
               {safe_divide("2 * correct", "actual + flagged")} AS class_f1
        FROM predicted GROUP BY baseline, outcome
    )
    SELECT baseline, sum(actual)::BIGINT AS test_rows,
           {safe_divide("sum(correct)", "sum(actual)")} AS accuracy,
           {safe_divide("sum(actual * class_precision)", "sum(actual)")} AS weighted_precision,
           {safe_divide("sum(actual * class_recall)", "sum(actual)")} AS weighted_recall,
           {safe_divide("sum(actual * class_f1)", "sum(actual)")} AS weighted_f1
    FROM classes GROUP BY baseline
"""
