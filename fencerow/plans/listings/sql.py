"""DuckDB SQL for the listing queries with exact, deterministic results."""

from fencerow.plans.listings.cleaning import CATEGORIES, MEASURES
from fencerow.plans.sql import (
    box_plot_statistics_sql,
    bucket,
    category_ranks,
    count_if,
    expand_template,
    fences,
    known,
    one_hot_slots,
    strict_cast,
    sequential_fences,
    side,
    union,
)
from fencerow.sources.tables import LISTING_MEASURE_TYPES

CONVERTED_MEASURES = ", ".join(
    f"{strict_cast(name, data_type)} AS {name}"
    for name, data_type in LISTING_MEASURE_TYPES.items()
)

_MEAN = f"(SELECT avg({known('@')}) FROM listings)"
_JOINT_MODE = f"""(
    SELECT @ FROM listings WHERE {expand_template("@ IS NOT NULL", CATEGORIES, " AND ")}
    GROUP BY {expand_template("@", CATEGORIES)} ORDER BY count(*) DESC, {expand_template("@", CATEGORIES)} LIMIT 1
)"""
_MARGINAL_MODE = """(
    SELECT @ FROM listings WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1
)"""
_FILLED_MEASURES = expand_template(f"coalesce({known('@')}, {_MEAN}) AS @", MEASURES)
_FILLED_CATEGORIES = expand_template(f"coalesce(@, {_JOINT_MODE}) AS @", CATEGORIES)
_MISSING_CATEGORIES = expand_template("(listings.@ IS NULL)::INT", CATEGORIES, " + ")

FILLED_COLUMNS = f"{_FILLED_CATEGORIES}, {_FILLED_MEASURES}"

PREPARATION_STEPS = f"""
    filled AS MATERIALIZED (SELECT id, {FILLED_COLUMNS} FROM listings),
    {sequential_fences("filled", MEASURES)}
"""

_ENCODING_STEPS = one_hot_slots(
    "kept", "kept", "id", [name for name in MEASURES if name != "price"], CATEGORIES
)

TYPED_FEED = f"SELECT message_id, {expand_template('@', CATEGORIES)}, {CONVERTED_MEASURES} FROM listing_feed"

CONVERSION_LOSSES = " UNION ALL ".join(f"""(
        WITH texts AS (SELECT {name} AS text, {strict_cast(name, data_type)} AS value FROM listing_feed)
        SELECT '{name}' AS column_name, count(*) - count(text) AS null_count,
               count(value) AS converted_count, count(text) - count(value) AS lost_count,
               (SELECT text FROM texts WHERE value IS NULL AND text IS NOT NULL
                GROUP BY text ORDER BY count(*) DESC, text LIMIT 1) AS top_lost_text
        FROM texts
    )""" for name, data_type in LISTING_MEASURE_TYPES.items())

_NUMBER_STATISTICS = f"""
    SELECT '@' AS column_name, count(value) AS value_count, avg(value) AS mean,
           stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value,
           NULL AS min_text, NULL AS max_text
    FROM (SELECT {known("@")} AS value FROM listings)
"""
_TEXT_STATISTICS = (
    "SELECT '@', count(@), NULL, NULL, NULL, NULL, min(@), max(@) FROM listings"
)

COLUMN_STATISTICS = f"""
    {union(_NUMBER_STATISTICS, ["id", "host_id", *MEASURES])}
    UNION ALL {union(_TEXT_STATISTICS, ["name", "host_name", "last_review", *CATEGORIES])}
"""

COMBINATION_COUNTS = f"""
    SELECT {expand_template("@", CATEGORIES)}, count(*) AS row_count,
           row_number() OVER (ORDER BY count(*) DESC, {expand_template("@ NULLS LAST", CATEGORIES)}) = 1
               AS is_top
    FROM listings GROUP BY {expand_template("@", CATEGORIES)}
"""

CATEGORY_RANKS = category_ranks("listings", CATEGORIES)

PRICE_BOX_PLOT_STATISTICS = box_plot_statistics_sql(
    "SELECT neighbourhood, price::DOUBLE AS value FROM listings WHERE price IS NOT NULL",
    "neighbourhood",
)

_MEASURE_FILL = f"""
    SELECT '@' AS column_name, count(*) - count({known("@")}) AS missing_count,
           {_MEAN} AS fill_number, NULL AS fill_text
    FROM listings
"""
_CATEGORY_FILL = f"SELECT '@', count(*) - count(@), NULL, {_JOINT_MODE} FROM listings"

FILL_VALUES = (
    f"{union(_MEASURE_FILL, MEASURES)} UNION ALL {union(_CATEGORY_FILL, CATEGORIES)}"
)

MEAN_FILLED = f"""
    SELECT id, {_FILLED_MEASURES},
           {expand_template(f"({known('listings.@')} IS NULL)::INT", MEASURES, " + ")} AS missing_count
    FROM listings
"""

JOINT_MODE_FILLED = f"""
    SELECT id, {_FILLED_CATEGORIES}, {_MISSING_CATEGORIES} AS missing_count FROM listings
"""

MARGINAL_MODE_FILLED = f"""
    SELECT id, {expand_template(f"coalesce(@, {_MARGINAL_MODE}) AS @", CATEGORIES)},
           {_MISSING_CATEGORIES} AS missing_count
    FROM listings
"""

PREPARED_LISTINGS = f"WITH {PREPARATION_STEPS} FROM kept"

_FENCE_VIOLATIONS = f"""
    SELECT id, '@' AS column_name, filled.@ AS outlier_value, lower_fence, upper_fence,
           {known("listings.@")} IS NULL AS was_filled
    FROM filled JOIN listings USING (id), fence_@
    WHERE filled.@ NOT BETWEEN lower_fence AND upper_fence
"""

OUTLIER_REASONS = f"""
    WITH {PREPARATION_STEPS}
    FROM ({union(_FENCE_VIOLATIONS, MEASURES)})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY list_position({MEASURES}, column_name)) = 1
"""

_NAME_IF_OUTSIDE = f"""
    if({known("@")} NOT BETWEEN fence_@.lower_fence AND fence_@.upper_fence, '@', NULL)
"""

SIMULTANEOUS_OUTLIERS = f"""
    SELECT id, outlier_columns = '' AS is_kept, outlier_columns
    FROM (
        SELECT id, concat_ws(',', {expand_template(_NAME_IF_OUTSIDE, MEASURES)}) AS outlier_columns
        FROM listings, {expand_template(f"(SELECT {fences(known('@'))} FROM listings) fence_@", MEASURES)}
    )
"""

STABLE_PRICE_FENCES = f"""
    WITH RECURSIVE passes AS (
        SELECT neighbourhood, 0 AS rounds, count(*) AS rows_in, list(price::DOUBLE) AS prices,
               {fences("price::DOUBLE")}
        FROM listings WHERE price IS NOT NULL GROUP BY neighbourhood
        UNION ALL
        SELECT neighbourhood, rounds + 1, rows_in, list(price), {fences("price")}
        FROM (
            SELECT neighbourhood, rounds, rows_in, unnest(prices) AS price,
                   lower_fence AS low, upper_fence AS high
            FROM passes WHERE list_min(prices) < lower_fence OR list_max(prices) > upper_fence
        )
        WHERE price BETWEEN low AND high GROUP BY neighbourhood, rounds, rows_in
    )
    SELECT neighbourhood, rounds, rows_in, len(prices) AS rows_out, lower_fence, upper_fence,
           list_avg(prices) AS mean_price
    FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY neighbourhood)
"""

SPLIT_ASSIGNMENTS = f"""
    SELECT id, {bucket("id", 1234)} AS bucket, {side("id", 1234)} AS side FROM listings
"""

FEATURE_LAYOUT = f"WITH {PREPARATION_STEPS}, {_ENCODING_STEPS} FROM layout"

SPARSE_FEATURES = f"""
    WITH {PREPARATION_STEPS}, {_ENCODING_STEPS}
    SELECT id, slot, scaled_value FROM cells WHERE scaled_value != 0
"""

MEAN_PRICE_ERRORS = f"""
    WITH split AS (SELECT *, {side("id", 1234)} AS side FROM listings WHERE price IS NOT NULL),
    predicted AS (
        SELECT side, price, avg(price) FILTER (WHERE side = 'train') OVER () AS overall,
               avg(price) FILTER (WHERE side = 'train')
                   OVER (PARTITION BY {expand_template("@", CATEGORIES)}) AS by_category
        FROM split
    )
    SELECT 'overall' AS baseline, count(*) AS test_rows, 0::BIGINT AS fallback_rows,
           sqrt(avg((price - overall) ** 2)) AS rmse
    FROM predicted WHERE side = 'test'
    UNION ALL
    SELECT 'by_category', count(*), {count_if("by_category IS NULL")},
           sqrt(avg((price - coalesce(by_category, overall)) ** 2))
    FROM predicted WHERE side = 'test'
"""

_MEASURE_BINS = f"""
    WITH sorted AS (
        SELECT list({known("@")} ORDER BY @) AS numbers FROM listings WHERE {known("@")} IS NOT NULL
    ),
    deciles AS (
        SELECT [numbers[(k * len(numbers) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM sorted
    )
    SELECT '@' AS column_name, is_listing,
           if({known("@")} IS NULL, NULL, len([e FOR e IN edges IF e < @::DOUBLE])::VARCHAR) AS bin
    FROM compared, deciles
"""

_CATEGORY_BINS = """
    SELECT '@' AS column_name, is_listing,
           if(@ IS NULL OR @ IN (SELECT @ FROM listings), '=' || @, 'unseen') AS bin
    FROM compared
"""

STABILITY_INDEXES = f"""
    WITH messages AS (SELECT DISTINCT * FROM ({TYPED_FEED})),
    compared AS (
        SELECT true AS is_listing, {expand_template("@", CATEGORIES + MEASURES)} FROM listings
        UNION ALL SELECT false, {expand_template("@", CATEGORIES + MEASURES)} FROM messages
    ),
    shares AS (
        SELECT column_name, bin, {count_if("is_listing")} AS listed,
               {count_if("NOT is_listing")} AS fed,
               greatest(listed / (SELECT count(*) FROM listings), 0.0001) AS a,
               greatest(fed / (SELECT count(*) FROM messages), 0.0001) AS b
        FROM ({union(_MEASURE_BINS, MEASURES)} UNION ALL {union(_CATEGORY_BINS, CATEGORIES)})
        GROUP BY column_name, bin
    )
    SELECT column_name, count(listed)::INT AS bins,
           coalesce(max(listed) FILTER (WHERE bin IS NULL), 0) AS listing_missing,
           coalesce(max(fed) FILTER (WHERE bin IS NULL), 0) AS feed_missing,
           if(sum(listed) > 0 AND sum(fed) > 0, sum((b - a) * ln(b / a)), NULL) AS stability_index
    FROM (SELECT unnest({MEASURES + CATEGORIES}) AS column_name)
    LEFT JOIN shares USING (column_name)
    GROUP BY column_name
"""
