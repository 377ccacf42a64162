"""DuckDB reference queries for the final output of the streaming jobs that have exact results."""

from fencerow.plans.intake.sql import RECORD_COUNTS_PER_FILE, TYPED_LISTING_RECORDS
from fencerow.plans.listings.cleaning import CATEGORIES, MEASURES
from fencerow.plans.listings.sql import (
    CONVERTED_MEASURES,
    FILLED_COLUMNS,
    PREPARATION_STEPS,
)
from fencerow.plans.sql import expand_template, union
from fencerow.sources.tables import LISTING_TYPES

_MESSAGES = (
    f"messages AS (SELECT DISTINCT * REPLACE ({CONVERTED_MEASURES}) FROM listing_feed)"
)

INGESTED_FILE_TOTALS = f"""
    SELECT file_id, good_records AS loaded_rows, short_records + long_records AS rejected_rows,
           count(price) AS priced_rows, coalesce(sum(price), 0)::BIGINT AS price_sum
    FROM ({RECORD_COUNTS_PER_FILE}) LEFT JOIN ({TYPED_LISTING_RECORDS}) USING (file_id)
    WHERE table_name = 'listing_files' GROUP BY ALL
"""

MERGED_LISTINGS = f"""
    WITH {_MESSAGES},
    winners AS (
        FROM messages WHERE id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id ORDER BY scraped_at DESC NULLS LAST, message_id DESC) = 1
    )
    SELECT {expand_template("@", LISTING_TYPES)}, message_id FROM winners
    UNION ALL
    SELECT * REPLACE ({expand_template("if(isnan(@), NULL, @) AS @", MEASURES)}), NULL
    FROM listings ANTI JOIN winners USING (id)
"""

_DAILY_STATISTICS = """
    SELECT make_timestamp(epoch_us(scraped_at))::DATE AS scrape_day, '@' AS column_name,
           count(*) - count(@) AS missing_count, count(@) AS value_count, avg(@::DOUBLE) AS mean,
           stddev_samp(@::DOUBLE) AS stddev,
           min(@::DOUBLE) AS min_value, max(@::DOUBLE) AS max_value
    FROM messages WHERE scraped_at IS NOT NULL GROUP BY scrape_day
"""

DAILY_PROFILE = f"WITH {_MESSAGES} {union(_DAILY_STATISTICS, MEASURES)}"

_MESSAGE_COUNTS = """
    SELECT '@' AS column_name, @ AS category, count(*) AS message_count,
           min(received_at) AS first_received_at,
           @ NOT IN (SELECT @ FROM listings WHERE @ IS NOT NULL) AS is_unseen
    FROM messages WHERE @ IS NOT NULL GROUP BY @
"""

FEED_CATEGORY_COUNTS = f"WITH {_MESSAGES} {union(_MESSAGE_COUNTS, CATEGORIES)}"

_NAME_IF_OUTSIDE = (
    "(SELECT '@' FROM fence_@ WHERE m.@ NOT BETWEEN lower_fence AND upper_fence)"
)

PREPARED_FEED = f"""
    WITH {_MESSAGES}, {PREPARATION_STEPS}
    SELECT *, coalesce({expand_template(_NAME_IF_OUTSIDE, MEASURES)}) AS outlier_column
    FROM (SELECT message_id, id, {FILLED_COLUMNS} FROM messages) m
"""
