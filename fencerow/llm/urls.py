"""URL filtering with host and path-prefix rules and a blocklist of individual pages.

Both are looked up through a blocked Bloom filter and an exact join, so either may be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from fencerow.llm.bloom import MAX_FILTER_BYTES, lookup_max_entry

ALLOW, BLOCK = "allow", "block"

# Capture groups: host, path and query.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that only identify the traffic source.
_TRACKING_PARAMETER_PATTERN = r"^(utm_[^=]*|fbclid|gclid|ref)(=|\z)|^\z"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the path, ASCII-lowercased, or ``''``."""
    return translate(_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def url_path(url: Column) -> Column:
    """Extract the path between the host and the query or fragment, or ``''``."""
    return _url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user, default port, leading ``www.``, trailing dot and slash, fragment and
    tracking parameters, and sorts the remaining parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(url_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        split(_url_part(url, 3), "&"), lambda p: ~p.rlike(_TRACKING_PARAMETER_PATTERN)
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def apply_rules(
    pages: DataFrame, rules: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the matching ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the page's. The longest match wins; ties prefer the longer host, then
    blocking. Rules with a null field or an empty host are ignored. Rule and verdict are null for
    unmatched pages, including null URLs and those without ``://``. Every row is evaluated on its
    full URL, including duplicates and rows with a null id. Other columns are ignored, and empty
    input gives empty output.
    """
    rules = rules.select("host", "path", "verdict").dropna().where("host != ''")
    rules = rules.withColumn(
        "host", translate("host", _UPPER_CASE, _UPPER_CASE.lower())
    )
    # Generate lookup keys only for the few host depths and path lengths that occur in the rules.
    host_depths, path_lengths = rules.agg(
        collect_set(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()
    hosts = array(*[substring_index("host", ".", -depth) for depth in host_depths])
    paths = array(*[substring("path", 1, length) for length in path_lengths])
    hosts, paths = (
        array_distinct(parts.cast("array<string>")) for parts in (hosts, paths)
    )
    keys = flatten(transform(hosts, lambda h: transform(paths, lambda p: concat(h, p))))

    lookup_df = rules.selectExpr(
        "host || path AS key",
        "struct(length(host || path), length(host), verdict, host || path AS rule) AS entry",
    )
    url = col("url").cast("string")
    parsed_df = pages.select(
        "page_id", url, url_host(url).alias("host"), url_path(url).alias("path")
    )
    joined_df = lookup_max_entry(parsed_df, keys, lookup_df, max_bytes)
    return joined_df.select(*parsed_df.columns, "entry.rule", "entry.verdict")


def apply_blocklist(
    pages: DataFrame, blocklist: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Fill in the verdict of pages unmatched by ``apply_rules`` and add the ``listed`` flag.

    An unmatched page is blocked if its canonical URL equals that of a ``url`` in ``blocklist``,
    and allowed otherwise. URLs without a host never match.
    """
    canonical = canonical_url(col("url"))
    lookup_df = blocklist.select(
        canonical.alias("key"), lit(True).alias("entry")
    ).dropna()
    keys = when(isnull("verdict"), array(canonical))
    columns = ["page_id", "url", "host", "path", "rule"]
    joined_df = lookup_max_entry(
        pages.select(*columns, "verdict"), keys, lookup_df, max_bytes
    )
    is_listed = isnotnull("entry")
    verdict = coalesce("verdict", when(is_listed, BLOCK).otherwise(ALLOW))
    return joined_df.select(
        *columns, verdict.alias("verdict"), is_listed.alias("listed")
    )


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)
