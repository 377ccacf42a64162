"""Column distribution drift relative to a baseline table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, log

from fencerow.frames import checkpoint_frame, name_positions
from fencerow.functions.columns import double_literal, quoted
from fencerow.functions.missing import number_sql
from fencerow.operators.quantiles import quantiles

DECILES = [i / 10 for i in range(1, 10)]

# Lower bound on a bin's share, which keeps the logarithm finite when the bin is empty in one table.
MIN_BIN_SHARE = 0.0001


def stability_indexes(
    baseline_df: DataFrame,
    current_df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Return each column's ``stability_index``, number of ``bins`` and missing count per table.

    The population stability index (PSI) sums (b - a) * ln(b / a) over the bins, where a and b are
    a bin's shares of the baseline and current rows. It is null if either table is empty. Numeric
    columns use the baseline deciles as upper bin edges. Categorical columns get one bin per
    baseline value and one for all unseen values. Missing values get a separate bin.
    """
    deciles = quantiles(baseline_df, numeric, DECILES)
    bin_expr = expr(_bin_sql([deciles[name].values for name in numeric]))
    structs = [
        f"struct({number_sql(name)} AS value, string(null) AS category)"
        for name in numeric
    ]
    structs += [
        f"struct(double(null) AS value, string({quoted(c)}) AS category)"
        for c in categorical
    ]
    unpivot_sql = f"posexplode(array({', '.join(structs)})) AS (_position, cell)"
    counts_df = checkpoint_frame(
        baseline_df.selectExpr(unpivot_sql, "true AS is_stored")
        .union(current_df.selectExpr(unpivot_sql, "false"))
        .groupBy("_position", bin_expr.alias("bin"), "cell.category")
        .agg(
            expr("count_if(is_stored) AS stored"),
            expr("count_if(NOT is_stored) AS arrived"),
        )
        .groupBy(
            "_position",
            "bin",
            expr("bin IS NULL AND category IS NULL AS is_missing"),
            expr("if(stored > 0, category, null) AS known_category"),
        )
        .agg(F.sum("stored").alias("stored"), F.sum("arrived").alias("arrived"))
    )
    totals = (
        counts_df.where("_position = 0").agg(F.sum("stored"), F.sum("arrived")).first()
    )
    baseline_share, current_share = map(_bin_share, ["stored", "arrived"], totals)
    psi_df = counts_df.groupBy("_position").agg(
        expr("int(count(*)) AS bins"),
        expr("sum(if(is_missing, stored, 0)) AS stored_missing"),
        expr("sum(if(is_missing, arrived, 0)) AS arrived_missing"),
        F.sum(
            (current_share - baseline_share) * log(current_share / baseline_share)
        ).alias("stability_index"),
    )
    result_df = name_positions(psi_df, [*numeric, *categorical])
    return result_df.fillna(0, ["bins", "stored_missing", "arrived_missing"])


def _bin_sql(edges_per_column: Sequence[Sequence[float | None]]) -> str:
    """Build SQL for a value's bin index: the number of edges strictly below it, or null if missing.

    All numeric columns share one set of comparisons. With a set per column, the generated method
    quickly exceeds the JVM's JIT size limit and is interpreted for every row.
    """
    comparisons = []
    for edges in zip(*edges_per_column):
        literals = [
            double_literal(math.inf if edge is None else edge) for edge in edges
        ]
        comparisons.append(
            f"int(get(array({', '.join(literals)}), _position) < cell.value)"
        )
    return " + ".join(comparisons) or "int(null)"


def _bin_share(rows: str, total: int | None) -> Column:
    if not total:
        return lit(None).cast("double")
    return greatest(col(rows) / total, lit(MIN_BIN_SHARE))
