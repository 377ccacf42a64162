"""Cast columns to new types and report the values that fail to convert."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, struct, when
from pyspark.sql.types import DataType, NumericType, StringType

from fencerow.frames import unpivot_structs, create_small_dataframe
from fencerow.functions.casts import parse_number
from fencerow.functions.columns import column, resolve_names
from fencerow.operators.steps import require_choice

OnError = Literal["null", "fail"]


def coerce_types(
    df: DataFrame, types: Mapping[str, DataType | str], on_error: OnError = "null"
) -> DataFrame:
    """Cast existing columns using a name-to-type mapping, in a single projection.

    A value that cannot be cast becomes null, or fails the job if ``on_error`` is 'fail'.
    Strings are cast to numeric types only if they are plain numbers; see ``parse_number``.
    """
    require_choice("on_error", on_error, OnError)
    cast_exprs = _build_cast_expressions(df, types)
    if on_error == "fail":
        cast_exprs = {
            name: _raise_on_failed_cast(name, expr) for name, expr in cast_exprs.items()
        }
    return df.withColumns(cast_exprs)


def cast_losses(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Count each column's null inputs, successful casts and failed casts under ``coerce_types``.

    ``top_lost_text`` is the most frequent failing value, with ties broken in code point order.
    """
    outcomes = {
        name: struct(
            column(name).isNull().alias("was_null"),
            when(expr.isNull(), column(name).cast("string")).alias("lost_text"),
        )
        for name, expr in _build_cast_expressions(df, types).items()
    }
    counts = (
        unpivot_structs(
            df.select(*[expr.alias(name) for name, expr in outcomes.items()])
        )
        .groupBy("column_name", "was_null", "lost_text")
        .count()
    )
    summary_df = counts.groupBy("column_name").agg(
        F.expr("sum(count) FILTER (WHERE was_null) AS null_count"),
        F.expr(
            "sum(count) FILTER (WHERE NOT was_null AND lost_text IS NULL) AS converted_count"
        ),
        F.expr("sum(count) FILTER (WHERE lost_text IS NOT NULL) AS lost_count"),
        F.expr(
            "min_by(lost_text, (-count, lost_text)) FILTER (WHERE lost_text IS NOT NULL)"
            " AS top_lost_text"
        ),
    )
    all_columns_df = create_small_dataframe(
        df.sparkSession, zip(outcomes), "column_name string"
    )
    return all_columns_df.join(summary_df, "column_name", "left").fillna(0)


def _build_cast_expressions(
    df: DataFrame, types: Mapping[str, DataType | str]
) -> dict[str, Column]:
    cast_exprs = {}
    for name, target in zip(resolve_names(df, types), types.values()):
        target = DataType.fromDDL(target) if isinstance(target, str) else target
        if isinstance(df.schema[name].dataType, StringType) and isinstance(
            target, NumericType
        ):
            cast_exprs[name] = parse_number(column(name), target)
        else:
            cast_exprs[name] = column(name).try_cast(target)
    return cast_exprs


def _raise_on_failed_cast(name: str, cast_expr: Column) -> Column:
    message = concat(
        lit(f"cannot convert a value of {name}: "), column(name).cast("string")
    )
    return coalesce(cast_expr, when(column(name).isNotNull(), raise_error(message)))
