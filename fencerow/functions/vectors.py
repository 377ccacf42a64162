"""Column expressions for building and reading feature vectors.

Spark SQL has no constructor for MLlib sparse vectors, so they are parsed from JSON instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_repeat,
    arrays_zip,
    coalesce,
    concat,
    format_string,
    from_json,
    lit,
    sequence,
    unwrap_udt,
)
from pyspark.sql.types import ArrayType

from fencerow.functions.columns import array_literal


def one_hot_array(index: Column, size: int) -> Column:
    """One-hot encode ``index`` as an integer array of length ``size``; null if it is null."""
    one_then_zeros = array_prepend(array_repeat(lit(0), size), 1)
    return F.slice(concat(array_repeat(lit(0), index), one_then_zeros), 1, size)


def constant_vectors(size: int, vectors: Iterable[Mapping[int, float]]) -> Column:
    """Build a literal array of sparse vectors from index-to-value mappings, evaluated only once."""
    vector_structs = [
        {
            "type": 0,
            "size": size,
            "indices": list(vector),
            "values": list(vector.values()),
        }
        for vector in vectors
    ]
    return array_literal(vector_structs, VectorUDT())


def single_entry_vector(size: int, index: Column, value: Column) -> Column:
    """Build a sparse vector with one entry. This is slow, so use it only on small tables."""
    json_template = f'[{{"type": 0, "size": {size}, "indices": [%s], "values": [%s]}}]'
    return from_json(
        format_string(json_template, index, value), ArrayType(VectorUDT())
    )[0]


def stored_entries(vector: Column | str) -> Column:
    """Return a vector's active entries as (slot, value) pairs, without densifying it."""
    vector_struct = unwrap_udt(vector)
    values = vector_struct["values"]
    indices = coalesce(vector_struct["indices"], sequence(lit(0), F.size(values) - 1))
    return arrays_zip(indices, values).cast("array<struct<slot: int, value: double>>")
