"""Base classes and persistence helpers for estimators and fitted models.

Steps are both dataclasses and MLlib pipeline stages. They can be used in a ``pyspark.ml.Pipeline``
alongside built-in stages, and a fitted step can be saved alone or as part of a ``PipelineModel``.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Callable
from typing import TypeVar, get_args, get_type_hints

from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

from fencerow.sources.store import VersionedFolder, read_text, write_text


class Step(Estimator):
    """Base estimator holding step settings; ``fit`` runs Spark jobs to build a ``FittedStep``."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class FittedStep(Model, MLWritable, MLReadable):
    """Base fitted model; ``transform`` is lazy and supports batch and streaming DataFrames."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _StepWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StepReader(cls)


Fitted = TypeVar("Fitted", bound=FittedStep)


def save_step(spark: SparkSession, step: FittedStep, path: str) -> str:
    """Save ``step`` as the latest version under ``path`` and return that version's directory."""
    return VersionedFolder(spark, path).add(step.write().session(spark).save)


def load_step(spark: SparkSession, kind: type[Fitted], path: str) -> Fitted:
    """Load the latest version of the step saved under ``path``."""
    return kind.read().session(spark).load(VersionedFolder(spark, path).latest())


def load_or_fit(
    spark: SparkSession, kind: type[Fitted], path: str, fit_fn: Callable[[], Fitted]
) -> Fitted:
    """Load the step saved under ``path``, first fitting and saving it if no version exists."""
    if not VersionedFolder(spark, path).versions():
        save_step(spark, fit_fn(), path)
    return load_step(spark, kind, path)


def require_choice(name: str, value: str, choices: object) -> None:
    """Raise ``ValueError`` unless ``value`` is allowed by the ``Literal`` type ``choices``."""
    if value not in get_args(choices):
        raise ValueError(
            f"{name} must be one of {', '.join(get_args(choices))}, not {value!r}"
        )


class _StepWriter(MLWriter):
    """Writes DataFrames and nested models to per-field subdirectories, and other fields as JSON."""

    def __init__(self, step: FittedStep) -> None:
        super().__init__()
        self.step = step

    def saveImpl(self, path: str) -> None:
        json_fields = {}
        for field in dataclasses.fields(self.step):
            value = getattr(self.step, field.name)
            if isinstance(value, DataFrame):
                value.hint("rebalance").write.parquet(f"{path}/{field.name}")
            elif isinstance(value, MLWritable):
                value.save(f"{path}/{field.name}")
            else:
                json_fields[field.name] = value
        step_class = type(self.step)
        metadata = {
            "class": f"{step_class.__module__}.{step_class.__name__}",
            "fields": json_fields,
        }
        write_text(self.sparkSession, f"{path}/metadata", json.dumps(metadata))


class _StepReader(MLReader):
    """Loads a step saved by ``_StepWriter``, resolving nested model classes from type hints."""

    def __init__(self, kind: type[FittedStep]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> FittedStep:
        values = json.loads(read_text(self.sparkSession, f"{path}/metadata"))["fields"]
        type_hints = get_type_hints(self.kind)
        for field in dataclasses.fields(self.kind):
            if field.name not in values:
                field_type, *_ = get_args(type_hints[field.name]) or [
                    type_hints[field.name]
                ]
                loader = (
                    self.sparkSession.read.parquet
                    if field_type is DataFrame
                    else field_type.load
                )
                values[field.name] = loader(f"{path}/{field.name}")
        return self.kind(**values)
