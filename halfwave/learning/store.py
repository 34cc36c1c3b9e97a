"""Save and load models (named tuples of arrays) as Parquet tables with one row per array."""

from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from halfwave.sinks.publish import publish

Model = TypeVar("Model", bound=NamedTuple)

_SCHEMA = "name string, dtype string, shape array<bigint>, values array<double>"


def save_model(spark: SparkSession, model: NamedTuple, path: str) -> None:
    """Write ``model`` to ``path``, which must not exist yet."""
    arrays = [np.asarray(array) for array in model]
    table = pa.table(
        {
            "name": model._fields,
            "dtype": [array.dtype.name for array in arrays],
            "shape": [array.shape for array in arrays],
            "values": [array.ravel().astype(np.float64) for array in arrays],
        }
    )
    publish(spark.createDataFrame(table, _SCHEMA), path)


def load_model(spark: SparkSession, model_type: type[Model], path: str) -> Model:
    """Load a model of ``model_type`` written by ``save_model``."""
    arrays = {
        row["name"]: np.array(row["values"]).astype(row["dtype"]).reshape(row["shape"])
        for row in spark.read.schema(_SCHEMA).parquet(path).collect()
    }
    if arrays.keys() != set(model_type._fields):
        raise ValueError(
            f"{path} holds no {model_type.__name__}: it has {sorted(arrays)}"
        )
    return model_type(**arrays)
