"""Batch and streaming inference for trained networks, and conversion of their weights to and from DataFrames."""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.columns import column
from fitloom.functions.vectors import argmax
from fitloom.neural.architectures import Architecture
from fitloom.neural.replica import forward
from fitloom.runtime.batches import map_vectors
from fitloom.runtime.stages import Fitted

_MAX_CHUNK_ELEMENTS = 1 << 18


def scoring_chunks(architecture: Architecture, num_rows: int) -> Iterator[slice]:
    """Return row slices sized to bound the memory used by the widest layer."""
    layout = architecture.layout
    first_map_size = (
        math.prod(architecture.input.shape[:2]) * layout.filters[0] if layout else 0
    )
    chunk_size = max(
        16, _MAX_CHUNK_ELEMENTS // max(first_map_size, *architecture.dense_widths)
    )
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


@dataclass
class Network(Fitted):
    """Adds the raw `scores` and the prediction: the top-scoring class (lowest index on ties) or the regression value.

    Scoring runs in double precision so that a row's scores do not depend on its position in a batch.
    """

    architecture: Architecture
    weights: np.ndarray
    features: str = "features"
    output: str = "prediction"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scores = F.col("scores")
        prediction = {
            "cross_entropy": argmax(scores),
            "binary_cross_entropy": (scores[0] > 0).cast("int"),
            "squared_error": scores[0],
        }[self.architecture.loss]
        return dataset.withColumn(
            "scores", self.outputs(column(self.features))
        ).withColumn(self.output, prediction)

    def outputs(self, features: Column) -> Column:
        """Return the last layer's outputs as a Column. Returns null for null input."""
        return self._forward(features, embedding=False)

    def embedding(self, features: Column) -> Column:
        """Return the last layer's input activations as a Column. Returns null for null input."""
        return self._forward(features, embedding=True)

    def with_head(self, head: "Network") -> "Network":
        """Return a copy with the last layer replaced by `head`, a single layer trained on this network's embedding."""
        old_head_size = (
            self.architecture.dense_widths[-2] + 1
        ) * self.architecture.outputs
        new_architecture = replace(
            self.architecture,
            outputs=head.architecture.outputs,
            loss=head.architecture.loss,
        )
        return replace(
            self,
            architecture=new_architecture,
            weights=np.r_[self.weights[:-old_head_size], head.weights],
        )

    def _forward(self, features: Column, embedding: bool) -> Column:
        architecture = self.architecture
        broadcast_weights = SparkSession.active().sparkContext.broadcast(self.weights)

        def forward_batch(batch: np.ndarray) -> np.ndarray:
            if batch.shape[1] != math.prod(architecture.input.shape):
                raise ValueError(
                    f"Rows of {batch.shape[1]} values do not fit an input of {architecture.input.shape}"
                )
            tensors = architecture.views(
                np.asarray(broadcast_weights.value, np.float64)
            )
            results = (
                forward(architecture, tensors, batch[chunk])
                for chunk in scoring_chunks(architecture, len(batch))
            )
            return np.concatenate(
                [
                    embeddings if embedding else outputs
                    for embeddings, outputs in results
                ]
            )

        return map_vectors(features, forward_batch)

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per `tensor`, holding its `shape` and its `weights` in row-major order."""
        shapes = self.architecture.tensor_shapes()
        offsets = np.cumsum([0, *map(math.prod, shapes.values())], dtype=np.int32)
        data = {
            "tensor": list(shapes),
            "shape": pa.array(shapes.values(), pa.list_(pa.int32())),
            "weights": pa.ListArray.from_arrays(offsets, self.weights),
        }
        return spark.createDataFrame(pa.table(data))

    @classmethod
    def from_weight_table(
        cls, architecture: Architecture, weights_df: DataFrame, **columns: str
    ) -> "Network":
        """Load a network from `weight_table` output. Raise if a tensor is missing, duplicated or the wrong shape."""
        shapes = architecture.tensor_shapes()
        flat_tensors = []
        arrow_table = (
            weights_df.filter(F.col("tensor").isin(*shapes))
            .limit(len(shapes) + 1)
            .toArrow()
        )
        names = arrow_table["tensor"].to_pylist()
        for name, shape in shapes.items():
            if names.count(name) != 1:
                raise ValueError(
                    f"Expected tensor {name} once, but found it {names.count(name)} times"
                )
            stored_shape, values = (
                arrow_table[field][names.index(name)] for field in ("shape", "weights")
            )
            if stored_shape.as_py() != list(shape) or len(values) != math.prod(shape):
                raise ValueError(f"Tensor {name} does not have the shape {list(shape)}")
            flat_tensors.append(values.values.to_numpy())
        return cls(architecture, np.concatenate(flat_tensors), **columns)

    def saved_state(self) -> dict:
        weights_df = self.weight_table(SparkSession.active())
        return {
            **super().saved_state(),
            "architecture": asdict(self.architecture),
            "weights": weights_df,
        }

    @classmethod
    def from_saved_state(
        cls, architecture: dict, weights: DataFrame, **columns: str
    ) -> "Network":
        return cls.from_weight_table(
            Architecture.from_description(architecture), weights, **columns
        )
