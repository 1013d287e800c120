"""Batch and streaming inference with a pretrained convolutional classifier."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.columns import column
from fitloom.functions.vectors import argmax
from fitloom.neural import convolutional
from fitloom.neural.architectures import ConvolutionalLayout, Input
from fitloom.neural.network import Network, scoring_chunks
from fitloom.runtime.batches import map_vectors


class PretrainedClassifier:
    """A convolutional classifier loaded from a weight table.

    Each block and dense layer is one Arrow step, and Spark runs the chain as a single plan node.
    Missing, duplicate or wrongly shaped tensors raise an error, as do images of the wrong size.
    Null images produce null outputs.
    """

    def __init__(
        self,
        layout: ConvolutionalLayout,
        source: Input,
        num_classes: int,
        weights_df: DataFrame,
    ):
        self._architecture = layout.build(source, num_classes)
        weights = Network.from_weight_table(self._architecture, weights_df).weights
        self._tensors = self._architecture.views(np.asarray(weights, np.float64))

    def with_features(
        self, images_df: DataFrame, pixels_col: str = "pixels"
    ) -> DataFrame:
        """Add `features`, the last block's output flattened in (channel, y, x) order."""
        df = images_df.withColumn("features", column(pixels_col))
        input_spec = self._architecture.input
        for block in range(self._architecture.layout.blocks):
            feature_maps, input_spec = self._convolved(
                F.col("features"), input_spec, block
            )
            df = df.withColumn("features", feature_maps)
        return df

    def with_scores(
        self, images_df: DataFrame, pixels_col: str = "pixels"
    ) -> DataFrame:
        """Add `features`, raw `scores` and their argmax as `prediction`. Ties go to the lowest class index."""
        df = self.with_features(images_df, pixels_col).withColumn(
            "scores", F.col("features")
        )
        for layer_name in self._architecture.dense_names:
            df = df.withColumn("scores", self._dense(F.col("scores"), layer_name))
        return df.withColumn("prediction", argmax(F.col("scores")))

    def _convolved(
        self, feature_maps: Column, source: Input, block: int
    ) -> tuple[Column, Input]:
        """Apply a convolutional block and return its output with the next block's input spec."""
        architecture = self._architecture
        prefixes = (f"conv{block + 1}_", f"norm{block + 1}_")
        tensors = {
            name: tensor
            for name, tensor in self._tensors.items()
            if name.startswith(prefixes)
        }

        def convolve(batch: np.ndarray) -> np.ndarray:
            if batch.shape[1] != math.prod(source.shape):
                raise ValueError(
                    f"Rows of {batch.shape[1]} values do not fit an input of {source.shape}"
                )
            chunks = (
                source.arrange(batch[chunk], np.float64)
                for chunk in scoring_chunks(architecture, len(batch))
            )
            outputs = (
                convolutional.forward(
                    architecture.layout, block, tensors, x, training=False
                )
                for x in chunks
            )
            return np.concatenate(
                [
                    activations.output.transpose(3, 1, 0, 2).copy()
                    for activations in outputs
                ]
            )

        _, channels, height, width = convolve(
            np.zeros((1, math.prod(source.shape)))
        ).shape
        return map_vectors(feature_maps, convolve), Input(
            (height, width, channels), channels_first=True
        )

    def _dense(self, inputs: Column, layer_name: str) -> Column:
        """Apply a dense layer, followed by ReLU unless it is the output layer."""
        weight, bias = (
            self._tensors[f"{layer_name}_{suffix}"] for suffix in ("weight", "bias")
        )
        lower_bound = -np.inf if layer_name == self._architecture.dense_names[-1] else 0
        return map_vectors(
            inputs, lambda batch: np.maximum(batch @ weight.T + bias, lower_bound)
        )
