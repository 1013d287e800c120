"""Readers for labelled images. Pixels are flattened channel-last, with `height`, `width` and `channels` columns."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.sources.tables import read_table

NUM_CLASSES = 10

# Image shape (height, width, channels) for each dataset.
SHAPES = {"digits8": (8, 8, 1), "digits28": (28, 28, 1), "photos32": (32, 32, 3)}


def pixel_status() -> Column:
    """Return `ok` if the pixel count matches the row's declared shape, otherwise `no_pixels` or `wrong_size`."""
    expected_size = F.col("height").cast("double") * F.col("width") * F.col("channels")
    status = F.when(F.col("pixels").isNull(), "no_pixels")
    return status.when(F.size("pixels") != expected_size, "wrong_size").otherwise("ok")


def has_expected_shape(dataset: str) -> Column:
    """Check whether a row's pixel count matches the dataset's image shape."""
    return F.size("pixels").eqNullSafe(math.prod(SHAPES[dataset]))


def read_images(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read a dataset's images that have the expected pixel count, including unlabelled ones."""
    images = read_table(spark, data_dir, "images").filter(
        (F.col("dataset") == dataset) & has_expected_shape(dataset)
    )
    return images.withColumns(
        dict(zip(("height", "width", "channels"), map(F.lit, SHAPES[dataset])))
    )


def read_image_examples(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read a dataset's valid, labelled images as `(image_id, split, label, features)`."""
    labelled = read_images(spark, data_dir, dataset).filter(F.col("label").isNotNull())
    return labelled.select(
        "image_id", "split", "label", F.col("pixels").alias("features")
    )
