"""Tests for image ingestion, resizing, filtering, augmentation and batching, using NumPy reference implementations."""

import math
from pathlib import Path

import numpy as np
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import functions as F

from fitloom.plans import pictures
from tests.brute_force import correlate, resize
from tests.support import collect, latest_plans, matrix, read_frame, read_images


def photos(data_dir):
    images = read_images(data_dir, "photos32", labelled=False)
    return dict(zip(images.image_id, matrix(images.pixels).reshape(-1, 32, 32, 3)))


def test_resize_normalize_writes_full_tensors_without_output_dir(spark, small_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("output-*"))
    result = collect(pictures.image_resize_normalize(spark, small_dir))
    originals = photos(small_dir)

    (output_dir,) = set(checkpoint_dir.glob("output-*")) - existing_dirs
    tensors = (
        collect(spark.read.parquet(f"{output_dir}/tensors"))
        .set_index("image_id")
        .tensor
    )
    assert len(result) == 3 * len(originals) == 3 * len(tensors)
    for row in result.itertuples():
        mean, std = [(0.485, 0.229), (0.456, 0.224), (0.406, 0.225)][row.channel]
        expected = (
            resize(originals[row.image_id][..., row.channel], 224, 224) / 255 - mean
        ) / std
        stats = [
            row.mean_value,
            row.std_value,
            row.min_value,
            row.max_value,
            *row.diagonal,
        ]
        assert_allclose(
            stats,
            [
                expected.mean(),
                expected.std(),
                expected.min(),
                expected.max(),
                *expected.diagonal(),
            ],
            atol=1e-9,
        )
        assert_allclose(
            tensors[row.image_id].reshape(3, 224, 224)[row.channel], expected, atol=1e-6
        )


def test_filter_bank(spark, small_dir):
    result = collect(pictures.image_filter_bank(spark, small_dir), "image_id")

    greyscale = (
        np.array(list(photos(small_dir).values())) @ [0.2125, 0.7154, 0.0721] / 255
    )
    gaussian = np.exp(-(np.mgrid[-2:3, -2:3] ** 2).sum(axis=0) / 2)
    kernels = {
        "horizontal": np.array([[1, 1, 1], [0, 0, 0], [-1, -1, -1]]),
        "vertical": np.array([[-1, 0, 1]] * 3),
        "sharpen": np.array([[0, -1, 0], [-1, 5, -1], [0, -1, 0]]),
        "negative": np.array([[-1]]),
        "gaussian": gaussian / gaussian.sum(),
        "box": np.ones((11, 11)),
    }
    expected = {name: correlate(greyscale, kernel) for name, kernel in kernels.items()}
    expected["resharpened"] = correlate(expected["gaussian"], kernels["sharpen"])
    assert len(result) == 7 * len(greyscale)
    for name, images in expected.items():
        assert_allclose(
            matrix(result.filtered[result.filter_name == name]),
            images.reshape(-1, 1024),
            atol=1e-11,
        )


def remap(image, inverse_map):
    result = np.zeros_like(image)
    for row, col in np.ndindex(32, 32):
        x, y = (round(value + 15.5) for value in inverse_map(col - 15.5, row - 15.5))
        if 0 <= x < 32 and 0 <= y < 32:
            result[row, col] = image[y, x]
    return result


def augment(image, params):
    angle = math.radians(params.angle)
    shear_factor = math.tan(math.radians(params.shear))
    cos, sin = math.cos(angle), math.sin(angle)
    image = remap(image, lambda x, y: (x * cos - y * sin, x * sin + y * cos))
    image = remap(
        image, lambda x, y: ((x + y * shear_factor) / params.zoom, y / params.zoom)
    )
    image = remap(image, lambda x, y: (x + params.shift_x, y + params.shift_y))
    return image[:, ::-1] if params.flipped else image


def test_augmentation_matches_sampled_parameters(spark, small_dir):
    result = collect(pictures.image_augmentation(spark, small_dir))
    originals = photos(small_dir)

    assert (
        len(result)
        == 2
        * (read_images(small_dir, "photos32", labelled=False).split == "train").sum()
    )
    assert result.angle.nunique() == len(result)
    assert (
        result[["angle", "shear"]].abs().max(axis=None) <= 10
        and result.zoom.between(0.8, 1.2).all()
    )
    assert set(result.shift_x) == set(result.shift_y) == {-2, -1, 0, 1, 2} and set(
        result.flipped
    ) == {False, True}
    for row in result.itertuples():
        assert_array_equal(row.pixels, augment(originals[row.image_id], row).ravel())


def test_minibatches_are_full_and_reshuffled(spark, odd_dir):
    result = collect(pictures.minibatch_assignment(spark, odd_dir), "image_id")
    images = read_frame(odd_dir, "images")

    for dataset, n_images in (
        images[images.split == "train"].dataset.value_counts().items()
    ):
        assignments = [
            rows.batch_no
            for _, rows in result[result.dataset == dataset].groupby("epoch")
        ]
        assert len(assignments) == 5
        assert all(
            sorted(assignment) == [i // 32 for i in range(n_images)]
            for assignment in assignments
        )
        assert set(result.n_batches[result.dataset == dataset]) == {
            math.ceil(n_images / 32)
        }
        assert len(set(map(tuple, assignments))) == (5 if n_images > 32 else 1)


def test_ingest_writes_valid_images_and_quarantines_invalid(spark, small_dir, out):
    result = collect(pictures.image_ingest(spark, small_dir, out))

    expected = result.query(
        "status == 'ok' and dataset == 'digits8' and split == 'test'"
    )
    assert spark.read.parquet(
        f"{out}/tensors/dataset=digits8/split=test"
    ).count() == len(expected)
    assert set(collect(spark.read.parquet(f"{out}/quarantine")).image_id) == set(
        result.image_id[result.status != "ok"]
    )


def test_ingest_writes_tensors_without_sorting(spark, small_dir, out):
    pictures.image_ingest(spark, small_dir, out)

    (plan,) = [
        plan
        for plan in latest_plans(spark, 5)
        if f"{out}/tensors" in plan and "WriteFiles" in plan
    ]
    assert ") Sort" not in plan


def test_filter_bank_repartitions_skewed_input(spark, out):
    dataset_expr = "if(id < 100, 'photos32', 'digits8') AS dataset"
    image_exprs = [
        "32 AS height",
        "32 AS width",
        "3 AS channels",
        "array_repeat(7S, 3072) AS pixels",
    ]
    images_df = spark.range(800, numPartitions=8).selectExpr(
        "id AS image_id", dataset_expr, "'test' split", "1 label", *image_exprs
    )
    images_df.write.parquet(f"{out}/images.parquet")

    partition_sizes = collect(
        pictures.image_filter_bank(spark, out).groupBy(F.spark_partition_id()).count()
    )["count"]
    assert partition_sizes.sum() == 700 and partition_sizes.max() < 350
