"""Image preprocessing jobs: validation, resizing, filtering, pooling, augmentation, batching and compression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.vectors import label_vector
from fitloom.operators import images
from fitloom.operators.sampling import assign_batches
from fitloom.operators.splitting import part
from fitloom.operators.wide_pca import LeadingComponents
from fitloom.plans.catalog import job
from fitloom.runtime.batches import repartition_for_heavy_compute
from fitloom.runtime.storage import write_unsorted
from fitloom.sources.images import NUM_CLASSES, pixel_status, read_images
from fitloom.sources.outputs import JobOutput
from fitloom.sources.tables import read_table

KEY = "image_id"

# Input size and per-channel mean and standard deviation expected by common pretrained networks.
PRETRAINED_IMAGE_SIZE = 224
PRETRAINED_MEANS = (0.485, 0.456, 0.406)
PRETRAINED_STDS = (0.229, 0.224, 0.225)

_BLUR = images.gaussian_kernel(size=5, sigma=1)
FILTER_BANK = {
    "horizontal": [images.HORIZONTAL_EDGES],
    "vertical": [images.VERTICAL_EDGES],
    "sharpen": [images.SHARPEN],
    "negative": [images.NEGATIVE],
    "gaussian": [_BLUR],
    "box": [images.box_kernel(11)],
    "resharpened": [_BLUR, images.SHARPEN],
}


@job
def image_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid images as scaled channel-first tensors and quarantine invalid ones."""
    output = JobOutput(spark, output_dir)
    raw = read_table(spark, data_dir, "images")
    validated = raw.withColumns(
        {
            "status": pixel_status(),
            "label_vector": label_vector(F.col("label"), NUM_CLASSES),
        }
    )
    tensors = images.to_tensors(
        repartition_for_heavy_compute(validated.filter(F.col("status") == "ok"), KEY)
    )
    output_cols = [KEY, "dataset", "split", "status", "shape", "tensor", "label_vector"]
    valid_df = write_unsorted(
        tensors.select(output_cols), output.path("tensors"), ["dataset", "split"]
    )
    invalid_df = output.table("quarantine", validated.filter(F.col("status") != "ok"))
    return valid_df.unionByName(invalid_df, allowMissingColumns=True).select(
        output_cols
    )


@job
def image_resize_normalize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each photo as a normalised 3x224x224 tensor for pretrained networks and return per-channel statistics."""
    # Both steps are linear, so normalising before upscaling gives the same values at lower cost.
    normalized = images.normalize_images(
        _read_photos(spark, data_dir), PRETRAINED_MEANS, PRETRAINED_STDS
    )
    path = JobOutput(spark, output_dir).path("tensors")
    pixels_df = normalized.drop("dataset", "split", "label")
    tensors = images.resize_to_tensors(
        pixels_df, PRETRAINED_IMAGE_SIZE, PRETRAINED_IMAGE_SIZE, path
    )
    channels = tensors.select(
        "*",
        F.posexplode(F.arrays_zip(*images.PLANE_FIGURES)).alias("channel", "figures"),
    )
    diagonal = F.slice(
        "diagonals", F.col("channel") * PRETRAINED_IMAGE_SIZE + 1, PRETRAINED_IMAGE_SIZE
    )
    return channels.select(KEY, "channel", "figures.*", diagonal.alias("diagonal"))


@job
def image_edge_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert photos to grayscale and detect horizontal and vertical edges, using mirror padding."""
    filters = {
        "grey": [],
        "horizontal_edges": [images.HORIZONTAL_EDGES],
        "vertical_edges": [images.VERTICAL_EDGES],
    }
    grayscale_df = images.grayscale(_read_photos(spark, data_dir))
    return images.filter_images(
        grayscale_df, filters, border="mirror", flip=True
    ).select(KEY, *filters)


@job
def image_filter_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply seven edge, sharpening and blurring filters to each grayscale photo."""
    filtered = images.filter_images(
        images.grayscale(_read_photos(spark, data_dir)), FILTER_BANK
    )
    return filtered.unpivot(KEY, list(FILTER_BANK), "filter_name", "filtered")


@job
def image_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 2x2 and 3x3 max and average pooling to valid images of any shape."""
    valid_df = (
        read_table(spark, data_dir, "images")
        .filter(pixel_status() == "ok")
        .drop("dataset", "split", "label")
    )
    return images.pool_images(
        repartition_for_heavy_compute(valid_df, KEY), [(2, 2), (3, 3)]
    ).select(
        KEY,
        F.col("window_height").alias("pool_size"),
        F.col("height").alias("out_height"),
        F.col("width").alias("out_width"),
        F.col("max_pooled").cast("array<int>"),
        "avg_pooled",
    )


@job
def image_augmentation(
    spark: SparkSession, data_dir: str, epochs: int = 2
) -> DataFrame:
    """Randomly rotate, shear, zoom, shift and flip each training photo, independently for each epoch."""
    photos = part(_read_photos(spark, data_dir), "train")
    photos_by_epoch = photos.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs)))
    )
    augmented = images.Augmentation().apply(photos_by_epoch, [KEY, "epoch"])
    return augmented.select(KEY, "epoch", "label", *images.AUGMENTATION_DRAWS, "pixels")


@job
def minibatch_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dataset's training images to mini-batches of 32, reshuffled for each of five epochs."""
    train_df = part(read_table(spark, data_dir, "images"), "train").select(
        KEY, "dataset"
    )
    assignments = assign_batches(
        train_df, [KEY], batch_size=32, epochs=5, by=["dataset"]
    )
    return assignments.select(KEY, "epoch", "dataset", "n_batches", "batch_no")


def _read_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_heavy_compute(read_images(spark, data_dir, "photos32"), KEY)


@job
def photo_principal_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit PCA on standardised photos, retaining 85% of the variance, and write the components and per-photo scores."""
    output = JobOutput(spark, output_dir)
    photos = read_images(spark, data_dir, "photos32")
    model = LeadingComponents(keep=0.85, features="pixels").fit(photos)
    output.table(
        "scores",
        model.transform(repartition_for_heavy_compute(photos, KEY)).select(
            KEY, "scores"
        ),
    )
    return output.table("components", model.component_table(spark)).drop("error")
