"""Jobs over captured images and labels: cleaning, pairing, preparation,
quality reports, profiles and model scoring.

Jobs that score or slice take a dataset, model or range; when none is given
they use the largest dataset and the first valid model whose input size fits
it, so every job can run over the whole tables without extra arguments.

Jobs that sort out unusable rows store them, with what was wrong, in the folder
``quarantine`` below ``out_dir``, by default a new folder of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshard.operators import captures, frames, models as model_ops, profiles, samples, scoring
from inkshard.session import job_dir, qualified, read_table, stored
from inkshard.sources.attempts import first_committed, subfolders, write_attempt

DEFAULT_DATASET = "postal-forms"


def _images(spark, root):
    return read_table(spark, root, "digit_images")


def _labels(spark, root):
    return read_table(spark, root, "digit_labels")


def _models(spark, root):
    return read_table(spark, root, "model_params")


def _dataset_size(images: DataFrame, dataset: str) -> int:
    row = (
        captures.clean_captures(images).where(F.col("dataset") == dataset)
        .groupBy((F.col("height") * F.col("width")).alias("size")).count()
        .orderBy(F.col("count").desc(), "size").first()
    )
    if row is None:
        raise ValueError(f"dataset {dataset!r} has no clean captures")
    return int(row["size"])


def _model_for(spark, root, dataset: str, model_id: int | None) -> int:
    if model_id is not None:
        return model_id
    return model_ops.pick_model(_models(spark, root), _dataset_size(_images(spark, root), dataset), (50, 10))


def pair_images_labels(spark: SparkSession, root: str) -> DataFrame:
    """Clean captures joined with their usable current labels."""
    return captures.pair_images_labels(_images(spark, root), _labels(spark, root))


def prepare_training_samples(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Trainer input from captures with dense sample ids, features and targets,
    stored by dataset and split. Malformed captures and unusable labels go to
    quarantine."""
    out_dir = qualified(spark, out_dir) or job_dir(spark, "prepare_training_samples", fresh=True)
    images, labels = _images(spark, root), _labels(spark, root)
    stored(captures.malformed_captures(images), f"{out_dir}/quarantine/captures")
    stored(captures.one_hot_labels(labels)[1], f"{out_dir}/quarantine/labels")
    prepared = captures.prepare_training_samples(images, labels).drop("pixels")
    return stored(prepared, f"{out_dir}/samples", partition_by=("dataset", "split"))


def slice_samples(spark: SparkSession, root: str, dataset: str = DEFAULT_DATASET, split: str = "train",
                  start: int = 0, end: int | None = None) -> DataFrame:
    """Prepared samples of one dataset split with start <= sample_id < end."""
    return samples.slice_samples(
        captures.prepared(_images(spark, root), _labels(spark, root)), dataset, split, start, end
    )


def normalize_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Every clean capture's pixels as features in [0, 1]."""
    caps = captures.clean_captures(_images(spark, root))
    return frames.normalize_pixels(caps).select("dataset", "split", "position", "image_id", "features")


def reshape_image(spark: SparkSession, root: str) -> DataFrame:
    """Every clean capture's features as a height x width matrix."""
    caps = frames.normalize_pixels(captures.clean_captures(_images(spark, root)))
    return frames.reshape_image(caps).select("dataset", "split", "position", "image")


def flatten_image(spark: SparkSession, root: str) -> DataFrame:
    """The reshaped matrices flattened back into feature vectors."""
    return frames.flatten_image(reshape_image(spark, root)).select("dataset", "split", "position", "features")


def one_hot_labels(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One-hot targets of every usable current label. Keys whose label is null or
    out of range go to quarantine, with the value seen."""
    ok, bad = captures.one_hot_labels(_labels(spark, root))
    stored(bad, f"{qualified(spark, out_dir) or job_dir(spark, 'one_hot_labels', fresh=True)}/quarantine")
    return ok


def replicate_samples(spark: SparkSession, root: str, dataset: str = DEFAULT_DATASET, split: str = "train",
                      copies: int = 3) -> DataFrame:
    """A prepared dataset split enlarged ``copies`` times in order."""
    return samples.replicate(captures.prepared(_images(spark, root), _labels(spark, root)), dataset, split, copies)


def assign_shards(spark: SparkSession, root: str, dataset: str = DEFAULT_DATASET, split: str = "train",
                  shards: int = 4, remainder: str = "drop") -> DataFrame:
    """Contiguous equal shards of a prepared training set."""
    return samples.assign_shards(
        captures.prepared(_images(spark, root), _labels(spark, root)), dataset, split, shards, remainder
    )


def shard_label_balance(spark: SparkSession, root: str, dataset: str = DEFAULT_DATASET, shards: int = 4) -> DataFrame:
    """Digit classes per shard of a training set, zero counts included."""
    return samples.shard_label_balance(captures.prepared(_images(spark, root), _labels(spark, root)), dataset, shards)


def merge_captures(spark: SparkSession, batch: DataFrame, table_dir: str) -> DataFrame:
    """Merge capture records into the keyed table below ``table_dir``: the latest
    ingested version of a key wins, so batches may come in any order and repeat.

    Each merge writes a new version of the table; readers of the one before are not
    disturbed, and a merge that was stopped leaves no version. One merge may run at
    a time."""
    versions = [v for v in subfolders(table_dir, "version=") if first_committed(f"{table_dir}/{v}")]
    if versions:
        batch = spark.read.parquet(first_committed(f"{table_dir}/{versions[-1]}")).unionByName(
            batch.select(*captures.CAPTURE_TABLE))
    number = int(versions[-1].partition("=")[2]) + 1 if versions else 1
    return spark.read.parquet(write_attempt(captures.upsert_capture_table(batch), f"{table_dir}/version={number:08d}"))


def upsert_capture_table(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """The keyed current-image table after merging all captures into it; without
    ``table_dir``, into a new one."""
    return merge_captures(spark, _images(spark, root), qualified(spark, table_dir) or job_dir(spark, "capture_table", fresh=True))


def duplicate_captures(spark: SparkSession, root: str) -> DataFrame:
    return captures.duplicate_captures(_images(spark, root))


def current_labels(spark: SparkSession, root: str) -> DataFrame:
    return captures.current_labels(_labels(spark, root)).drop("last_labelled_at")


def malformed_captures(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Capture rows that cannot become samples; quarantine also holds their records."""
    out_dir = qualified(spark, out_dir) or job_dir(spark, "malformed_captures", fresh=True)
    return stored(captures.malformed_captures(_images(spark, root)), f"{out_dir}/quarantine").drop("record")


def count_samples(spark: SparkSession, root: str) -> DataFrame:
    return captures.count_samples(_images(spark, root), _labels(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return captures.class_balance(_images(spark, root), _labels(spark, root))


def writer_volume(spark: SparkSession, root: str) -> DataFrame:
    return captures.writer_volume(_images(spark, root))


def capture_volume_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Captures, distinct writers and distinct images, in all and by dataset, split and month."""
    return profiles.capture_volume(_images(spark, root))


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return captures.label_conflicts(_labels(spark, root))


def unlabelled_captures(spark: SparkSession, root: str) -> DataFrame:
    return captures.unlabelled_captures(_images(spark, root), _labels(spark, root))


def orphan_labels(spark: SparkSession, root: str) -> DataFrame:
    return captures.orphan_labels(_images(spark, root), _labels(spark, root))


def label_noise_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Captures whose label disagrees with the majority of identical images."""
    return captures.label_noise_candidates(_images(spark, root), _labels(spark, root))


def train_test_overlap(spark: SparkSession, root: str) -> DataFrame:
    return captures.train_test_overlap(_images(spark, root))


def duplicate_pixel_groups(spark: SparkSession, root: str) -> DataFrame:
    return captures.duplicate_pixel_groups(_images(spark, root))


def pixel_statistics(spark: SparkSession, root: str) -> DataFrame:
    return profiles.pixel_statistics(_images(spark, root))


def mean_image_per_class(spark: SparkSession, root: str) -> DataFrame:
    return profiles.mean_image_per_class(_images(spark, root), _labels(spark, root))


def capture_latency(spark: SparkSession, root: str) -> DataFrame:
    return profiles.capture_latency(_images(spark, root))


def position_gaps(spark: SparkSession, root: str) -> DataFrame:
    return profiles.position_gaps(_images(spark, root))


def approx_distinct_images(spark: SparkSession, root: str) -> DataFrame:
    return profiles.approx_distinct_images(_images(spark, root))


def approx_ink_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles.approx_ink_quantiles(_images(spark, root))


def approx_writer_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    return profiles.approx_writer_heavy_hitters(_images(spark, root))


def validate_model_params(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every stored model with its status; those that are not ok go to quarantine."""
    models = _models(spark, root)
    checked = model_ops.validate_model_params(models)
    bad = models.join(checked.where("status <> 'ok'").select("model_id", "status"), "model_id")
    stored(bad, f"{qualified(spark, out_dir) or job_dir(spark, 'validate_model_params', fresh=True)}/quarantine")
    return checked


def explode_model_params(spark: SparkSession, root: str) -> DataFrame:
    return model_ops.explode_model_params(_models(spark, root))


def model_param_norms(spark: SparkSession, root: str) -> DataFrame:
    return model_ops.model_param_norms(_models(spark, root))


def predict_digits(spark: SparkSession, root: str, model_id: int | None = None,
                   dataset: str = DEFAULT_DATASET) -> DataFrame:
    """Probabilities and predicted digit of every clean capture fitting the model."""
    model_id = _model_for(spark, root, dataset, model_id)
    return scoring.predict_digits(_images(spark, root), _models(spark, root), model_id)


def evaluate_model(spark: SparkSession, root: str, model_id: int | None = None,
                   dataset: str = DEFAULT_DATASET, split: str = "test") -> DataFrame:
    model_id = _model_for(spark, root, dataset, model_id)
    return scoring.evaluate_model(_images(spark, root), _labels(spark, root), _models(spark, root), model_id, dataset, split)


def evaluate_all_models(spark: SparkSession, root: str) -> DataFrame:
    return scoring.evaluate_all_models(_images(spark, root), _labels(spark, root), _models(spark, root))


def select_best_model(spark: SparkSession, root: str) -> DataFrame:
    return scoring.select_best_model(_images(spark, root), _labels(spark, root), _models(spark, root))


def confusion_matrix(spark: SparkSession, root: str, model_id: int | None = None,
                     dataset: str = DEFAULT_DATASET, split: str = "test") -> DataFrame:
    model_id = _model_for(spark, root, dataset, model_id)
    return scoring.confusion_matrix(_images(spark, root), _labels(spark, root), _models(spark, root), model_id, dataset, split)


def per_class_accuracy(spark: SparkSession, root: str, model_id: int | None = None,
                       dataset: str = DEFAULT_DATASET, split: str = "test") -> DataFrame:
    model_id = _model_for(spark, root, dataset, model_id)
    return scoring.per_class_accuracy(_images(spark, root), _labels(spark, root), _models(spark, root), model_id, dataset, split)


def per_writer_accuracy(spark: SparkSession, root: str, model_id: int | None = None,
                        dataset: str = DEFAULT_DATASET, split: str = "test") -> DataFrame:
    model_id = _model_for(spark, root, dataset, model_id)
    return scoring.per_writer_accuracy(_images(spark, root), _labels(spark, root), _models(spark, root), model_id, dataset, split)


def misclassified_top_k(spark: SparkSession, root: str, model_id: int | None = None,
                        dataset: str = DEFAULT_DATASET, split: str = "test", k: int = 20) -> DataFrame:
    model_id = _model_for(spark, root, dataset, model_id)
    return scoring.misclassified_top_k(_images(spark, root), _labels(spark, root), _models(spark, root), model_id, dataset, split, k)
