"""Face-image jobs: a low-rank basis learned from training subjects.

Valid images are ``face_images`` counted once per ``image_id`` (repeated rows
are whole-row copies) whose ``pixels`` list is present and exactly
``height·width`` long.  Pixels are grey values 0-255 in column-major order.
Subjects are ordered by ``subject_id``; all but the last two train the basis
and the last two are held out.

The basis is the SVD of the centred training images (training mean
subtracted), components in descending σ, σ below ``1e-9·σ₁`` dropped and each
component's largest-magnitude entry made positive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statspark.functions.scalar import column_major_from_row_major, rescale_pixels
from statspark.operators.basis import (
    Basis,
    basis_describe,
    basis_fit,
    basis_fit_approx,
    basis_project,
    basis_reconstruct,
    center_vectors,
    cumulative_share,
    explode_weights,
    largest_weights,
    mean_vector,
    pixel_grid,
    rank_error_curve,
    rank_for,
    top_components,
)
from statspark.operators.cleaning import dedupe, split_quarantine, write_clean_and_quarantine
from statspark.operators.joins import assign_groups, global_row_number, lookup_components
from statspark.operators.nearest import nearest_centres
from statspark.operators.prepare import expand_features
from statspark.operators.split import split_by_group
from statspark.operators.wide_basis import basis_tables
from statspark.plans.reconstruction import first_per_group, holdout_reconstruction
from statspark.session import materialize, work_dir
from statspark.sources.images import decoded_to_gray, scan_gray_images
from statspark.sources.tables import read_table

KEY = "image_id"
COLUMNS = ("image_id", "subject_id", "shot_no", "height", "width", "pixels")
HOLDOUT_SUBJECTS = 2
RANK_THRESHOLD = 0.95
TOP_K = 10
PROJECT_K = 10
APPROX_K = 20


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "face_images").select(*COLUMNS)


def _length_ok() -> F.Column:
    return F.size("pixels") == F.col("height") * F.col("width")


def checked_rows(raw: DataFrame) -> tuple[DataFrame, list]:
    """One row per image, and the checks that send an image to quarantine."""
    return dedupe(raw, KEY), [("null pixels", F.col("pixels").isNull()), ("wrong length", ~_length_ok())]


def clean_and_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per image; null or wrong-length pixel lists go to quarantine with a reason."""
    return split_quarantine(*checked_rows(raw))


def valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images; the checks run before the dedup shuffle."""
    raw = _raw(spark, data_dir).where(F.col("pixels").isNotNull() & _length_ok())
    return dedupe(raw, KEY)


def face_image_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean image table and its quarantine; return the clean table."""
    out = out_dir or work_dir(spark, "face_image_ingest")
    rows, checks = checked_rows(_raw(spark, data_dir))
    return write_clean_and_quarantine(rows, checks, out, COLUMNS)


def with_sides(images: DataFrame) -> DataFrame:
    """Add ``split``: 'train' for all but the last two subjects by id, else 'holdout'."""
    return split_by_group(images, "subject_id", HOLDOUT_SUBJECTS)


def face_subject_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid image's side: training subjects or the two held-out subjects."""
    return with_sides(valid_images(spark, data_dir)).select(KEY, "subject_id", "split")


@dataclass
class FaceModel:
    """Images tagged with their side and the basis learned from the training side."""
    images: DataFrame
    basis: Basis

    @property
    def train(self) -> DataFrame:
        return self.images.where(F.col("split") == "train")

    @property
    def holdout(self) -> DataFrame:
        return self.images.where(F.col("split") == "holdout")


def training_mean(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[float], int]:
    images = materialize(with_sides(valid_images(spark, data_dir)))
    mean, n = mean_vector(images.where(F.col("split") == "train"), "pixels")
    return images, list(mean), n


def face_model(spark: SparkSession, data_dir: str, persist_to: str | None = None) -> FaceModel:
    """Fit the training basis once; optionally write mean and basis for reuse."""
    images = materialize(with_sides(valid_images(spark, data_dir)))
    basis = basis_fit(images.where(F.col("split") == "train"), "pixels")
    if persist_to:
        basis.save(spark, persist_to)
        basis = Basis.load(spark, persist_to)
    return FaceModel(images, basis)


def face_mean_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pixel mean grey value over training images, with the image count."""
    _, mean, n = training_mean(spark, data_dir)
    return spark.createDataFrame([(i + 1, float(v), n) for i, v in enumerate(mean)],
                                 "pixel int, mean double, n_images bigint")


def face_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid image minus the training mean face, element-wise."""
    images, mean, _ = training_mean(spark, data_dir)
    return center_vectors(images, "pixels", mean, out="centred").select(KEY, "centred")


def face_basis_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components and singular values of the centred training faces."""
    return face_model(spark, data_dir).basis.to_frame(spark)


def face_spectrum_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each component's share of Σσ and the running share."""
    spectrum = face_model(spark, data_dir).basis.to_frame(spark).select("component", "sigma")
    return cumulative_share(spectrum, power=1)


def face_rank_choice(spark: SparkSession, data_dir: str, threshold: float = RANK_THRESHOLD) -> DataFrame:
    """Smallest rank whose running share reaches the threshold, by σ and by σ²."""
    basis = face_model(spark, data_dir).basis
    return spark.createDataFrame([(p, threshold, rank_for(basis, threshold, p)) for p in (1, 2)],
                                 "power int, threshold double, rank int")


def face_project(spark: SparkSession, data_dir: str, k: int = PROJECT_K) -> DataFrame:
    """Weights of every held-out face on the first ten components."""
    m = face_model(spark, data_dir)
    weights = basis_project(m.holdout, m.basis, k, "pixels", [KEY])
    return explode_weights(weights, [KEY])


def face_reconstruct(spark: SparkSession, data_dir: str, threshold: float = RANK_THRESHOLD) -> DataFrame:
    """Rank-r reconstruction of each held-out face beside its centred original (mean not added)."""
    m = face_model(spark, data_dir)
    r = rank_for(m.basis, threshold, 1)
    rec = basis_reconstruct(m.holdout, m.basis, r, "pixels", [KEY])
    return rec.select(KEY, F.lit(r).alias("rank"), "original", "reconstruction")


def _top(m: FaceModel, images: DataFrame, threshold: float, k: int) -> DataFrame:
    r = rank_for(m.basis, threshold, 1)
    weights = basis_project(images, m.basis, r, "pixels", [KEY])
    return top_components(weights, k, key_cols=[KEY])


def face_top_components(spark: SparkSession, data_dir: str, threshold: float = RANK_THRESHOLD,
                        k: int = TOP_K) -> DataFrame:
    """Each held-out face's ten largest signed weights on the 95%-rank basis, ranked."""
    m = face_model(spark, data_dir)
    return _top(m, m.holdout, threshold, k)


def probes(holdout: DataFrame) -> DataFrame:
    """Each held-out subject's first image: lowest shot_no, ties to the lowest image_id."""
    return first_per_group(holdout, KEY, "subject_id", "shot_no")


def face_component_lookup(spark: SparkSession, data_dir: str, threshold: float = RANK_THRESHOLD,
                          k: int = TOP_K) -> DataFrame:
    """Vectors of each probe's top components, with weights rounded to one digit."""
    m = face_model(spark, data_dir)
    top = _top(m, probes(m.holdout), threshold, k)
    comps = m.basis.to_frame(spark).select("component", "vector")
    return lookup_components(top, comps).select(KEY, "rank", "component", "weight", "vector")


def face_holdout_reconstruction(spark: SparkSession, data_dir: str, threshold: float = RANK_THRESHOLD,
                                out_dir: str | None = None) -> DataFrame:
    """Relative error of each held-out subject's first image, reconstructed at the 95% rank.

    The training mean and basis are written out and read back before use, so
    later jobs can reuse them without refitting.
    """
    result = holdout_reconstruction(valid_images(spark, data_dir), KEY, "subject_id", "pixels",
                                    holdout_last=HOLDOUT_SUBJECTS, order="shot_no", threshold=threshold,
                                    persist_to=out_dir or work_dir(spark, "face_basis"))
    return result.errors.select(KEY, "subject_id", F.col("rank").cast("int"), "rel_error")


def face_rank_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out reconstruction error for every rank from 1 to the number of components."""
    m = face_model(spark, data_dir)
    return rank_error_curve(m.holdout, m.basis, "pixels").select(
        F.col("rank").cast("int"), F.col("n_probes").cast("long"), "mean_rel_error")


def face_basis_approx(spark: SparkSession, data_dir: str, k: int = APPROX_K) -> DataFrame:
    """Leading twenty singular values and components by randomised subspace iteration."""
    images = materialize(with_sides(valid_images(spark, data_dir)))
    basis = basis_fit_approx(images.where(F.col("split") == "train"), "pixels", k=k)
    return basis.to_frame(spark)


def face_pixel_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pixel of every valid image with its 1-based row and column."""
    return pixel_grid(valid_images(spark, data_dir), "pixels", "height", [KEY])


def face_flatten_rowmajor(images: DataFrame, col: str = "pixels") -> DataFrame:
    """Column-major pixel vectors from row-major ones (``image_id, height, width, col``)."""
    return images.select(KEY, column_major_from_row_major(col, "height", "width").alias("pixels"))


def face_rescale_pixels(images: DataFrame, col: str = "grey") -> DataFrame:
    """Whole-number pixels from grey levels in [0, 1]: capped at scale 255, uncapped at 2000."""
    return images.select(KEY, rescale_pixels(col, 255.0, 255.0).alias("p255"),
                         rescale_pixels(col, 2000.0, None).alias("p2000"))


def face_stack_groups(stacked: DataFrame, sizes: DataFrame) -> DataFrame:
    """Group number of each stack position from per-group image counts.

    ``stacked`` has ``position`` and ``image_id``; ``sizes`` has ``group_no``
    and ``size`` in group order.
    """
    return assign_groups(stacked, "position", sizes, group="group_no", size="size").select(
        "position", KEY, F.col("group_no").cast("int"))


def face_png_load(spark: SparkSession, path: str) -> DataFrame:
    """Grey image files as column-major pixel rows; unreadable files are dropped.

    A file is named ``<image_id>.png`` or lies in a folder ``image_id=<image_id>``.
    """
    imgs = scan_gray_images(spark, path)
    folder, name = F.regexp_extract("path", r"image_id=(\d+)/[^/]*$", 1), F.regexp_extract("path", r"(\d+)\.png$", 1)
    return imgs.select(F.when(folder != "", folder).otherwise(name).cast("long").alias(KEY), "height", "width", "pixels")


def face_grayscale(decoded: DataFrame) -> DataFrame:
    """Grey column-major pixels from decoded colour photographs (BGR bytes per pixel)."""
    return decoded_to_gray(decoded)


def face_fullsize_basis(images: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Every component's σ, its share of Σσ and the running share, for images of any size and number.

    ``images`` has ``image_id, subject_id, pixels``; all but the last two
    subjects train the basis.  The mean image and all component vectors are
    written as tables to ``out_dir`` and never pass through the driver.
    """
    train = with_sides(images.select(KEY, "subject_id", "pixels")).where("split = 'train'")
    basis = basis_tables(train, "pixels", out_dir or work_dir(images.sparkSession, "fullsize_basis"))
    return cumulative_share(basis.select("component", "sigma")).withColumnRenamed("cumulative", "running_share")


def face_weight_columns(spark: SparkSession, data_dir: str, k: int = PROJECT_K) -> DataFrame:
    """Every valid image's weights on the first ``k`` components as columns ``x1..xk``, for models that take plain columns."""
    m = face_model(spark, data_dir)
    weights = basis_project(m.images, m.basis, k, "pixels", [KEY, "subject_id"])
    return expand_features(weights, "weights", k).drop("weights")


def face_subject_nearest(spark: SparkSession, data_dir: str, every: int = 5, threshold: float = RANK_THRESHOLD) -> DataFrame:
    """The training subject nearest to each held-out image in weight space, and the share of images named right.

    Every fifth image of each subject, by shot, is held out.  Its place is found
    from positions over all images, so a subject with most of the images is not
    sorted in one task.  A subject's point is the mean of its training images'
    weights on the basis of rank ``threshold``.
    """
    # places come from the narrow columns, so that the pixels are shuffled once: by image, for dedup and join alike
    images = valid_images(spark, data_dir).select(KEY, "subject_id", "shot_no", "pixels")
    placed = materialize(global_row_number(images.drop("pixels"), ["subject_id", "shot_no", KEY], "place"))
    first = placed.groupBy("subject_id").agg(F.min("place").alias("first"))
    held = placed.join(first, "subject_id").select(KEY, ((F.col("place") - F.col("first") + 1) % every == 0).alias("held"))
    sides = materialize(images.join(held, KEY))
    basis = basis_fit(sides.where("not held"), "pixels")
    weights = materialize(basis_project(sides, basis, rank_for(basis, threshold), "pixels", [KEY, "subject_id", "held"]))
    means = weights.where("not held").groupBy("subject_id").agg(Summarizer.mean(array_to_vector("weights")).alias("m"))
    points = means.select(F.col("subject_id").alias("nearest_subject"), vector_to_array("m").alias("point"))
    probes = weights.where("held")
    found = materialize(nearest_centres(probes, KEY, "weights", points, "nearest_subject", "point")
                        .join(probes.select(KEY, "subject_id"), KEY)
                        .withColumn("correct", F.col("subject_id") == F.col("nearest_subject")))
    accuracy = found.agg(F.avg(F.col("correct").cast("double"))).first()[0]
    return found.select(KEY, "subject_id", "nearest_subject", "distance", "correct", F.lit(accuracy).cast("double").alias("accuracy"))


def save_face_basis(spark: SparkSession, data_dir: str, path: str, threshold: float = RANK_THRESHOLD) -> None:
    """Learn the basis of the training subjects and save its mean, components and rank under ``path``."""
    basis = face_model(spark, data_dir).basis
    basis.save(spark, path)
    spark.createDataFrame([(rank_for(basis, threshold),)], "rank int").write.parquet(f"{path}/rank")


# Grey levels in [0, 1] are scaled to whole numbers: the factor, and the cap if there is one.
PHOTO_SCALES = ((255, 255.0), (2000, None))


def face_photo_reconstruction(spark: SparkSession, photos: str, basis_path: str, k: int = TOP_K) -> DataFrame:
    """Reconstruct photo files from the basis saved at ``basis_path``, at two brightness scales.

    Per photo and scale: the rank, the relative error, the components of
    largest signed weight and the reconstruction, without the mean.  The photos
    must have the size of the images that the basis was learned from.
    """
    r = spark.read.parquet(f"{basis_path}/rank").first()["rank"]
    basis = Basis.load(spark, basis_path, r)
    grey = face_png_load(spark, photos).select(KEY, F.transform("pixels", lambda p: p / 255.0).alias("grey"))
    scaled = F.array(*[F.struct(F.lit(scale).alias("scale"), rescale_pixels("grey", float(scale), cap).alias("pixels"))
                       for scale, cap in PHOTO_SCALES])
    found = basis_describe(grey.select(KEY, F.inline(scaled)), basis, r, "pixels", [KEY, "scale"])
    top = F.transform(largest_weights("weights", k), lambda t: t["component"].cast("int"))
    return found.select(KEY, "scale", F.lit(r).alias("rank"), "rel_error", top.alias("top_components"), "reconstruction")
