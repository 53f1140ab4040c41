"""Jobs that write IDX files: cleaned captures per dataset and split, large sets
as many complete part files, quantised embeddings, and enlarged training sets.

Written files are reported as rows with their record count, byte length and
MD5, so a reader can check them without opening them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshard.functions.columns import IMAGES_MAGIC, LABELS_MAGIC, vector_problem
from inkshard.operators import captures, datasets
from inkshard.session import job_dir, qualified, read_table
from inkshard.sources import idx, idx_writer

STANDARD_NAMES = {
    ("train", "images"): idx.TRAIN_IMAGES,
    ("train", "labels"): idx.TRAIN_LABELS,
    ("test", "images"): idx.TEST_IMAGES,
    ("test", "labels"): idx.TEST_LABELS,
}


def _check_one_size(records: DataFrame, groups: list[str]) -> dict:
    """Per group: record count, height and width; error when a group mixes
    image sizes. Only one row per group reaches the driver."""
    rows = records.groupBy(*groups).agg(
        F.count("*").alias("n"),
        F.min("height").alias("h0"), F.max("height").alias("h1"),
        F.min("width").alias("w0"), F.max("width").alias("w1"),
    ).collect()
    out = {}
    for r in rows:
        key = tuple(r[g] for g in groups)
        if r["h0"] != r["h1"] or r["w0"] != r["w1"]:
            raise ValueError(f"{key} mixes image sizes")
        out[key] = (int(r["n"]), int(r["h0"]), int(r["w0"]))
    return out


def _single_files(spark, records: DataFrame, sizes: dict, out_dir: str, target_of) -> list[tuple]:
    """Write each group's records as one images and one labels file through
    parallel part files; returns (group, kind, n, length, md5, target) rows.

    The ordered part list of each output file is gathered by Spark (at most
    2**32 / RECORDS_PER_PART entries, since an IDX count is 32-bit) and each
    file is assembled by its own task."""
    parts, staging = idx_writer.write_parts(records, out_dir, complete=False)
    heads = spark.createDataFrame(
        [(group, kind, target_of(group, kind), idx_writer.header(kind, n, h, w), n)
         for group, (n, h, w) in sizes.items() for kind in ("images", "labels")],
        "group string, kind string, target string, head binary, n long",
    )
    ordered = parts.groupBy("group", "kind").agg(
        F.sort_array(F.collect_list(F.struct("first_id", "file"))).alias("p")
    ).select("group", "kind", F.transform("p", lambda x: x["file"]).alias("sources"))
    plan = heads.join(ordered, ["group", "kind"], "left").select(
        "group", "kind", "n", "target", "head", F.coalesce("sources", F.array().cast("array<string>")).alias("sources")
    )
    meta = {r["target"]: (r["group"], r["kind"], r["n"]) for r in heads.select("target", "group", "kind", "n").collect()}
    done = idx_writer.concat_plan(plan.select("target", "head", "sources"), list(meta)).collect()
    idx_writer.remove_staging(staging)
    return [(*meta[r["target"]], r["length"], r["content_md5"], r["target"]) for r in done]


def export_captures_to_idx(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One IDX images file and one labels file per dataset and split, holding
    the cleaned, labelled captures ordered by position."""
    images, labels = read_table(spark, root, "digit_images"), read_table(spark, root, "digit_labels")
    recs = captures.prepared(images, labels).withColumn("group", F.concat_ws("/", "dataset", "split"))
    sizes = _check_one_size(recs, ["group"])
    sizes = {k[0]: v for k, v in sizes.items()}
    out_dir = qualified(spark, out_dir) or job_dir(spark, "export_captures_to_idx", fresh=True)

    def target_of(group, kind):
        return f"{out_dir}/{group}/{kind}.idx"

    rows = _single_files(spark, recs.select("group", "sample_id", "height", "width", "pixels", "label"), sizes,
                         out_dir, target_of)
    return spark.createDataFrame(
        [(*g.rsplit("/", 1), kind, n, length, md5) for g, kind, n, length, md5, _ in rows],
        "dataset string, split string, kind string, n long, length long, content_md5 string",
    )


def write_idx_parts(spark: SparkSession, root: str, dataset: str = "postal-forms", split: str = "train",
                    records_per_part: int = 1024, out_dir: str | None = None) -> DataFrame:
    """A dataset split as complete IDX part files of ``records_per_part``
    records each, named by their first id and published together once all
    are written."""
    if records_per_part < 1:
        raise ValueError("records per part must be at least 1")
    images, labels = read_table(spark, root, "digit_images"), read_table(spark, root, "digit_labels")
    recs = captures.prepared(images, labels).where((F.col("dataset") == dataset) & (F.col("split") == split))
    recs = recs.select(F.lit("parts").alias("group"), "sample_id", "height", "width", "pixels")
    sizes = _check_one_size(recs, ["group"])
    out_dir = qualified(spark, out_dir) or job_dir(spark, "write_idx_parts", fresh=True)
    if not sizes:
        size = captures.clean_captures(images).where(F.col("dataset") == dataset).select("height", "width").first()
        h, w = (int(size["height"]), int(size["width"])) if size else (0, 0)
        n_bytes, md5 = idx_writer.write_bytes(f"{out_dir}/parts/images/part-{0:015d}", [idx_writer.header("images", 0, h, w)])
        return spark.createDataFrame([(0, 0, n_bytes, md5)], "first_id long, n long, length long, content_md5 string")
    parts, staging = idx_writer.write_parts(recs, out_dir, complete=True, per_part=records_per_part)
    rows = parts.select("first_id", "n", "length", "content_md5").collect()
    idx_writer.publish(f"{staging}/parts", f"{out_dir}/parts")
    idx_writer.remove_staging(staging)
    return spark.createDataFrame([tuple(r) for r in rows], "first_id long, n long, length long, content_md5 string")


def embeddings_to_idx(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Quantise embedding vectors to 8x8 grey images (v*256 + 128, clamped to
    0..255) and write train (first 80% of ids) and test IDX file pairs under
    the standard names in one folder. Rows without 64 finite values or a digit as label
    are skipped and stored with the reason."""
    from inkshard.operators.ranking import dense_index

    emb = read_table(spark, root, "embeddings")
    n = emb.count()
    px = F.transform("embedding", lambda v: F.least(F.lit(255), F.greatest(F.lit(0), F.floor(v.cast("double") * 256 + 128))))
    packed = F.unhex(F.concat_ws("", F.transform(px, lambda b: F.lpad(F.hex(b), 2, "0"))))
    is_train = F.col("vec_id") < F.lit(0.8) * F.lit(n)
    problem = F.coalesce(vector_problem("embedding", 64), F.when(~F.coalesce(F.col("label").between(0, 9), F.lit(False)), "bad_label"))
    out_dir = qualified(spark, out_dir) or job_dir(spark, "embeddings_to_idx", fresh=True)
    emb.select("vec_id", problem.alias("reason")).where("reason is not null").write.parquet(f"{out_dir}/skipped")
    usable = emb.where(problem.isNull()).select(
        F.when(is_train, F.lit("train")).otherwise(F.lit("test")).alias("group"), "vec_id",
        F.lit(8).alias("height"), F.lit(8).alias("width"),
        packed.alias("pixels"), F.col("label").cast("int").alias("label"),
    )
    recs = dense_index(usable, ["group"], "vec_id").drop("vec_id")
    sizes = {"train": (0, 8, 8), "test": (0, 8, 8)} | {k[0]: v for k, v in _check_one_size(recs, ["group"]).items()}

    def target_of(group, kind):
        return f"{out_dir}/{STANDARD_NAMES[(group, kind)]}"

    rows = _single_files(spark, recs, sizes, out_dir, target_of)
    return spark.createDataFrame(
        [(g, kind, cnt, length, md5) for g, kind, cnt, length, md5, _ in rows],
        "split string, kind string, n long, length long, content_md5 string",
    )


def enlarge_idx_dataset(spark: SparkSession, root: str, folder: str | None = None, copies: int = 2,
                        out_root: str | None = None) -> DataFrame:
    """Repeat a folder's training images and labels ``copies`` times into new
    IDX files named with the '-k' suffix (record j is input record j mod n).
    Each output file is written by one streaming task into a fresh landing
    folder per run; existing files are never written over."""
    if copies < 0:
        raise ValueError("copies must not be negative")
    files = read_table(spark, root, "idx_files")
    if folder is None:
        from inkshard.plans.folder_jobs import pick_folder

        folder = pick_folder(files)
    paths = datasets.folder_paths(folder)
    headers = {r["path"]: r for r in idx.idx_headers(files).where(
        F.col("path").isin(paths["train_images"], paths["train_labels"])).collect()}
    facts = {}
    for role in ("train_images", "train_labels"):
        row = headers.get(paths[role])
        kind = "images" if role.endswith("images") else "labels"
        if row is None or not row["readable"] or row["status"] != "ok" or row["kind"] != kind:
            status = "missing" if row is None else (row["status"] if row["readable"] else "unreadable")
            raise datasets.InvalidInput(f"{paths[role]}: {status}")
        facts[kind] = row
    for kind, row in facts.items():
        if int(row["n"]) * copies >= 2**32:
            raise datasets.InvalidInput(f"{paths['train_' + kind]}: {copies} copies overflow the 32-bit count")
    out_root = qualified(spark, out_root) or job_dir(spark, "landing", fresh=True)
    img, lab = facts["images"], facts["labels"]
    plan = [
        (paths["train_images"], f"{out_root}{folder}/{idx.TRAIN_IMAGES}-{copies}", 16,
         idx_writer.header("images", int(img["n"]) * copies, int(img["height"]), int(img["width"])),
         IMAGES_MAGIC, int(img["n"]) * copies, int(img["height"]), int(img["width"]), f"{folder}/{idx.TRAIN_IMAGES}-{copies}"),
        (paths["train_labels"], f"{out_root}{folder}/{idx.TRAIN_LABELS}-{copies}", 8,
         idx_writer.header("labels", int(lab["n"]) * copies),
         LABELS_MAGIC, int(lab["n"]) * copies, None, None, f"{folder}/{idx.TRAIN_LABELS}-{copies}"),
    ]
    plan_df = spark.createDataFrame(
        plan, "path string, target string, header_len int, head binary, magic long, n long, height int, width int, out_path string"
    ).withColumn("copies", F.lit(copies))
    content = idx.current_files(files.where(F.col("path").isin(paths["train_images"], paths["train_labels"]))).select("path", "content")
    idx_writer.ensure_absent(p[1] for p in plan)
    src = plan_df.join(content, "path").repartition(2)
    written = {r["target"]: r for r in idx_writer.replicate_files(
        src.select("target", "content", "header_len", "copies", "head")).collect()}
    return spark.createDataFrame(
        [(p[8], p[4], p[5], p[6], p[7], written[p[1]]["length"], written[p[1]]["content_md5"]) for p in plan],
        "path string, magic long, n long, height int, width int, length long, content_md5 string",
    )
