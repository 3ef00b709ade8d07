"""A retrieval index that follows its folder of files, version by version.

A version is a folder with the chunks of the files that it added or changed, and a manifest of
all live files: the hash of their content and the version that holds their chunks.  A deleted
or replaced file only leaves the manifest.  The manifest is written last, and a version counts
once it is complete, so readers see the old version or the new one.  Older versions stay as
long as the manifest refers to them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope.operators.retrieval import embed_texts, kept_windows, normalize_newlines

CHUNKS = "source string, chunk_id int, text string, text_hash string, embedding array<float>, embedded boolean"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The name of the newest complete version below ``root``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return None
    versions = [v.getPath() for v in files.listStatus(path) if v.isDirectory()]
    return max((v.getName() for v in versions if files.exists(hadoop.Path(v, "manifest/_SUCCESS"))), default=None)


def read_manifest(spark: SparkSession, root: str, version: str | None) -> DataFrame:
    """Live files of a version (``source``, ``content_hash``, ``version``); none before the first one."""
    if version is None:
        return spark.createDataFrame([], "source string, content_hash string, version string")
    return spark.read.parquet(f"{root}/{version}/manifest")


def read_chunks(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """The chunks of all live files, in the newest version unless one is named.

    ``embedded`` tells whether a chunk's vector was computed when it was added, and
    ``version`` when that was.
    """
    manifest = read_manifest(spark, root, version or latest_version(spark, root))
    used = [r.version for r in manifest.select("version").distinct().collect()]  # one name per refresh
    chunks = spark.createDataFrame([], f"{CHUNKS}, version string")
    for name in used:
        held = spark.read.schema(CHUNKS).parquet(f"{root}/{name}/chunks")
        chunks = chunks.unionByName(held.withColumn("version", F.lit(name)))
    return chunks.join(manifest.select("source", "version"), ["source", "version"], "leftsemi")


def refresh(spark: SparkSession, root: str, files: DataFrame) -> str | None:
    """Brings the index up to date with ``files`` (``source``, ``content``, ``deleted``) and returns its version.

    There is at most one row per file; files that are not named stay as they are, and a null
    content is empty.  Files that are saved unchanged are left alone, and without any change
    there is no new version.  Vectors of texts that the index already holds, in whatever file,
    are taken from it; each new text is embedded once.
    """
    before = latest_version(spark, root)
    manifest = read_manifest(spark, root, before)
    content = normalize_newlines(F.coalesce("content", F.lit("")))
    named = files.select("source", "deleted", content.alias("content")).withColumn("content_hash", F.sha2(F.col("content").cast("binary"), 256))
    known = manifest.select("source", F.col("content_hash").alias("old_hash"))
    compared = named.join(known, "source", "left")
    changed = compared.where("not deleted and not (content_hash <=> old_hash)")
    gone = compared.where("deleted and old_hash is not null")
    if before is not None and changed.isEmpty() and gone.isEmpty():
        return before
    number = int(before.split("-")[1]) + 1 if before else 1
    version = f"v-{number:08d}-{uuid.uuid4().hex[:8]}"

    chunks = changed.select("source", F.posexplode(kept_windows(F.col("content"))).alias("chunk_id", "w")).select(
        "source", F.col("chunk_id").cast("int"), F.col("w.text").alias("text"), F.sha2(F.col("w.text").cast("binary"), 256).alias("text_hash"))
    texts = chunks.select("text_hash", "text").dropDuplicates(["text_hash"])
    held = read_chunks(spark, root, before).select("text_hash", "embedding") if before else None
    if held is None:
        vectors = embed_texts(texts).select("text_hash", "embedding", F.lit(True).alias("embedded"))
    else:
        reused = held.join(texts.select("text_hash"), "text_hash", "leftsemi").dropDuplicates(["text_hash"])
        new = embed_texts(texts.join(held.select("text_hash"), "text_hash", "leftanti"))
        vectors = reused.withColumn("embedded", F.lit(False)).unionByName(new.select("text_hash", "embedding", F.lit(True).alias("embedded")))
    chunks.join(vectors, "text_hash").select("source", "chunk_id", "text", "text_hash", "embedding", "embedded") \
        .write.mode("errorifexists").parquet(f"{root}/{version}/chunks")
    replaced = changed.select("source").unionByName(gone.select("source"))
    live = manifest.join(replaced, "source", "leftanti").unionByName(changed.select("source", "content_hash", F.lit(version).alias("version")))
    live.write.mode("errorifexists").parquet(f"{root}/{version}/manifest")
    return version
