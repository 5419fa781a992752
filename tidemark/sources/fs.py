"""Small file-system helpers that work on any Hadoop-compatible store.

Datasets are written by Spark itself; these helpers only handle the few small
side files (manifests, sidecars) and the working folders that jobs write to.
They go through Hadoop's ``FileSystem`` API, so the same code runs against a
local disk in tests and shared cluster storage in production.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "tidemark.work.dir"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    jpath = _jvm(spark).org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's setting).
    Raises when none is set: jobs that cut lineage must not fall back to a
    machine-local folder.
    """
    opt = spark.sparkContext._jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder before running this job")


def work_dir(spark: SparkSession) -> str:
    """Folder for job outputs: ``tidemark.work.dir``, else under the checkpoint folder."""
    conf = spark.conf.get(WORK_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tidemark-work"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below :func:`work_dir` for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: write a sibling, then rename over."""
    fs, p = _fs(spark, path)
    tmp = _jvm(spark).org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:8]}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(p, False)
    if not fs.rename(tmp, p):
        raise OSError(f"could not move {tmp} to {path}")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new small text file atomically; fail if ``path`` exists.

    The text goes to a sibling first and is then renamed to a name that does
    not exist yet, which readers see either whole or not at all.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    tmp = _jvm(spark).org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:8]}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise FileExistsError(path)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly below ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = _jvm(spark).java.io.BufferedReader(_jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, obj) -> None:
    write_text(spark, path, json.dumps(obj, indent=2, sort_keys=True, default=str))


def read_json(spark: SparkSession, path: str):
    return json.loads(read_text(spark, path))


def size_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files below ``path`` (0 if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (never an input path)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
