"""Path and directory utilities for any Hadoop-compatible file system."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def literal_path(path: str) -> str:
    """Escape glob characters in a path so that readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def folder_depth(spark: SparkSession, folder: str) -> int:
    """Return a directory's depth below the file system root."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).depth()


def list_committed_writes(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of subdirectories that contain a ``_SUCCESS`` marker."""
    file_system, marker_glob = _resolve_hadoop_path(
        spark, f"{literal_path(folder)}/*/_SUCCESS"
    )
    markers = file_system.globStatus(marker_glob) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if the file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is not on the local file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def move_into(spark: SparkSession, source: str, folder: str) -> None:
    """Create ``folder`` if needed and, if ``source`` exists, move it there."""
    file_system, target_dir = _resolve_hadoop_path(spark, folder)
    _, source_path = _resolve_hadoop_path(spark, source)
    file_system.mkdirs(target_dir)
    _, target_path = _resolve_hadoop_path(spark, f"{folder}/{source_path.getName()}")
    if file_system.exists(source_path) and not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not move {source} into {folder}")


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if the path already exists."""
    file_system, target = _resolve_hadoop_path(spark, path)
    stream = file_system.create(target, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> bytes | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, source = _resolve_hadoop_path(spark, path)
    if not file_system.exists(source):
        return None
    stream = file_system.open(source)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def list_input_files(scan: DataFrame) -> list[str]:
    """Return the URIs of a scan's input files, avoiding a JVM round trip per file."""
    scala_predef = getattr(scan.sparkSession._jvm, "scala.Predef")
    joined_uris = scala_predef.genericWrapArray(scan._jdf.inputFiles()).mkString("\n")
    return joined_uris.split("\n") if joined_uris else []


def partition_columns(scan: DataFrame) -> list[str]:
    """Return the partition columns that a file scan derives from directory names."""
    plan = scan._jdf.queryExecution().analyzed()
    is_v1_source = plan.nodeName() == "LogicalRelation"
    file_index = (
        plan.relation().location() if is_v1_source else plan.table().fileIndex()
    )
    return list(file_index.partitionSchema().fieldNames())


def path_of(address: str) -> str:
    """Convert a file URI to a normalized, percent-decoded path."""
    return unquote(address.replace(":///", ":/", 1))
