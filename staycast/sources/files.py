"""Utilities for small files, such as manifests and reports, on any Hadoop-compatible file system."""

import json
import re
from collections import Counter
from collections.abc import Iterator
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from staycast.functions.hashing import fingerprint, set_hash

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Use the raw local file system to avoid leaving hidden checksum files in directories that users copy manually.
    return (
        fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    ), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return an iterator over the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def get_partition_sizes(
    spark: SparkSession, path: str, partition_column: str
) -> Counter[str]:
    """Return the size in bytes of each partition of a Parquet table, keyed by partition value."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{path}/{partition_column}=*/*.parquet")
    sizes = Counter()
    for status in fs.globStatus(hadoop_path) or ():
        sizes[
            unescape_partition_value(
                status.getPath().getParent().getName().partition("=")[2]
            )
        ] += status.getLen()
    return sizes


def signature(spark: SparkSession, path: str) -> str:
    """Fingerprint a table by the name, size and modification time of its files, without opening them."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return f"{status.getLen()}:{status.getModificationTime()}"
    files_df = spark.read.load(
        escape_glob(str(path)), "binaryFile", recursiveFileLookup=True
    )
    relative_path = F.expr(
        f"slice(filter(split(path, '/'), part -> part != ''), {_get_path_depth(status) + 1}, 1000)"
    )
    return files_df.agg(
        fingerprint(F.count("*"), set_hash(relative_path, "length", "modificationTime"))
    ).first()[0]


def _get_path_depth(status) -> int:
    """Count the components of a fully qualified path, including the scheme and host."""
    return len(list(filter(None, status.getPath().toString().split("/"))))


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. Raise if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_owned_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory named and created by this run. Never pass an externally supplied path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write or overwrite a file, creating parent directories as needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Return the contents of a file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a UTF-8 text file."""
    write_bytes(spark, path, text.encode())


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write or overwrite a JSON file."""
    write_text(spark, path, json.dumps(document, indent=1, ensure_ascii=False))


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file. Return None if it is missing or malformed, e.g. after an interrupted write."""
    try:
        return json.loads(read_bytes(spark, path) or b"")
    except ValueError:
        return None


def escape_partition_value(value: str) -> str:
    """Escape a value the way Spark does in partition directory names."""
    escaped = re.sub(
        r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""",
        lambda match: f"%{ord(match.group()):02X}",
        value,
    )
    return escaped or _HIVE_DEFAULT_PARTITION


def unescape_partition_value(escaped: str) -> str:
    """Decode a value escaped by :func:`escape_partition_value`."""
    return "" if escaped == _HIVE_DEFAULT_PARTITION else unquote(escaped)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)
