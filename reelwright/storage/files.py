"""Thin wrappers around the Hadoop FileSystem API for publishing output. The file system is resolved from each path."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, which is safe to persist as it does not depend on the working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, str(path))
    return (
        hadoop_path if hadoop_path.isAbsolute() else fs.makeQualified(hadoop_path)
    ).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file is rewritten or the files under a folder change."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return f"{path} {summary.getFileCount()} {summary.getLength()} {status.getModificationTime()}"


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names directly under ``folder``. Return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. Fails if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the new folder {path}")
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this application created with ``create_temporary_folder``. No-op for any other path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
