"""File system operations that the DataFrame API does not provide.

They use the session's Hadoop FileSystem, so paths resolve the same way as in ``spark.read``:
local, HDFS or an object store, with the same credentials.
"""

import uuid

from pyspark.sql import SparkSession


def java_class(spark: SparkSession, name: str):
    """Look up a class in the session's JVM by its fully qualified name."""
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    return count_files_and_bytes(spark, path)[1]


def count_files_and_bytes(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under a folder and their total size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding those Spark treats as hidden; empty if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of several per path.
    joined_paths = (
        java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    names = (path.rpartition("/")[2] for path in joined_paths.split("\0"))
    return sorted(name for name in names if name and not _is_hidden(name))


def first_line(spark: SparkSession, path: str, encoding: str = "UTF-8") -> str | None:
    """Return the first non-blank line of a file (or of one part file in a folder), or None. Supports gzip."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if _is_hidden(status.getPath().getName()) or not status.getLen():
            continue
        stream = fs.open(status.getPath())
        try:
            if status.getPath().getName().endswith(".gz"):
                stream = java_class(spark, "java.util.zip.GZIPInputStream")(stream)
            reader = java_class(spark, "java.io.InputStreamReader")(stream, encoding)
            lines = iter(
                java_class(spark, "java.io.BufferedReader")(reader).readLine, None
            )
            return next((line for line in lines if line.strip()), None)
        finally:
            stream.close()
    return None


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by renaming a temporary file. Fails if the file already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents, unless it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_session_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists.

    This is only safe for concurrent callers on a file system whose rename rejects an existing target, such as HDFS.
    On a local disk or an object store, two racing callers can both succeed.
    """
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")
