"""File operations that Spark's readers and writers don't provide, for any Hadoop file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, file: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, file)
    return file_system.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def size(spark: SparkSession, directory: str) -> int:
    file_system, path = _resolve_hadoop_path(spark, directory)
    return file_system.getContentSummary(path).getLength()


def read_text(spark: SparkSession, file: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, file)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, file: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    file_system, path = _resolve_hadoop_path(spark, file)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(file)


class OwnedFolder:
    """A directory under `parent` with a generated unique name. Only these directories are safe to delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.name = uuid4().hex
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        file_system, path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(path, True)

    def remove_on_exit(self) -> None:
        file_system, path = _resolve_hadoop_path(self._spark, self.path)
        file_system.deleteOnExit(path)
