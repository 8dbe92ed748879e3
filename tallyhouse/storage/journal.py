"""A durable, append-only commit log of small JSON records."""

import json

from pyspark.sql import SparkSession

from tallyhouse.storage import files


class CommitLog:
    """A log of immutable records, numbered sequentially from 1 and stored one per file."""

    def __init__(self, spark: SparkSession, log_dir: str):
        self._spark = spark
        self._folder = log_dir
        self._last_seen = 0

    def latest(self) -> dict | None:
        """Return the latest record, if any. Uses exponential search, as a stream's log grows too long to list."""
        number, step = self._last_seen, 1
        while step:
            if files.exists(self._spark, self._file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._last_seen = number
        return (
            json.loads(files.read_text(self._spark, self._file(number)))
            if number
            else None
        )

    def write(self, number: int, record: dict) -> None:
        """Append the next record. Raises `FileExistsError` if another writer already committed that number."""
        files.create_text_file(
            self._spark, self._file(number), json.dumps(record, indent=1)
        )

    def _file(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"
