"""Tables that are replaced as a whole: every version has a folder of its own, and a log tells which one is current.

A version counts from the moment its log entry exists, so readers see either the
old table or the new one. The version before the current one stays readable;
older ones that this process wrote are deleted, those of earlier runs are left
to whoever owns the folder (``superseded`` lists them).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as that system names it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


class Versions:
    """The versions of one table, in a folder that no other table uses."""

    _written: set[str] = set()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def log(self) -> list[dict]:
        """The entries of all versions that are still there, oldest first: ``path`` and the details given when it was published."""
        fs, folder = file_system(self.spark, f"{self.folder}/_log")
        names = sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []
        found = []
        for name in names:
            stream = fs.open(file_system(self.spark, f"{self.folder}/_log/{name}")[1])
            try:
                entry = json.loads(bytes(stream.readAllBytes()).decode() or "null")
            except json.JSONDecodeError:
                entry = None  # its writer was stopped
            finally:
                stream.close()
            if entry and fs.exists(file_system(self.spark, entry["path"])[1]):
                found.append(entry)
        return found

    def find(self, **details) -> str | None:
        """The newest version that was published with these details."""
        return next((entry["path"] for entry in reversed(self.log()) if all(entry.get(k) == v for k, v in details.items())), None)

    def publish(self, write: Callable[[str], None], **details) -> str:
        """Let ``write`` fill a new folder, make that the current version, and return its path."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        write(path)
        Versions._written.add(path)
        fs, folder = file_system(self.spark, f"{self.folder}/_log")
        content = json.dumps({"path": path, **details}).encode()
        number = len(fs.listStatus(folder)) if fs.exists(folder) else 0
        while True:  # a number can be taken once only, by whichever writer comes first
            try:
                stream = fs.create(file_system(self.spark, f"{self.folder}/_log/{number:012d}")[1], False)
                break
            except Py4JJavaError as error:
                if "AlreadyExists" not in error.java_exception.getClass().getName():
                    raise
                number += 1
        stream.write(content)
        stream.close()
        for old in self.superseded():
            if old in Versions._written:
                fs.delete(file_system(self.spark, old)[1], True)
                Versions._written.discard(old)
        return path

    def superseded(self) -> list[str]:
        """The versions older than the one before the current one."""
        return [entry["path"] for entry in self.log()[:-2]]
