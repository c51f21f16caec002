"""Published tables that readers switch to all at once.

A run writes its tables into a folder of its own and then releases them: one
small file, renamed into place, lists where each table now lies. Until that
moment readers see the tables of the release before, so a run that stops at
any point changes nothing for them. Earlier folders are kept, because a reader
may still use them; how long is for the operator of the store to decide.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class Releases:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def new_folder(self) -> str:
        """A folder for the tables of one run."""
        return f"{self.root}/runs/{uuid.uuid4().hex[:12]}"

    def _latest(self) -> int:
        """Number of the latest release; 0 before the first."""
        found = self._files.globStatus(self._path(f"{self.root}/releases/*.json")) or []
        return max((int(f.getPath().getName().split(".")[0]) for f in found), default=0)

    def _listing(self, number: int) -> str:
        return f"{self.root}/releases/{number:012d}.json"

    def tables(self) -> dict[str, str]:
        """Where each published table lies."""
        number = self._latest()
        return json.loads(self.spark.read.text(self._listing(number), wholetext=True).first()[0]) if number else {}

    def publish(self, tables: dict[str, str], keep_others: bool = False) -> None:
        """Switch readers to the given folders of the named tables.

        All other tables are withdrawn, or stay as they are with ``keep_others``.
        """
        number = self._latest() + 1
        content = json.dumps((self.tables() if keep_others else {}) | tables, indent=1, sort_keys=True)
        draft = self._path(f"{self.root}/releases/.draft-{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        out.write(bytearray(content.encode()))
        out.close()
        target = self._path(self._listing(number))
        if self._files.exists(target) or not self._files.rename(draft, target):
            self._files.delete(draft, False)
            raise RuntimeError(f"another run published release {number} of {self.root} at the same time")

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """One published table. A table without rows may need ``schema``, having no file to take it from."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.tables()[name])
