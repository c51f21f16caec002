"""Published tables: a folder of Parquet tables, or a JDBC database.

``Warehouse`` writes and reads tables by name. Parquet is the default store;
with a JDBC URL the same calls go to a database (connection properties come
from the caller; nothing is hard-coded). Row counts of writes are observed
while the data is written, so no second pass is needed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.times import time_literal
from cohortline.operators.keys import with_sequential_ids


@dataclass
class Warehouse:
    root: str | None = None
    jdbc_url: str | None = None
    jdbc_properties: dict = field(default_factory=dict)
    # Options for parallel JDBC reads/writes (numPartitions, batchsize, ...).
    jdbc_options: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError("this warehouse has no folder")
        return f"{self.root.rstrip('/')}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> int:
        """Write ``df`` as table ``name``; return the number of rows written.

        ``overwrite`` replaces the whole earlier content, including what a
        stopped run left half written; ``append`` adds rows.
        """
        obs = Observation(f"write_{name}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if self.jdbc_url:
            writer = counted.write.mode(mode)
            for k, v in self.jdbc_options.items():
                writer = writer.option(k, v)
            writer.jdbc(self.jdbc_url, name, properties=self.jdbc_properties)
        else:
            counted.write.mode(mode).parquet(self.path(name))
        return int(obs.get["rows"])

    def append_few(self, spark: SparkSession, rows: pa.Table, name: str) -> None:
        """Append a handful of rows, such as log entries, to a Parquet table.

        They become one file without a Spark job, which would take many times as
        long. Readers see the file once it is complete.
        """
        content = pa.BufferOutputStream()
        pq.write_table(rows, content)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        file = f"{uuid.uuid4().hex}.parquet"
        draft, target = path(f"{self.path(name)}/.{file}"), path(f"{self.path(name)}/part-{file}")
        files = draft.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        out = files.create(draft, False)
        out.write(bytearray(content.getvalue()))
        out.close()
        if not files.rename(draft, target):
            raise OSError(f"could not add {target}")

    def append_keyed(self, df: DataFrame, name: str) -> int:
        """Append rows to a table that gives each its ``id`` and load time by itself; rows appended.

        A database assigns both (identity key, time default), so the columns are
        left out. A Parquet store has no such defaults; the id is then the
        table's largest plus a sequence 1..n and the time is the append's own.
        """
        if self.jdbc_url:
            return self.write(df, name, mode="append")
        spark = df.sparkSession
        top = (self.read(spark, name).agg(F.max("id")).first()[0] or 0) if self.exists(spark, name) else 0
        keyed = with_sequential_ids(df, "id", start=top + 1)
        return self.write(keyed.withColumn("created_at", time_literal(datetime.now())), name, mode="append")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a whole table back."""
        if self.jdbc_url:
            reader = spark.read
            for k, v in self.jdbc_options.items():
                reader = reader.option(k, v)
            return reader.jdbc(self.jdbc_url, name, properties=self.jdbc_properties)
        return spark.read.parquet(self.path(name))

    def exists(self, spark: SparkSession, name: str) -> bool:
        """Whether the table is there.

        Only its absence gives False. A store that cannot be reached or read
        raises, so that nobody takes a full table for a missing one and
        replaces it.
        """
        if self.jdbc_url:
            found = f"(SELECT table_name FROM information_schema.tables WHERE lower(table_name) = '{name.lower()}') found"
            return not spark.read.jdbc(self.jdbc_url, found, properties=self.jdbc_properties).isEmpty()
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/[^_.]*")
        if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path):
            return False
        try:
            self.read(spark, name)
            return True
        except AnalysisException as error:
            # A write that was stopped can leave folders without a data file.
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return False
            raise
