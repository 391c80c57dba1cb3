"""Tables partitioned by business date, and stores that replace whole days of several tables at once."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def overwrite_days(
    df: DataFrame, path: str, fmt: str = "parquet", rebalance: bool = True, **options: str
) -> None:
    """Replace the days present in ``df`` under ``path``; other days stay untouched.

    A day without rows is not present, so it stays too; a :class:`DayStore` replaces it.

    With ``rebalance`` the rows are first rebalanced by business date, so each
    write task holds few days and adaptive execution splits a large day over
    several tasks: every day lands in a few well-sized files rather than one
    small file per task and day.
    """
    if rebalance:
        df = df.hint("rebalance", "business_date")
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy("business_date")
        .format(fmt)
        .save(path)
    )


def read_days(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a day-partitioned Parquet table back with ``schema`` (its columns in order).

    The schema is given rather than inferred, so a table with no committed day
    reads as empty, and ``business_date`` is typed the same on every read.
    """
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select(*(schema.fieldNames() if isinstance(schema, StructType) else _field_names(schema)))


def _field_names(ddl: str) -> list[str]:
    """Field names of a DDL string; commas inside type parameters do not split."""
    return [part.strip().split(" ")[0] for part in re.split(r",(?![^()]*\))", ddl)]


def _located(spark: SparkSession, path: str) -> tuple:
    """The file system of ``path``, and the path as that takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p = _located(spark, path)
    return fs.exists(p)


class DayStore:
    """Tables whose business dates are replaced whole, all tables of a day at once.

    A job writes every table of the days it handles under a run name of its own
    (``<table>/run=<run>/business_date=<day>``), then adds one row per day to the
    log ``published``. Readers take each day from the last run logged for it, so

    * a day shows either all its new tables or all its old ones;
    * a day that has no rows any more is empty, not left as it was;
    * what a stopped job wrote is never read.

    The log gains one small file per publication; that file's commit is the
    moment of publication. One job at a time may publish into a store. Earlier
    runs stay on disk until whoever owns the folder removes them.
    """

    def __init__(self, spark: SparkSession, root: str, facts: str = ""):
        """``facts`` lists, as a DDL string, what the log keeps for each day besides its run."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_schema = "business_date date, run string" + (f", {facts}" if facts else "")

    def log(self) -> DataFrame:
        """Every publication of every day; empty before the first."""
        path = f"{self.root}/published"
        if not table_exists(self.spark, path):
            return self.spark.createDataFrame([], self.log_schema)
        return self.spark.read.schema(self.log_schema).parquet(path)

    def last(self, log: DataFrame | None = None) -> DataFrame:
        """The last row of each business date in the log, or in the part of it given."""
        log = self.log() if log is None else log
        return log.groupBy("business_date").agg(F.max_by(F.struct(*log.columns), "run").alias("r")).select("r.*")

    def new_run(self, inputs: str | None = None) -> str:
        """A name that sorts after those of all publications so far.

        With ``inputs``, a digest of all that the run starts from, a run that stopped before
        its publication gets its name again, and may go on after its last finished step.
        """
        latest = self.log().agg(F.max("run")).first()[0]
        number = int(latest[1:9]) + 1 if latest else 1
        return f"r{number:08d}-{inputs or uuid.uuid4().hex[:8]}"

    def finish(self, step: str, run: str) -> None:
        """Note that everything ``step`` writes in ``run`` is there."""
        fs, p = _located(self.spark, self.path(f"steps/{step}", run))
        fs.create(p, True).close()

    def finished(self, step: str, run: str) -> bool:
        return table_exists(self.spark, self.path(f"steps/{step}", run))

    def path(self, table: str, run: str) -> str:
        return f"{self.root}/{table}/run={run}"

    def publish(self, days: DataFrame, run: str) -> None:
        """Make ``run`` the current one for ``days`` (one row per business date, with the log's facts)."""
        names = _field_names(self.log_schema)
        entries = days.withColumn("run", F.lit(run)).select(*names)
        entries.repartition(1).write.mode("append").parquet(f"{self.root}/published")

    def read(
        self, table: str, schema: str, log: DataFrame | None = None, fmt: str = "parquet", **options: str
    ) -> DataFrame:
        """The current rows of a table, or those of the last runs in the part of the log given.

        The days and their runs (one pair per calendar day) become a filter on
        the partition columns, so no other run's files are scanned.
        """
        current = [f"{r['run']}/{r['business_date']}" for r in self.last(log).collect()]
        if not current:
            return self.spark.createDataFrame([], schema)
        place = F.concat("run", F.lit("/"), F.col("business_date").cast("string"))
        path = f"{self.root}/{table}"
        rows = self.spark.read.schema(f"{schema}, run string").format(fmt).options(**options).load(path)
        return rows.where(place.isin(current)).select(*_field_names(schema))
