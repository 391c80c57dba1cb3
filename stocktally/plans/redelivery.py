"""Keep published days right as files arrive and are re-delivered.

The operational rule: on every arriving file, rerun that file's business date
over the files arrived so far (per source and feed, the highest revision) and
publish the result only if the rerun is accepted; a rejected rerun leaves the
day's earlier publication in place.

The published state after any set of arrivals follows from the arrivals
alone, so it is computed as one batch job instead of one rerun per file.
Per business date, the arrivals are numbered k = 1, 2, ... and the day's
violation count after each arrival is a running sum of changes:

* a file that becomes its slot's current file swaps the slot's violations;
* a feed's first file adds three expected extracts, each first file of a
  slot fills one of them;
* keys shared by current files of different feeds are swept per key, so the
  count of records whose key sits in two current files changes exactly when a
  file carrying that key becomes or stops being current.

The day is published as of its last accepted arrival, from the files current
at that point. Every window here is per day, per slot or per key, so its size
is bounded by the files of one day, never by the number of records.

``rerun_arrivals`` keeps the publications in a store. Its log names the files that
each day was published from, so a further call handles only days with new files,
and a stopped job goes on with the days it had not published. Each day's first
publication is kept beside its last, to show what was restated since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktally.contracts import ADJUSTMENTS, EXTRACTS, INVENTORY, SALES
from stocktally.operators.reconcile import RECONCILIATION_SCHEMA, reconcile_rows, reconciliation_columns
from stocktally.operators.staging import stage_records
from stocktally.operators.validation import file_table, key_counts, repeated_key_records
from stocktally.plans.daily_run import DAYS_PER_BATCH, changed_days
from stocktally.session import materialize
from stocktally.sinks.tables import DayStore, overwrite_days
from stocktally.sources.landing import Landing

ORDER = ["arrived_at", "file_id"]


def _running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def arrivals(files: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """Checked files numbered by arrival within their business date (column ``k``).

    ``files`` is the checked file table; ``cutoff`` optionally keeps only files
    that arrived by then.
    """
    if cutoff is not None:
        files = files.where(F.col("arrived_at") <= cutoff)
    by_day = Window.partitionBy("business_date").orderBy(*ORDER)
    slot = Window.partitionBy("business_date", "source", "feed").orderBy("k")
    version = F.struct("revision", "file_id")
    numbered = files.select(
        "file_id", "source", "feed", "business_date", "revision", "violations", "arrived_at"
    ).withColumn("k", F.row_number().over(by_day))
    current = F.max(version).over(_running(slot))
    tagged = numbered.withColumn("_current", current).withColumn(
        "became_current", F.col("_current") == version
    )
    current_violations = F.last(F.when(F.col("became_current"), F.col("violations")), True).over(
        _running(slot)
    )
    return (
        tagged.withColumn("_cur_v", current_violations)
        .withColumn(
            "delta_violations",
            F.col("_cur_v") - F.coalesce(F.lag("_cur_v").over(slot), F.lit(0)),
        )
        .withColumn(
            "first_of_feed",
            F.row_number().over(Window.partitionBy("business_date", "feed").orderBy("k")) == 1,
        )
        .withColumn("first_of_slot", F.row_number().over(slot) == 1)
        .drop("_current", "_cur_v")
    )


def cross_file_deltas(arrived: DataFrame, counts: dict[str, DataFrame]) -> DataFrame:
    """Per (business_date, k): change in the number of records whose key is held by two or more
    current files of the same source and day."""
    slot = Window.partitionBy("business_date", "source", "feed").orderBy("k")
    changes = arrived.where("became_current").withColumn("end_k", F.lead("k").over(slot))
    # Only (day, source) pairs with two or more feeds can hold a key in two
    # current files; one small row per pair, joined back.
    feeds = changes.groupBy("business_date", "source").agg(F.count_distinct("feed").alias("_feeds"))
    shared = changes.join(feeds.where(F.col("_feeds") > 1), ["business_date", "source"], "left_semi")
    parts = []
    for source, per_key in counts.items():
        of_source = shared.where(F.col("source") == source).select("file_id", "business_date", "source", "k", "end_k")
        keyed = per_key.join(F.broadcast(of_source), "file_id")  # a row per file
        events = keyed.select(
            "business_date",
            "source",
            "record_key",
            F.explode(
                F.array_compact(
                    F.array(
                        F.struct(F.col("k").alias("at"), F.col("n").alias("dn"), F.lit(1).alias("dc")),
                        F.when(
                            F.col("end_k").isNotNull(),
                            F.struct(F.col("end_k").alias("at"), (-F.col("n")).alias("dn"), F.lit(-1).alias("dc")),
                        ),
                    )
                )
            ).alias("e"),
        ).select("business_date", "source", "record_key", "e.*")
        per_step = events.groupBy("business_date", "source", "record_key", "at").agg(
            F.sum("dn").alias("dn"), F.sum("dc").alias("dc")
        )
        w = Window.partitionBy("business_date", "source", "record_key").orderBy("at")
        held = F.sum("dc").over(_running(w))
        records = F.sum("dn").over(_running(w))
        valued = per_step.withColumn("_value", F.when(held >= 2, records).otherwise(F.lit(0)))
        parts.append(
            valued.select(
                "business_date",
                F.col("at").alias("k"),
                (F.col("_value") - F.coalesce(F.lag("_value").over(w), F.lit(0))).alias("delta"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("business_date", "k").agg(F.sum("delta").alias("delta_cross"))


def arrival_steps(landing: Landing, cutoff: Column | None = None) -> DataFrame:
    """The numbered arrivals with ``accepted``, whether the day's rerun on that arrival is."""
    repeats = repeated_key_records(landing)
    # Which keys several files hold depends on the arrival, so the deltas count them.
    # Both the arrivals and the deltas start from the file table: written once, it reads the records once.
    files = materialize(file_table(landing, repeats, across_files=False), "file-checks")
    arrived = arrivals(files, cutoff)
    deltas = cross_file_deltas(arrived, {source: key_counts(keyed) for source, keyed in repeats.items()})
    by_day = Window.partitionBy("business_date").orderBy("k")
    steps = arrived.join(deltas, ["business_date", "k"], "left").withColumn(
        "_delta",
        F.col("delta_violations")
        + F.when(F.col("first_of_feed"), F.lit(len(EXTRACTS))).otherwise(F.lit(0))
        - F.col("first_of_slot").cast("int")
        + F.coalesce("delta_cross", F.lit(0)),
    )
    return steps.select(*arrived.columns, (F.sum("_delta").over(_running(by_day)) == 0).alias("accepted"))


def published_days(steps: DataFrame) -> DataFrame:
    """Per day ever accepted, the arrivals that led to its first and its last publication."""
    arrival = F.struct("k", "arrived_at")
    return steps.where("accepted").groupBy("business_date").agg(
        F.min(arrival).alias("first"), F.max(arrival).alias("last")
    )


def published_files(steps: DataFrame, days: DataFrame) -> DataFrame:
    """The files that were current on arrival ``k`` of each of ``days``: file_id, business_date, feed, source."""
    upto = steps.join(days.select("business_date", F.col("k").alias("k_published")), "business_date")
    chosen = upto.where(F.col("k") <= F.col("k_published")).groupBy("business_date", "source", "feed").agg(
        F.max(F.struct("revision", "file_id")).alias("_v")
    )
    return chosen.select(F.col("_v.file_id").alias("file_id"), "business_date", "feed", "source")


def _reconciled(landing: Landing, files: DataFrame) -> DataFrame:
    inputs = {
        e.source: stage_records(landing.records(e), files.where(F.col("source") == e.source), e)
        for e in EXTRACTS
    }
    rows = reconcile_rows(inputs[SALES.source], inputs[INVENTORY.source], inputs[ADJUSTMENTS.source])
    return rows.select(reconciliation_columns())


def published_reconciliation(landing: Landing, cutoff: Column | None = None) -> DataFrame:
    """The reconciliation published after all arrivals (up to ``cutoff``), one row per published
    day and SKU, with the columns and rules of the daily reconciliation."""
    steps = arrival_steps(landing, cutoff)
    return _reconciled(landing, published_files(steps, published_days(steps).select("business_date", "last.k")))


def arrivals_store(spark: SparkSession, output_dir: str) -> DayStore:
    """What ``rerun_arrivals`` publishes. Its log has a row for each day handled, accepted or not."""
    return DayStore(
        spark, output_dir,
        "inputs string, republished boolean, first_published_at timestamp_ntz, last_published_at timestamp_ntz",
    )


def rerun_arrivals(
    landing: Landing, store: DayStore, days_per_batch: int = DAYS_PER_BATCH, stop_after_batches: int | None = None
) -> None:
    """Publish every day with files that it was not yet handled with, as of its last accepted arrival.

    ``stop_after_batches`` stops the job early, as an interruption would; the next
    call finishes the work.
    """
    todo = changed_days(landing.files, store)
    for begin in range(0, len(todo), days_per_batch)[:stop_after_batches]:
        some, run = todo[begin : begin + days_per_batch], store.new_run()
        days = store.spark.createDataFrame(some, "business_date date, inputs string")
        of_days = landing.of_days([day["business_date"] for day in some])
        # One row per delivered file; both publications start from it.
        steps = materialize(arrival_steps(of_days), "arrival-steps")
        published = published_days(steps).withColumn("republished", F.col("first.k") < F.col("last.k"))
        for name, chosen in (("last", published), ("first", published.where("republished"))):
            files = published_files(steps, chosen.select("business_date", f"{name}.k"))
            overwrite_days(_reconciled(of_days, files), store.path(name, run))
        times = [F.col(f"{name}.arrived_at").alias(f"{name}_published_at") for name in ("first", "last")]
        log = published.select("business_date", "republished", *times)
        store.publish(days.join(log, "business_date", "left"), run)


def read_published(store: DayStore) -> DataFrame:
    """The reconciliation in place: each day as of its last accepted arrival."""
    return store.read("last", RECONCILIATION_SCHEMA)


RESTATED = ("sold_qty", "sales_value", "system_variance", "warehouse_variance")


def restated_results(store: DayStore) -> DataFrame:
    """Results that are not those of their day's first publication, with both versions of their main figures.

    A SKU in only one of the two publications has nulls for the other.
    """
    log = store.log()
    latest = store.last(log).select("business_date", "run", "republished", "first_published_at", "last_published_at")
    days = latest.where("republished").drop("run", "republished")
    # The last run of a day holds both of its publications.
    again = log.join(latest.where("republished").select("business_date", "run"), ["business_date", "run"], "left_semi")

    def version(name: str) -> DataFrame:
        rows = store.read(name, RECONCILIATION_SCHEMA, again)
        return rows.select("business_date", "sku", F.struct(*rows.columns).alias(name))

    both = version("first").join(version("last"), ["business_date", "sku"], "full")
    figures = [
        F.col(f"{name}.{column}").alias(f"{name}_{column.removeprefix('reconciliation_')}")
        for column in ("reconciliation_status", *RESTATED) for name in ("first", "last")
    ]
    return (
        both.where(~F.col("first").eqNullSafe(F.col("last")))
        .join(days, "business_date")
        .select("business_date", "sku", "first_published_at", "last_published_at", *figures)
    )
