"""Reports over the records that users put as datasets: lateness, repeats and
versions, partition skew, tag spellings, daily volume, previews, samples and
approximate summaries.

All of them aggregate with partial (map-side) combining first, so a dataset
holding a large share of the rows is spread over many tasks before its
group is merged.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from batchferry.functions.text import fold, fold_tag
from batchferry.operators import snapshots
from batchferry.operators.history import merge_history
from batchferry.operators.quantiles import lower_quantile
from batchferry.operators.upserts import merge_latest, read_current
from batchferry.plans.tables import load
from batchferry.session import checkpoint_root, work_dir

RECORD_COLUMNS = ["rec_id", "dataset_id", "part_no", "label", "data", "event_ts", "ingest_ts", "tag", "body"]
SEED = 20260302


def lag_seconds(event: str = "event_ts", ingest: str = "ingest_ts"):
    """ingest - event in seconds, exact to the microsecond."""
    return (F.unix_micros(F.col(ingest)) - F.unix_micros(F.col(event))) / F.lit(1_000_000.0)


def late_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: rows, rows more than an hour late, lower median and
    maximum lag.  The median is exact without ranking a whole dataset in one
    task."""
    rec = load(spark, data_dir, "records").select("dataset_id", lag_seconds().alias("lag"))
    # One row per dataset, kept so the median's rank targets come from the
    # same pass instead of a second count over all records.
    stats = (
        rec.groupBy("dataset_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum((F.col("lag") > 3600).cast("long")).alias("n_late"),
            F.max("lag").alias("max_lag"),
            F.count("lag").alias("_n"),
        )
        .cache()
    )
    median = lower_quantile(rec, ["dataset_id"], "lag", 0.5, "median_lag", counts=stats.select("dataset_id", "_n"))
    return stats.join(median, "dataset_id", "left").select("dataset_id", "n_rows", "n_late", "median_lag", "max_lag")


def duplicate_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: rows, distinct rows, repeats, record ids and ids that
    carry more than one distinct version."""
    rec = load(spark, data_dir, "records")
    distinct_rows = rec.groupBy(*RECORD_COLUMNS).agg(F.count("*").alias("_copies"))
    per_id = distinct_rows.groupBy("dataset_id", "rec_id").agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_versions")
    )
    return (
        per_id.groupBy("dataset_id")
        .agg(
            F.sum("_rows").alias("n_rows"),
            F.sum("_versions").alias("n_distinct_rows"),
            F.count("*").alias("n_rec_ids"),
            F.sum((F.col("_versions") > 1).cast("long")).alias("n_versioned"),
        )
        .select(
            "dataset_id",
            "n_rows",
            "n_distinct_rows",
            (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeats"),
            "n_rec_ids",
            "n_versioned",
        )
    )


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unevenly each dataset's rows spread over its source partitions."""
    per_part = load(spark, data_dir, "records").groupBy("dataset_id", "part_no").agg(F.count("*").alias("_rows"))
    return (
        per_part.groupBy("dataset_id")
        .agg(F.count("*").alias("n_partitions"), F.max("_rows").alias("max_rows"), F.sum("_rows").alias("_total"))
        .select(
            "dataset_id",
            "n_partitions",
            "max_rows",
            (F.col("_total") / F.col("n_partitions")).alias("mean_rows"),
        )
        .withColumn("skew", F.col("max_rows") / F.col("mean_rows"))
    )


def tag_normalized_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per folded tag and the number of raw spellings folded into it.

    Rows are first counted per raw spelling in the JVM; only the distinct
    spellings pass through the Python folding step."""
    spellings = load(spark, data_dir, "records").groupBy("tag").agg(F.count("*").alias("_rows"))
    folded = spellings.withColumn("norm_tag", fold_tag(F.col("tag")))
    return folded.groupBy("norm_tag").agg(F.sum("_rows").alias("n_rows"), F.count("tag").alias("n_spellings"))


def utc_date(col: str):
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(86_400_000_000)).cast("int"))


def valued(col: str = "data"):
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def records_per_dataset_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows, distinct ids, valued rows and the data sum per dataset."""
    rec = load(spark, data_dir, "records").withColumn("day", utc_date("event_ts"))
    return rec.groupBy("dataset_id", "day").agg(
        F.count("*").alias("n_rows"),
        F.countDistinct("rec_id").alias("n_rec_ids"),
        F.sum(valued().cast("long")).alias("n_valued"),
        F.sum(F.when(valued(), F.col("data"))).alias("sum_data"),
    )


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten records in a fully stated order (a top-k: each task keeps
    its own ten, then they are merged)."""
    rec = load(spark, data_dir, "records")
    order = ["rec_id", "ingest_ts", "event_ts", "dataset_id", "part_no", "label", "data", "tag", "body"]
    return rec.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(10).select(*RECORD_COLUMNS)


def project_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """rec_id and its parity label, the truncated remainder rec_id % 2."""
    rec = load(spark, data_dir, "records")
    return rec.select("rec_id", (F.col("rec_id") % 2).alias("label"))


def random_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded uniform feature in [0, 1) per record, checked per parity label."""
    rec = load(spark, data_dir, "records").select((F.col("rec_id") % 2).alias("label"), F.rand(SEED).alias("r"))
    in_range = F.col("r").isNotNull() & (F.col("r") >= 0) & (F.col("r") < 1)
    return rec.groupBy("label").agg(F.count("*").alias("n_rows"), F.sum(in_range.cast("long")).alias("n_in_range"))


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rec_ids per dataset from a mergeable HyperLogLog sketch
    (2^14 registers, about 0.8% standard error)."""
    rec = load(spark, data_dir, "records")
    return rec.groupBy("dataset_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("rec_id", 14)).cast("double").alias("approx_rec_ids")
    )


def approx_data_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of data per dataset from a mergeable
    quantile summary with rank error below 1/10000."""
    rec = load(spark, data_dir, "records").where(valued())
    qs = rec.groupBy("dataset_id").agg(F.percentile_approx("data", [0.5, 0.9, 0.99], 10000).alias("_q"))
    return qs.select("dataset_id", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q50", "q90", "q99"])])


HEAVY_COUNTERS = 2000


FOLD_CACHE = 100_000


def _misra_gries(batches, limit: int = HEAVY_COUNTERS):
    """Per-partition frequent-item summary over folded tags with at most
    `limit` counters (Misra-Gries, weighted form).  Each Arrow batch is
    first counted by raw spelling in Arrow; only distinct spellings are folded
    and added.  When more than `limit` tags are held, the count of the
    (limit+1)-th largest is subtracted from all and those left at zero are
    dropped, so every count is low by at most rows/(limit+1)."""
    counters: dict = {}
    folded: dict = {}
    total = 0
    for batch in batches:
        total += batch.num_rows
        spelled = pc.value_counts(batch.column("tag"))
        for raw, n in zip(spelled.field("values").to_pylist(), spelled.field("counts").to_pylist()):
            if raw is None:
                continue
            if raw not in folded:
                if len(folded) >= FOLD_CACHE:
                    folded.clear()
                folded[raw] = fold(raw)
            tag = folded[raw]
            if tag is not None:
                counters[tag] = counters.get(tag, 0) + n
        if len(counters) > limit:
            cut = sorted(counters.values(), reverse=True)[limit]
            counters = {t: c - cut for t, c in counters.items() if c > cut}
    names = list(counters) + [None]
    counts = [counters[n] for n in counters] + [total]
    yield pa.RecordBatch.from_pydict(
        {"norm_tag": names, "count": counts, "is_total": [False] * len(counters) + [True]},
        schema=pa.schema([("norm_tag", pa.string()), ("count", pa.int64()), ("is_total", pa.bool_())]),
    )


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags holding more than 1% of rows, with counts off by at most 0.05% of
    the rows: per-partition bounded summaries merged by summing.  Tags below
    0.75% (estimated) are not reported."""
    rec = load(spark, data_dir, "records").select("tag")
    schema = StructType(
        [StructField("norm_tag", StringType()), StructField("count", LongType()), StructField("is_total", BooleanType())]
    )
    summaries = rec.mapInArrow(_misra_gries, schema)
    checkpoint_root(spark)
    # Bounded summaries; the row count comes with them, so the table is read once.
    merged = summaries.groupBy("is_total", "norm_tag").agg(F.sum("count").alias("count")).checkpoint()
    n_rows = merged.where("is_total").agg(F.sum("count")).first()[0] or 0
    return merged.where(~F.col("is_total") & (F.col("count") >= F.lit(0.0075 * n_rows))).select(
        "norm_tag", F.col("count").cast("double").alias("approx_count")
    )


def sample_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 10% Bernoulli sample; every row, whatever its label stratum,
    is kept independently with the same probability."""
    return load(spark, data_dir, "records").sample(withReplacement=False, fraction=0.1, seed=SEED)


def upsert_records_latest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge all records into a current-state table holding the latest
    version of each rec_id, and read the table."""
    target = target or work_dir(spark, "records_latest")
    merge_latest(spark, load(spark, data_dir, "records"), target)
    return read_current(spark, target)


def record_version_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge all records into a table that keeps every version of each rec_id
    with the time span in which it held, and read the table."""
    target = target or work_dir(spark, "record_history")
    merge_history(load(spark, data_dir, "records"), target)
    return snapshots.current(spark, target).select(*RECORD_COLUMNS, "valid_to")
