"""Reports over the upload log, the endpoint registry and the service and
dataset registries: what was committed, what must be re-sent, where to read
each stream from, and which endpoints cannot be trusted.

The upload log repeats some lines verbatim (same upload_id); every job reads it
through `upload_attempts`, which keeps one line per upload_id and folds the
status to trimmed lower case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchferry.functions.text import fold_name, same_service_uri
from batchferry.plans.tables import load


def upload_attempts(uploads: DataFrame, *statuses: str) -> DataFrame:
    """One row per upload attempt, status trimmed and lower-cased, optionally
    only the attempts with one of the given statuses.

    An upload line repeats only as a verbatim copy, so keeping the wanted
    statuses before dropping the copies gives the same rows while the
    deduplication sorts and shuffles only the kept ones."""
    attempts = uploads.withColumn("status", F.lower(F.trim("status")))
    if statuses:
        attempts = attempts.where(F.col("status").isin(*statuses))
    return attempts.dropDuplicates(["upload_id"])


def _is(status: str):
    return F.col("status") == status


def resume_interrupted_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions of each put call with no committed attempt, and the attempt
    number to re-send them with."""
    ups = upload_attempts(load(spark, data_dir, "uploads"))
    parts = ups.groupBy("write_id", "partition_id").agg(
        F.max(_is("committed").cast("int")).alias("_done"),
        F.min("dataset_id").alias("dataset_id"),
        F.countDistinct("upload_id").alias("n_attempts"),
        F.max(F.struct("attempt", "started_at", "upload_id", "status")).alias("_last"),
        F.max("attempt").alias("_max_attempt"),
    )
    return parts.where("_done = 0").select(
        "write_id",
        "partition_id",
        "dataset_id",
        "n_attempts",
        F.col("_last.status").alias("last_status"),
        (F.col("_max_attempt") + 1).cast("int").alias("next_attempt"),
    )


def committed_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one committed attempt that counts for each written partition: the
    lowest attempt number, then the earliest finish, then the lowest id."""
    ups = upload_attempts(load(spark, data_dir, "uploads"), "committed")
    best = ups.groupBy("write_id", "partition_id").agg(
        F.min(
            F.struct(
                "attempt",
                F.col("finished_at").isNull().alias("_unfinished"),
                "finished_at",
                "upload_id",
                "dataset_id",
                "n_rows",
            )
        ).alias("_best")
    )
    return best.select(
        "write_id",
        "partition_id",
        F.col("_best.dataset_id").alias("dataset_id"),
        F.col("_best.upload_id").alias("upload_id"),
        F.col("_best.attempt").alias("attempt"),
        F.col("_best.n_rows").alias("n_rows"),
    )


def upload_attempt_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes, partitions, attempts by outcome and the retry rate per dataset."""
    ups = upload_attempts(load(spark, data_dir, "uploads"))
    per_part = ups.groupBy("dataset_id", "write_id", "partition_id").agg(
        F.count("*").alias("n"),
        F.sum(_is("committed").cast("long")).alias("c"),
        F.sum(_is("failed").cast("long")).alias("f"),
        F.sum(_is("aborted").cast("long")).alias("a"),
        F.sum(_is("running").cast("long")).alias("r"),
    )
    per_write = per_part.groupBy("dataset_id", "write_id").agg(
        F.count("*").alias("p"),
        F.sum("n").alias("n"),
        F.sum("c").alias("c"),
        F.sum("f").alias("f"),
        F.sum("a").alias("a"),
        F.sum("r").alias("r"),
    )
    out = per_write.groupBy("dataset_id").agg(
        F.count("*").alias("n_writes"),
        F.sum("p").alias("n_partitions"),
        F.sum("n").alias("n_attempts"),
        F.sum("c").alias("n_committed"),
        F.sum("f").alias("n_failed"),
        F.sum("a").alias("n_aborted"),
        F.sum("r").alias("n_running"),
    )
    return out.withColumn(
        "retry_rate", (F.col("n_attempts") - F.col("n_partitions")).cast("double") / F.col("n_partitions")
    )


def failed_upload_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and aborted attempts grouped by error class and target service.
    The class is the first line's text before its first ':'."""
    ups = upload_attempts(load(spark, data_dir, "uploads"), "failed", "aborted")
    first_line = F.substring_index(F.col("error"), "\n", 1)
    error_class = F.when(first_line.contains(":"), F.trim(F.substring_index(first_line, ":", 1)))
    return (
        ups.withColumn("error_class", error_class)
        .groupBy("error_class", "location_id")
        .agg(
            F.countDistinct("upload_id").alias("n_attempts"),
            F.countDistinct("write_id").alias("n_writes"),
            F.countDistinct("dataset_id").alias("n_datasets"),
        )
    )


def _utc_hour(col: str):
    micros = F.unix_micros(F.col(col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def _seconds_between(start: str, end: str):
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1_000_000.0)


def write_throughput_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly committed streams, rows, bytes and rows per second of upload time
    per target service."""
    ups = upload_attempts(load(spark, data_dir, "uploads"), "committed")
    busy = F.coalesce(_seconds_between("started_at", "finished_at"), F.lit(0.0))
    out = (
        ups.withColumn("hour", _utc_hour("started_at"))
        .groupBy("location_id", "hour")
        .agg(
            F.count("*").alias("n_uploads"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_bytes").alias("n_bytes"),
            F.sum(busy).alias("busy_seconds"),
        )
    )
    return out.withColumn(
        "rows_per_second",
        F.when(F.col("busy_seconds") != 0, F.col("n_rows") / F.col("busy_seconds")),
    )


def dataset_size_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service: home datasets, committed uploads and what they stored."""
    services = load(spark, data_dir, "services")
    homes = load(spark, data_dir, "datasets").groupBy("location_id").agg(F.count("*").alias("n_home_datasets"))
    stored = (
        upload_attempts(load(spark, data_dir, "uploads"), "committed")
        .groupBy("location_id")
        .agg(
            F.count("*").alias("n_committed"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )
    return (
        services.select("location_id", "uri")
        .join(homes, "location_id", "left")
        .join(stored, "location_id", "left")
        .select(
            "location_id",
            "uri",
            F.coalesce("n_home_datasets", F.lit(0)).alias("n_home_datasets"),
            F.coalesce("n_committed", F.lit(0)).alias("n_committed"),
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            F.coalesce("n_bytes", F.lit(0)).alias("n_bytes"),
        )
    )


def dataset_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last committed upload and last ingested record of every dataset."""
    datasets = load(spark, data_dir, "datasets")
    commits = (
        upload_attempts(load(spark, data_dir, "uploads"), "committed")
        .groupBy("dataset_id")
        .agg(F.max("finished_at").alias("last_commit_at"), F.countDistinct("upload_id").alias("n_committed"))
    )
    ingests = load(spark, data_dir, "records").groupBy("dataset_id").agg(F.max("ingest_ts").alias("last_ingest_at"))
    return (
        datasets.select("dataset_id", "descriptor")
        .join(commits, "dataset_id", "left")
        .join(ingests, "dataset_id", "left")
        .select(
            "dataset_id",
            "descriptor",
            "last_commit_at",
            F.coalesce("n_committed", F.lit(0)).alias("n_committed"),
            "last_ingest_at",
        )
    )


def service_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every storage service with the uploads it received, how many committed
    or failed, and when it last started and last committed one: a healthy
    service that stopped committing long ago is silent."""
    uploads = upload_attempts(load(spark, data_dir, "uploads"))
    committed = _is("committed")
    per = uploads.groupBy("location_id").agg(
        F.count("*").alias("n_uploads"),
        F.sum(committed.cast("long")).alias("n_committed"),
        F.sum(_is("failed").cast("long")).alias("n_failed"),
        F.max("started_at").alias("last_attempt_at"),
        F.max(F.when(committed, F.col("finished_at"))).alias("last_commit_at"),
    )
    services = load(spark, data_dir, "services").select("location_id", "uri", "zone", "healthy")
    return services.join(per, "location_id", "left").select(
        "location_id",
        "uri",
        "zone",
        "healthy",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["n_uploads", "n_committed", "n_failed"]],
        "last_attempt_at",
        "last_commit_at",
    )


def failed_attempt_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncommitted attempts that still left payloads behind."""
    uploads = load(spark, data_dir, "uploads")
    ups = upload_attempts(uploads)
    committed_parts = (
        upload_attempts(uploads, "committed")
        .select("write_id", "partition_id")
        .distinct()
        .withColumn("sibling_committed", F.lit(True))
    )
    left = load(spark, data_dir, "payloads").groupBy("upload_id").agg(F.countDistinct("batch_index").alias("n_payloads"))
    return (
        ups.where(~_is("committed"))
        .join(left, "upload_id")
        .join(committed_parts, ["write_id", "partition_id"], "left")
        .select(
            "upload_id",
            "write_id",
            "partition_id",
            "status",
            "n_payloads",
            F.coalesce("sibling_committed", F.lit(False)).alias("sibling_committed"),
        )
    )


def orphan_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoints whose upload was never logged or never committed."""
    ups = upload_attempts(load(spark, data_dir, "uploads")).select("upload_id", "status")
    eps = load(spark, data_dir, "endpoints").select("endpoint_id", "upload_id", "dataset_id")
    joined = eps.join(ups, "upload_id", "left")
    reason = F.when(F.col("status").isNull(), "unknown_upload").when(F.col("status") != "committed", "not_committed")
    return joined.withColumn("reason", reason).where("reason is not null").select(
        "endpoint_id", "upload_id", "dataset_id", "reason"
    )


def endpoint_location_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where to read each endpoint from: the first listed location that is a
    healthy known service, or the dataset's home service when the list is
    null or empty."""
    eps = load(spark, data_dir, "endpoints").select("endpoint_id", "dataset_id", "locations")
    healthy = (
        load(spark, data_dir, "services")
        .where(F.col("healthy"))
        .select(same_service_uri(F.col("uri")).alias("_key"), F.col("location_id").alias("_loc"))
        .groupBy("_key")
        .agg(F.min("_loc").alias("_loc"))
    )
    listed = eps.where(F.size("locations") > 0).select("endpoint_id", F.posexplode("locations").alias("_pos", "_uri"))
    chosen = (
        listed.join(healthy, same_service_uri(F.col("_uri")) == F.col("_key"))
        .groupBy("endpoint_id")
        .agg(F.min(F.struct("_pos", "_loc")).alias("_first"))
    )
    homes = load(spark, data_dir, "datasets").select("dataset_id", F.col("location_id").alias("_home"))
    via_origin = F.coalesce(F.size("locations"), F.lit(0)) <= 0
    return (
        eps.join(chosen, "endpoint_id", "left")
        .join(homes, "dataset_id", "left")
        .select(
            "endpoint_id",
            F.when(via_origin, F.col("_home")).otherwise(F.col("_first._loc")).alias("read_location_id"),
            via_origin.alias("via_origin"),
            F.when(F.col("locations").isNull(), 0).otherwise(F.size("locations")).cast("int").alias("n_candidates"),
        )
    )


def endpoint_replica_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable stream per upload: the smallest endpoint, with all
    locations of its replicas, normalised and in order of first appearance."""
    eps = load(spark, data_dir, "endpoints")
    kept = eps.groupBy("upload_id").agg(
        F.min(F.struct("endpoint_id", "dataset_id")).alias("_k"), F.count("*").alias("n_endpoints")
    )
    locs = (
        eps.select("upload_id", "endpoint_id", F.posexplode("locations").alias("_pos", "_uri"))
        .withColumn("_norm", same_service_uri(F.col("_uri")))
        .groupBy("upload_id", "_norm")
        .agg(F.min(F.struct("endpoint_id", "_pos")).alias("_first"))
        .groupBy("upload_id")
        .agg(F.array_sort(F.collect_list(F.struct("_first", "_norm"))).alias("_ordered"))
        .select("upload_id", F.transform("_ordered", lambda x: x["_norm"]).alias("locations"))
    )
    return kept.join(locs, "upload_id", "left").select(
        "upload_id",
        F.col("_k.dataset_id").alias("dataset_id"),
        F.col("_k.endpoint_id").alias("kept_endpoint_id"),
        "n_endpoints",
        F.coalesce("locations", F.array().cast("array<string>")).alias("locations"),
    )


def descriptor_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered names that collide after folding Unicode form, blanks, case
    and one trailing '/'."""
    ds = load(spark, data_dir, "datasets").select("dataset_id", fold_name(F.col("descriptor")).alias("norm"))
    return (
        ds.groupBy("norm")
        .agg(F.count("*").alias("n_datasets"), F.array_sort(F.collect_list("dataset_id")).alias("dataset_ids"))
        .where("n_datasets >= 2")
    )


def upload_retry_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """What retries cost per dataset: attempts beyond the one counted
    committed attempt of each written partition, and the rows they sent (nulls
    skipped).  Bytes are logged for committed attempts only, so they can't tell."""
    ups = upload_attempts(load(spark, data_dir, "uploads"))
    counted = committed_upload_rows(spark, data_dir).select("upload_id", F.lit(True).alias("_counted"))
    flagged = ups.join(counted, "upload_id", "left").withColumn("_extra", F.col("_counted").isNull())
    return flagged.groupBy("dataset_id").agg(
        F.countDistinct("write_id", "partition_id").alias("n_partitions"),
        F.sum(F.col("_extra").cast("long")).alias("n_uncounted_attempts"),
        F.coalesce(F.sum(F.when(F.col("_extra"), F.col("n_rows"))), F.lit(0)).alias("rows_resent"),
    )


def dataset_read_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered dataset: its distinct streams, how many can be read from
    some service (a healthy listed location, or the home service when none is
    listed), how many come from a committed upload, and how many are both."""
    eps = load(spark, data_dir, "endpoints").select("endpoint_id", "upload_id", "dataset_id")
    where = endpoint_location_failover(spark, data_dir).select("endpoint_id", "read_location_id")
    status = upload_attempts(load(spark, data_dir, "uploads")).select("upload_id", "status")
    streams = (
        eps.join(where, "endpoint_id")
        .groupBy("dataset_id", "upload_id")
        .agg(F.max(F.col("read_location_id").isNotNull().cast("int")).alias("_readable"))
        .join(status, "upload_id", "left")
        .withColumn("_committed", (F.coalesce(F.col("status"), F.lit("")) == "committed").cast("int"))
    )
    per = streams.groupBy("dataset_id").agg(
        F.count("*").alias("n_streams"),
        F.sum("_readable").alias("n_readable"),
        F.sum("_committed").alias("n_committed"),
        F.sum(F.col("_readable") * F.col("_committed")).alias("n_readable_committed"),
    )
    return (
        load(spark, data_dir, "datasets")
        .select("dataset_id")
        .join(per, "dataset_id", "left")
        .select("dataset_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["n_streams", "n_readable", "n_committed", "n_readable_committed"]])
    )
