"""Batch jobs: each reads the input tables from ``source_dir`` and returns a DataFrame.

Every function takes ``(spark, source_dir)`` plus keyword parameters with
defaults, reads whole tables under their declared schemas and leaves the
action (show, write, collect) to the caller, except where writing is the
job's purpose; those write under a fresh folder of the session's checkpoint
directory and return what they read back. All times are UTC.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.functions import epoch_seconds_to_timestamp, parse_ymd, to_int32, utc_date
from claimflow.operators.conform import conform
from claimflow.operators.routing import write_routes
from claimflow.operators.versions import utc_instant
from claimflow.operators.windows import THIRTY_SECONDS, tumble
from claimflow.plans import claims as C
from claimflow.plans import customers as K
from claimflow.plans import followup, handover
from claimflow.plans import messages as M
from claimflow.plans import profiling as P
from claimflow.plans.pipeline import STORED_SCHEMAS, publish_tables, read_output, run_batch
from claimflow.schemas import CLAIM_FIELDS, CLAIMS, CUSTOMER_VERSIONS, ENRICHED_COLUMNS, WINDOW_SUMS
from claimflow.session import case_sensitive_session, checkpoint_root, new_run_dir, remove_run_dir, use_utc
from claimflow.sources import avro, sinks
from claimflow.sources.avro_messages import read_messages, write_messages
from claimflow.sources.ddl import drop_table, point_table
from claimflow.sources.numeric import fit_numerics
from claimflow.sources.tables import read_table
from claimflow.streaming import customers as stored_customers

_VALIDATED_COLUMNS = [
    "claim_id",
    "account_id",
    "amount_of_loss",
    "police_report_uploaded",
    "pictures_needed",
    "pictures_uploaded",
    "submitted_at",
    "record_ts",
]
_ROUTE_COLUMNS = ["claim_id", "account_id", "submitted_at", "record_ts", "amount_of_loss"]


def _tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    checkpoint_root(spark)
    return [read_table(spark, source_dir, n) for n in names]


def _claims(spark: SparkSession, source_dir: str) -> DataFrame:
    (fnol,) = _tables(spark, source_dir, "auto_fnol")
    return C.normalize_claims(fnol)


def _versions(spark: SparkSession, source_dir: str) -> DataFrame:
    (cdc,) = _tables(spark, source_dir, "customers_cdc")
    return K.build_versions(cdc)


def _changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version rows as the as-of join takes them: it settles ties and repeats itself."""
    (cdc,) = _tables(spark, source_dir, "customers_cdc")
    return K.version_rows(cdc)


def _enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.enrich(_claims(spark, source_dir), _changes(spark, source_dir))


def _validated(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.validated(_enriched(spark, source_dir))


def _outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.with_outcomes(_claims(spark, source_dir), _changes(spark, source_dir))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` in a fresh folder; returns it read back."""
    path = f"{new_run_dir(spark, 'tables')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _published(spark: SparkSession, df: DataFrame, name: str, schema: StructType) -> DataFrame:
    """Write ``df`` and let readers of table ``name`` see it from now on; returns all its columns."""
    path = f"{new_run_dir(spark, 'tables')}/{name}"
    df.write.parquet(path)
    point_table(spark, name, schema, path)
    return spark.read.schema(df.schema).parquet(path)


# ------------------------------------------------------------------ customers


def normalize_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change row renamed and typed, with its millisecond version time."""
    (cdc,) = _tables(spark, source_dir, "customers_cdc")
    return K.normalize_customers(cdc)


def customer_versions_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versioned customers table: one row per account version, deletes included.

    The change feed is appended to a stored version log, and the current view
    of it is written beside it.
    """
    _tables(spark, source_dir)
    root = new_run_dir(spark, "customers")
    stored_customers.append_changes(read_table(spark, source_dir, "customers_cdc", streaming=True), root)
    stored_customers.write_current(spark, root)
    return stored_customers.read_versions(spark, root)


def latest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current customer row per account."""
    return K.current_customers(_versions(spark, source_dir))


def customer_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity interval of every customer version."""
    return K.version_history(_versions(spark, source_dir))


def customers_as_of(
    spark: SparkSession, source_dir: str, instant: dt.datetime = dt.datetime(2024, 5, 1)
) -> DataFrame:
    """The customers table as it stood at ``instant`` (UTC)."""
    return K.customers_at(_versions(spark, source_dir), instant)


def customer_lookup(spark: SparkSession, source_dir: str, name: str = "Zoë") -> DataFrame:
    """Current customers whose first name is exactly ``name``."""
    return K.lookup(K.current_customers(_versions(spark, source_dir)), "first_name", name)


def customer_log_compaction(
    spark: SparkSession, source_dir: str, instant: dt.datetime = dt.datetime(2024, 5, 1)
) -> DataFrame:
    """The version log cut to what claims submitted from ``instant`` (UTC) on can need.

    The log is stored as table ``customer_versions``, which then shows the kept
    versions instead.
    """
    log = _published(spark, _versions(spark, source_dir), "customer_versions", CUSTOMER_VERSIONS)
    return _published(spark, K.compact_versions(log, instant), "customer_versions", CUSTOMER_VERSIONS)


def cast_account_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change-feed account ids as 32-bit integers, one row per change.

    The source column and its integer form differ in name by case alone, so the
    result belongs to a session of its own, from which it can be stored.
    """
    use_utc(spark)
    (cdc,) = _tables(case_sensitive_session(spark), source_dir, "customers_cdc")
    return K.distinct_changes(cdc).select("seq", "ACCOUNT_ID", to_int32("ACCOUNT_ID").alias("account_id"))


def expiry_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy expiry instants as UTC calendar dates, one row per change."""
    (cdc,) = _tables(spark, source_dir, "customers_cdc")
    return K.distinct_changes(cdc).select(
        "seq", utc_date("POLICY_EXPIRATION_DATE").alias("policy_expiration_date")
    )


def processing_time_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer versions stamped with the job's clock instead of commit time."""
    (cdc,) = _tables(spark, source_dir, "customers_cdc")
    return K.processing_time_versions(cdc)


def version_time_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes of one account sharing a millisecond, and which seq wins."""
    (cdc,) = _tables(spark, source_dir, "customers_cdc")
    return K.version_time_ties(cdc)


def customer_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot and later changes as one feed, ranked by commit sequence."""
    (cdc,) = _tables(spark, source_dir, "customers_cdc")
    return K.ordered_change_feed(cdc)


def change_feed_table_select(
    spark: SparkSession,
    source_dir: str,
    pattern: str = "ORCL[.]ADMIN1[.]CUSTOMERS",
    template: str = "${databaseName}.${schemaName}.${tableName}",
) -> DataFrame:
    """Change rows of the tables matching ``pattern``, each named by ``template``.

    The selected rows are written partitioned by their topic name and read back.
    """
    (cdc,) = _tables(spark, source_dir, "customers_cdc")
    selected = K.select_tables(K.distinct_changes(cdc), pattern, template).select("seq", "topic", "op", "ACCOUNT_ID")
    path = new_run_dir(spark, "change_feed_topics")
    selected.write.partitionBy("topic").parquet(path)
    return spark.read.schema(selected.schema).parquet(path)


def numeric_best_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decimal columns of declared precision mapped to their best-fit primitive types."""
    (load,) = _tables(spark, source_dir, "customer_load")
    decimals = load.select(
        "load_line",
        F.col("account_id").cast("decimal(10,0)").alias("acct_p10"),
        F.col("account_id").cast("decimal(38,0)").alias("acct_p38"),
        F.col("load_line").cast("decimal(19,0)").alias("line_p19"),
        F.col("account_id").cast("decimal(12,2)").alias("frac"),
    )
    return fit_numerics(decimals)


def snapshot_handover(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customers table from a snapshot read range by range and the changes made meanwhile; stored."""
    snapshot, cdc = _tables(spark, source_dir, "customer_snapshot", "customers_cdc")
    return _stored(spark, handover.hand_over(snapshot, cdc), "customers")


def customer_source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose row in the source table contradicts the change feed."""
    return handover.audit_source(*_tables(spark, source_dir, "customer_snapshot", "customers_cdc"))


def customer_seed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer table's initial load checked against key, length and date limits.

    Accepted rows are written to the customer table and refused rows, with
    their reason, to quarantine, as two parts of one commit; the verdict per
    line is returned.
    """
    (load,) = _tables(spark, source_dir, "customer_load")
    checked = K.load_dimension(load)
    path = new_run_dir(spark, "customer_seed_load")
    checked.write.partitionBy("accepted").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select("load_line", "account_id", "policy_expiration_date", "accepted", "reason")


def expiry_update_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-row changes from policy-expiry update requests matched by first name."""
    (requests,) = _tables(spark, source_dir, "expiry_updates")
    return K.expiry_update_changes(requests, _versions(spark, source_dir))


def parse_expiry_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct expiry text of the update requests and the initial load, parsed."""
    requests, load = _tables(spark, source_dir, "expiry_updates", "customer_load")
    texts = requests.select(F.col("new_expiry").alias("text")).unionByName(
        load.select(F.col("policy_expiration_date").alias("text"))
    )
    return texts.filter(F.col("text").isNotNull()).distinct().select("text", parse_ymd("text").alias("parsed"))


# --------------------------------------------------------------------- claims


def normalize_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw claim events with parsed loss dates and second-precision submission times."""
    return _claims(spark, source_dir)


def parse_loss_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct loss-date text, parsed strictly."""
    (fnol,) = _tables(spark, source_dir, "auto_fnol")
    return fnol.select("date_of_loss").distinct().select("date_of_loss", parse_ymd("date_of_loss").alias("parsed"))


def submitted_epoch_to_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct submission epoch value and its whole-second instant."""
    (fnol,) = _tables(spark, source_dir, "auto_fnol")
    return fnol.select("submitted_at").distinct().select(
        "submitted_at", epoch_seconds_to_timestamp("submitted_at").alias("submitted_ts")
    )


def claims_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims joined to the customer version in force when they were submitted.

    Written as the enriched_claims table and read back.
    """
    return _stored(spark, _enriched(spark, source_dir), "enriched_claims")


def bucketed_enrichment(spark: SparkSession, source_dir: str, buckets: int = 16) -> DataFrame:
    """Enriched claims from tables kept in buckets by account, joined without a shuffle of claims.

    Storing pays when the same claims are joined again and again; each later join
    then shuffles only the busiest accounts.
    """
    root = new_run_dir(spark, "by_account")
    stored = []
    for name, rows in (("claims", _claims(spark, source_dir)), ("versions", _versions(spark, source_dir))):
        table = f"{name}_by_account_{root.rsplit('-', 1)[-1]}"
        sinks.write_bucketed(rows.repartition(buckets, "account_id"), table, f"{root}/{name}", "account_id", buckets)
        stored.append(spark.table(table))
    return C.enrich(*stored, stored=True)


def unmatched_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims the as-of join drops, with the reason."""
    return C.unmatched(_claims(spark, source_dir), _changes(spark, source_dir))


def rejected_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched claims with a loss after the policy expiry."""
    return C.rejected(_enriched(spark, source_dir)).select(
        "claim_id", "account_id", "date_of_loss", "policy_expiration_date", "amount_of_loss", "submitted_at"
    )


def fraud_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched claims in force whose loss state differs from the home state."""
    return C.potentially_fraudulent(_enriched(spark, source_dir)).select(
        "claim_id", "account_id", "state_of_residence", "state_of_loss", "amount_of_loss", "submitted_at"
    )


def validated_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched claims in force with the loss in the home state."""
    return _validated(spark, source_dir).select(*_VALIDATED_COLUMNS)


def stp_claims(spark: SparkSession, source_dir: str, limit: int = C.AMOUNT_LIMIT) -> DataFrame:
    """Validated claims fit for straight-through processing."""
    return C.straight_through(_validated(spark, source_dir), limit).select(*_VALIDATED_COLUMNS)


def hitl_claims(spark: SparkSession, source_dir: str, limit: int = C.AMOUNT_LIMIT) -> DataFrame:
    """Validated claims needing human review."""
    return C.needs_review(_validated(spark, source_dir), limit).select(*_VALIDATED_COLUMNS)


def untriaged_claims(spark: SparkSession, source_dir: str, limit: int = C.AMOUNT_LIMIT) -> DataFrame:
    """Validated claims in neither triage route."""
    return C.untriaged(_validated(spark, source_dir), limit).select(*_VALIDATED_COLUMNS)


def unrouted_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched claims in no validation route, with the reason."""
    return C.unrouted(_enriched(spark, source_dir)).select(
        "claim_id", "account_id", "date_of_loss", "policy_expiration_date", "reason"
    )


def routing_predicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The routing comparisons of every enriched claim under three-valued logic."""
    return C.routing_predicates(_enriched(spark, source_dir))


def triage_truth_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The triage terms of every validated claim, never NULL where tested."""
    return C.triage_truth_tests(_validated(spark, source_dir))


def claims_validation_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched claims routed to rejected, fraud or validated in one pass.

    The three outputs, with the 17 enriched columns, are written in one
    commit partitioned by route, and read back.
    """
    split = C.validation_split(_enriched(spark, source_dir))
    path = new_run_dir(spark, "validation_routes")
    routed = split.select(*ENRICHED_COLUMNS, "record_ts", "route")
    routed.write.partitionBy("route").parquet(path)
    return spark.read.schema(routed.schema).parquet(path).select(*_ROUTE_COLUMNS, "route")


def claims_triage_split(spark: SparkSession, source_dir: str, limit: int = C.AMOUNT_LIMIT) -> DataFrame:
    """Validated claims routed to straight-through or human review in one pass.

    Both outputs, with the 17 enriched columns, are written in one commit
    partitioned by route, and read back.
    """
    split = C.triage_split(_validated(spark, source_dir), limit)
    path = new_run_dir(spark, "triage_routes")
    routed = split.select(*ENRICHED_COLUMNS, "record_ts", "route")
    routed.write.partitionBy("route").parquet(path)
    return spark.read.schema(routed.schema).parquet(path).select(*_ROUTE_COLUMNS, "route")


def claim_route_labels(spark: SparkSession, source_dir: str, limit: int = C.AMOUNT_LIMIT) -> DataFrame:
    """Every route each enriched claim meets, all predicates evaluated independently.

    The enriched claims are stored once; all routed outputs are written from
    there, partitioned by route.
    """
    enriched = _stored(spark, _enriched(spark, source_dir), "enriched_claims")
    path = new_run_dir(spark, "routed_outputs")
    write_routes(enriched.select(*ENRICHED_COLUMNS, "record_ts"), C.all_route_rules(limit), path)
    return C.route_labels_of(enriched, limit)


def claim_outcomes_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every stage over the bounded inputs; every claim with its final outcome.

    Writes the claims, version log, current customers, the outcome table
    (all routed tables and leftovers in one commit) and the window sums.
    """
    fnol, cdc = _tables(spark, source_dir, "auto_fnol", "customers_cdc")
    out = new_run_dir(spark, "claims_pipeline")
    run_batch(spark, fnol, cdc, out)
    return read_output(spark, out, "claim_outcomes").select(
        "claim_id", "account_id", "submitted_at", "record_ts", "amount_of_loss", "version_seq", "outcome"
    )


def claim_tables_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill every declared table from one run; rows and total loss of each, read by name."""
    fnol, cdc = _tables(spark, source_dir, "auto_fnol", "customers_cdc")
    out = new_run_dir(spark, "claims_catalog")
    run_batch(spark, fnol, cdc, out)
    counts = []
    for name in publish_tables(spark, out):
        table = spark.table(name)
        loss = next((c for c in ("amount_of_loss", "loss_sums") if c in table.columns), None)
        total = F.coalesce(F.sum(F.col(loss).cast("long")), F.lit(0)) if loss else F.lit(None).cast("long")
        counts.append(
            table.agg(F.count(F.lit(1)).alias("row_count"), total.alias("total_loss")).select(
                F.lit(name).alias("table_name"), "row_count", "total_loss"
            )
        )
    return reduce(DataFrame.unionByName, counts)


def customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched claims once deleted customers' personal data is gone from every stored table.

    Fills the version log, the enriched claims and the tables routed from them,
    writes each anew without the data, and deletes the files that held it.
    """
    versions = _versions(spark, source_dir)
    root = new_run_dir(spark, "claims_before_erasure")
    versions.write.parquet(f"{root}/customer_versions")
    log = spark.read.schema(CUSTOMER_VERSIONS).parquet(f"{root}/customer_versions")
    outcomes = C.with_outcomes(_claims(spark, source_dir), log).filter("outcome != 'unmatched'")
    outcomes.write.partitionBy("outcome").parquet(f"{root}/claim_outcomes")
    erased = K.deleted_accounts(log)
    out = new_run_dir(spark, "claims_after_erasure")
    K.erase_personal_data(log, erased).write.parquet(f"{out}/customer_versions")
    K.erase_personal_data(read_output(spark, root, "claim_outcomes"), erased).write.partitionBy("outcome").parquet(f"{out}/claim_outcomes")
    remove_run_dir(spark, root)
    return read_output(spark, out, "enriched_claims").select(*ENRICHED_COLUMNS, "record_ts", "version_seq")


def claim_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every claim's latest submission, how many there were, and its outcome."""
    (fnol,) = _tables(spark, source_dir, "auto_fnol")
    return followup.claim_status(fnol, _changes(spark, source_dir))


def repeated_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Losses that one account claimed under several ids, before they are paid twice."""
    return followup.repeated_losses(claim_status(spark, source_dir))


def expiry_update_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the policy-expiry updates change each claim's outcome."""
    (requests,) = _tables(spark, source_dir, "expiry_updates")
    return followup.outcomes_after_updates(_claims(spark, source_dir), _versions(spark, source_dir), requests)


def late_change_corrections(
    spark: SparkSession,
    source_dir: str,
    late_from: dt.datetime = dt.datetime(2024, 5, 1),
    late_until: dt.datetime = dt.datetime(2024, 5, 8),
) -> DataFrame:
    """Claims whose stored outcome changes once late customer changes have arrived.

    Table ``claim_outcomes`` first holds the outcomes without the changes committed
    from ``late_from`` up to ``late_until`` (UTC), then the corrected ones. Returns
    what differs.
    """
    return _corrected_outcomes(spark, source_dir, late_from, late_until)[1].filter("corrected").select(
        "claim_id", "account_id", "submitted_at", "record_ts", "amount_of_loss",
        "old_version_seq", "version_seq", "old_outcome", "outcome",
    )


def _corrected_outcomes(
    spark: SparkSession, source_dir: str, late_from: dt.datetime, late_until: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Outcomes stored without the changes of a period, and those that replace them once the changes are in."""
    (cdc,) = _tables(spark, source_dir, "customers_cdc")
    is_late = (F.col("change_ts") >= utc_instant(late_from)) & (F.col("change_ts") < utc_instant(late_until))
    outcomes = C.with_outcomes(_claims(spark, source_dir), K.build_versions(cdc.filter(~is_late)))
    stored = _published(spark, outcomes, "claim_outcomes", STORED_SCHEMAS["claim_outcomes"])
    corrected = followup.corrected_outcomes(stored, cdc.filter(is_late), K.build_versions(cdc))
    return stored, _published(spark, corrected, "claim_outcomes", STORED_SCHEMAS["claim_outcomes"])


def window_sum_corrections(
    spark: SparkSession,
    source_dir: str,
    late_from: dt.datetime = dt.datetime(2024, 5, 1),
    late_until: dt.datetime = dt.datetime(2024, 5, 8),
) -> DataFrame:
    """Windows whose stored loss sum changes once late customer changes have arrived.

    The sums are stored as entries that readers add up
    (:func:`claimflow.plans.followup.window_totals`). The correction appends
    entries for the changed windows only, in one commit.
    """
    stored, corrected = _corrected_outcomes(spark, source_dir, late_from, late_until)
    path = f"{new_run_dir(spark, 'window_sums')}/entries"
    followup.window_entries(stored).write.parquet(path)
    first = spark.read.schema("window_start timestamp, window_end timestamp, loss long, claims long").parquet(path)
    corrections = _stored(spark, followup.window_corrections(corrected.filter("corrected")), "corrections")
    result = _stored(spark, followup.changed_windows(first, corrections), "changed_windows")
    corrections.write.mode("append").parquet(path)
    return result.select("window_start", "window_end", "old_loss_sums", "loss_sums")


def review_limit_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims and loss that would pass without human review at every possible amount limit."""
    return C.review_limits(_validated(spark, source_dir))


def claim_version_staleness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per enriched claim, the age of the customer version it was matched to."""
    return C.version_staleness(_claims(spark, source_dir), _changes(spark, source_dir))


def daily_outcome_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims and total loss per UTC day of submission and final outcome."""
    rows = _outcomes(spark, source_dir).withColumn("day", utc_date("submitted_at"))
    return rows.groupBy("day", "outcome").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum(F.col("amount_of_loss").cast("long")).alias("total_loss"),
    )


def outcome_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims and total loss per final outcome."""
    return _outcomes(spark, source_dir).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum(F.col("amount_of_loss").cast("long")).alias("total_loss"),
    )


def thirty_second_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated loss per 30-second tumbling window of record time.

    Written as the thirty_second_sums table and read back.
    """
    return _stored(spark, C.loss_sums(_validated(spark, source_dir), "record_ts"), "thirty_second_sums")


def window_loss_sums_by_submission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated loss per 30-second window of the floored submission time."""
    return C.loss_sums(_validated(spark, source_dir), "submitted_at")


def claim_windows(spark: SparkSession, source_dir: str, time_col: str = "record_ts") -> DataFrame:
    """Each validated claim with its event time and 30-second window."""
    return C.claim_windows(_validated(spark, source_dir), time_col)


def route_window_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims and loss per outcome in each 30-second record-time window."""
    rows = tumble(_outcomes(spark, source_dir), "record_ts", THIRTY_SECONDS)
    return rows.groupBy("window_start", "outcome").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum(F.col("amount_of_loss").cast("long")).alias("total_loss"),
    )


def positional_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """The window sums bound by position to the thirty_second_sums table's columns."""
    sums = C.loss_sums(_validated(spark, source_dir), "record_ts").withColumnRenamed("loss_sums", "sum_of_loss")
    return conform(sums, WINDOW_SUMS)


# ------------------------------------------------------------------- profiles


def account_claim_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims, loss and share of all claims per account."""
    (fnol,) = _tables(spark, source_dir, "auto_fnol")
    return P.account_claim_counts(fnol)


def off_list_loss_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims per loss type outside the documented list."""
    (fnol,) = _tables(spark, source_dir, "auto_fnol")
    return P.off_list_loss_types(fnol)


def claim_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated claim ids: redeliveries versus conflicting resubmissions."""
    (fnol,) = _tables(spark, source_dir, "auto_fnol")
    return P.claim_id_collisions(fnol)


# ------------------------------------------------------------------- messages


def claim_message_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw claim messages checked against the claim schema.

    All are written in one commit, as claim events or, with their raw value, to
    quarantine; the verdict per message is returned.
    """
    (messages,) = _tables(spark, source_dir, "fnol_messages")
    stored = M.write_gated(M.gate(messages), new_run_dir(spark, "claim_message_gate"))
    return stored.select("msg_offset", "ok", *CLAIM_FIELDS, "record_ts")


def message_gate_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema-gate results per writer schema and topic partition."""
    (messages,) = _tables(spark, source_dir, "fnol_messages")
    return M.gate_summary(M.gate(messages))


def resent_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages delivered more than once with the same key and value."""
    (messages,) = _tables(spark, source_dir, "fnol_messages")
    return M.resent(messages)


def late_claim_messages(spark: SparkSession, source_dir: str, delay_seconds: float = 0.0) -> DataFrame:
    """Messages arriving behind the record-time watermark."""
    (messages,) = _tables(spark, source_dir, "fnol_messages")
    return M.late_arrivals(messages, delay_seconds=delay_seconds)


# ---------------------------------------------------------------------- sinks


def claim_avro_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims written as Avro without ``pictures_uploaded``, read back under the registered schema."""
    (fnol,) = _tables(spark, source_dir, "auto_fnol")
    writer_fields = [c for c in CLAIM_FIELDS if c != "pictures_uploaded"]
    return avro.round_trip(spark, fnol, new_run_dir(spark, "claims_avro"), writer_fields)


def claim_topic_avro(spark: SparkSession, source_dir: str, schema_id: int = 100002) -> DataFrame:
    """Claims written to a topic as binary Avro messages and read back from their bytes.

    Messages that don't decode go to quarantine, beside the claims in one commit.
    """
    (fnol,) = _tables(spark, source_dir, "auto_fnol")
    schema = avro.claim_avro_schema()
    messages = _stored(spark, write_messages(fnol, schema, schema_id, "account_id", "record_ts"), "claim_topic")
    decoded = read_messages(messages, {schema_id: schema}, schema).withColumn("ok", F.col("refused").isNull())
    path = new_run_dir(spark, "claims_from_topic")
    decoded.write.partitionBy("ok").parquet(path)
    return spark.read.schema(decoded.schema).parquet(path).filter("ok").drop("ok", "refused")


def claim_keyed_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim events published as key/value records; the records read back."""
    (fnol,) = _tables(spark, source_dir, "auto_fnol")
    path = new_run_dir(spark, "claim_records")
    sinks.publish(fnol, path)
    return spark.read.schema("key string, value string, record_ts timestamp").parquet(path)


def claims_bucketed_write(spark: SparkSession, source_dir: str, buckets: int = 1) -> DataFrame:
    """The cleaned claims written as a table bucketed by claim id; read back."""
    path = new_run_dir(spark, "claims_bucketed")
    table = "claims_bucketed_" + path.rsplit("-", 1)[-1]
    sinks.write_bucketed(_claims(spark, source_dir), table, path, "claim_id", buckets)
    drop_table(spark, table)  # the catalog entry only; the files stay
    return spark.read.schema(CLAIMS).parquet(path)


def pipeline_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A named table of a stored pipeline run (see :mod:`claimflow.plans.pipeline`)."""
    return read_output(spark, out_dir, name)
