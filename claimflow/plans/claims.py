"""Claim jobs: clean, enrich with the customer version in force, route, total.

Pipeline::

    auto_fnol --clean--> claims --as-of join--> enriched_claims
        enriched --(rejected | fraud | validated)--> validation routes
        validated --(stp | hitl)--> triage routes
        validated --30 s tumbling sum of record time--> thirty_second_sums

The rules are disjoint but do not cover every claim: a loss on the expiry
day, an unparseable loss date or an unknown home state reach no route, and a
validated claim with an amount of exactly the limit and full paperwork is in
neither triage route. Those leftovers are kept and reported as ``unrouted``
and ``untriaged``; claims the join drops are ``unmatched``.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import epoch_seconds_to_timestamp, is_false, is_true, parse_ymd
from claimflow.operators.asof import DEFAULT_BUCKET_SECONDS, asof_lookup, asof_lookup_stored
from claimflow.operators.routing import first_route, route_labels
from claimflow.operators.sequence import running_totals
from claimflow.operators.windows import THIRTY_SECONDS, tumble, window_sum
from claimflow.schemas import CUSTOMER_ATTRIBUTES

# Amount threshold of the triage rules; both bounds are strict.
AMOUNT_LIMIT = 1000

# The documented loss types.
LOSS_TYPES = ["ACCIDENT", "THEFT", "OTHER"]

# Every final outcome of a claim, in rule order.
OUTCOMES = ["unmatched", "rejected", "unrouted", "fraud", "stp", "hitl", "untriaged"]
VALIDATED_OUTCOMES = ["stp", "hitl", "untriaged"]


def normalize_claims(fnol: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean raw claim events into the claims table (one row per input row).

    ``date_of_loss`` is parsed strictly (``yyyy-M-d``; anything else is NULL)
    and ``submitted_at`` is floored to a whole second as a UTC instant. The
    other fields and ``record_ts`` pass through unchanged, as do columns named
    in ``keep``.
    """
    return fnol.select(
        "claim_id",
        "account_id",
        "loss_type",
        parse_ymd("date_of_loss").alias("date_of_loss"),
        epoch_seconds_to_timestamp("submitted_at").alias("submitted_at"),
        "state_of_loss",
        "amount_of_loss",
        "police_report_uploaded",
        "pictures_needed",
        "pictures_uploaded",
        "record_ts",
        *keep,
    )


def lookup_versions(
    claims: DataFrame, versions: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, stored: bool = False
) -> DataFrame:
    """Every claim with the customer version in force when it was submitted.

    Adds ``version`` (struct, NULL when none) and ``key_known``. Only the
    columns the enrichment needs are packed, so the join shuffles nothing else.
    With ``stored``, both are tables in buckets by account, joined as they lie.
    """
    needed = versions.select(
        "account_id", "updated_at", "seq", "is_deleted", *CUSTOMER_ATTRIBUTES
    )
    lookup = asof_lookup_stored if stored else asof_lookup
    return lookup(
        claims, needed, "account_id", "submitted_at", "updated_at", tiebreak="seq",
        bucket_seconds=bucket_seconds,
    )


def _matched() -> Column:
    v = F.col("version")
    return v.isNotNull() & ~v["is_deleted"]


def _flatten_enriched(looked_up: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    v = F.col("version")
    return looked_up.select(
        "claim_id",
        "account_id",
        *[v[c].alias(c) for c in CUSTOMER_ATTRIBUTES],
        "loss_type",
        "date_of_loss",
        "submitted_at",
        "state_of_loss",
        "amount_of_loss",
        "police_report_uploaded",
        "pictures_needed",
        "pictures_uploaded",
        "record_ts",
        v["seq"].alias("version_seq"),
        *(extra or []),
    )


def enrich(claims: DataFrame, versions: DataFrame, **kw) -> DataFrame:
    """Inner as-of join: claims with a live customer version, plus its attributes.

    A claim whose account is unknown, has no version yet, or was deleted
    when the claim was submitted is dropped. Later customer changes never
    alter a row.
    """
    return _flatten_enriched(lookup_versions(claims, versions, **kw).filter(_matched()))


def version_staleness(claims: DataFrame, versions: DataFrame, **kw) -> DataFrame:
    """How old the matched customer version was when each enriched claim was submitted."""
    v = F.col("version")
    looked = lookup_versions(claims, versions, **kw).filter(_matched())
    age_us = F.unix_micros(F.col("submitted_at")) - F.unix_micros(v["updated_at"])
    return looked.select(
        "claim_id",
        "account_id",
        v["seq"].alias("version_seq"),
        "submitted_at",
        v["updated_at"].alias("version_time"),
        (age_us / F.lit(1_000_000.0)).alias("staleness_seconds"),
    )


def unmatched_reason() -> Column:
    """Why the join drops a claim, NULL when it does not."""
    v = F.col("version")
    return (
        F.when(~F.col("key_known"), F.lit("unknown_account"))
        .when(v.isNull(), F.lit("no_version_yet"))
        .when(v["is_deleted"], F.lit("deleted"))
    )


def unmatched(claims: DataFrame, versions: DataFrame, **kw) -> DataFrame:
    """Claims the as-of join drops, with the reason."""
    looked = lookup_versions(claims, versions, **kw)
    return looked.filter(~_matched()).select(
        "claim_id", "account_id", "submitted_at", "amount_of_loss", unmatched_reason().alias("reason")
    )


# ---------------------------------------------------------------- predicates


def after_expiry() -> Column:
    return F.col("date_of_loss") > F.col("policy_expiration_date")


def in_force() -> Column:
    return F.col("date_of_loss") < F.col("policy_expiration_date")


def same_state() -> Column:
    return F.col("state_of_residence") == F.col("state_of_loss")


def validation_rules() -> "OrderedDict[str, Column]":
    """Rejected, potentially fraudulent and validated, under three-valued logic."""
    return OrderedDict(
        rejected=after_expiry(),
        fraud=in_force() & (F.col("state_of_residence") != F.col("state_of_loss")),
        validated=in_force() & same_state(),
    )


def stp_rule(limit: int = AMOUNT_LIMIT) -> Column:
    """Straight-through: police report, no pictures needed, amount below the limit."""
    return (
        is_true("police_report_uploaded")
        & is_false("pictures_needed")
        & (F.col("amount_of_loss") < F.lit(limit))
    )


def hitl_rule(limit: int = AMOUNT_LIMIT) -> Column:
    """Human review: needed pictures missing, no police report, or amount above the limit."""
    pictures_missing = is_true("pictures_needed") & is_false("pictures_uploaded")
    return (
        pictures_missing
        | is_false("police_report_uploaded")
        | F.coalesce(F.col("amount_of_loss") > F.lit(limit), F.lit(False))
    )


def triage_rules(limit: int = AMOUNT_LIMIT) -> "OrderedDict[str, Column]":
    return OrderedDict(stp=stp_rule(limit), hitl=hitl_rule(limit))


def all_route_rules(limit: int = AMOUNT_LIMIT) -> "OrderedDict[str, Column]":
    """Every routed output's predicate; triage rules apply to validated rows only."""
    rules = validation_rules()
    validated = rules["validated"]
    for name, p in triage_rules(limit).items():
        rules[name] = validated & p
    return rules


def outcome(matched: Column, limit: int = AMOUNT_LIMIT) -> Column:
    """The final outcome of a claim over the flattened enriched columns, first match wins."""
    unrouted = ~is_true(in_force()) | same_state().isNull()
    return first_route(
        OrderedDict(
            unmatched=~matched,
            rejected=after_expiry(),
            unrouted=unrouted,
            fraud=F.col("state_of_residence") != F.col("state_of_loss"),
            stp=stp_rule(limit),
            hitl=hitl_rule(limit),
        ),
        otherwise="untriaged",
    )


def with_outcomes(
    claims: DataFrame, versions: DataFrame, limit: int = AMOUNT_LIMIT, keep: Sequence[str] = (), **kw
) -> DataFrame:
    """Every claim (repeats kept) with its enriched columns and final ``outcome``.

    Unmatched claims have NULL customer columns and ``version_seq``;
    ``reason`` says why the join dropped them. Columns of the claims named in
    ``keep`` are carried along.
    """
    looked = lookup_versions(claims, versions, **kw)
    looked = looked.withColumn("reason", unmatched_reason()).withColumn(
        "version", F.when(_matched(), F.col("version"))
    )
    flat = _flatten_enriched(looked, extra=[F.col("reason"), *map(F.col, keep)])
    return flat.withColumn("outcome", outcome(F.col("reason").isNull(), limit))


def validation_split(enriched: DataFrame) -> DataFrame:
    """Each enriched row with its validation route, rows meeting none removed."""
    return enriched.withColumn("route", first_route(validation_rules())).filter(
        F.col("route").isNotNull()
    )


def triage_split(validated: DataFrame, limit: int = AMOUNT_LIMIT) -> DataFrame:
    """Each validated row with its triage route, rows meeting neither removed."""
    return validated.withColumn("route", first_route(triage_rules(limit))).filter(
        F.col("route").isNotNull()
    )


def review_limits(validated_claims: DataFrame) -> DataFrame:
    """For every amount, how many claims and how much loss pass straight through if the limit lies just above it.

    Counts per amount are added up in blocks of their own, so no task orders them all.
    """
    ready = validated_claims.filter(is_true("police_report_uploaded") & is_false("pictures_needed"))
    amounts = ready.groupBy("amount_of_loss").agg(
        F.count(F.lit(1)).alias("claims"), F.sum(F.col("amount_of_loss").cast("long")).alias("total_loss")
    )
    return running_totals(amounts, "amount_of_loss", ["claims", "total_loss"])


def validated(enriched: DataFrame) -> DataFrame:
    return enriched.filter(validation_rules()["validated"])


def rejected(enriched: DataFrame) -> DataFrame:
    return enriched.filter(validation_rules()["rejected"])


def potentially_fraudulent(enriched: DataFrame) -> DataFrame:
    return enriched.filter(validation_rules()["fraud"])


def straight_through(validated_claims: DataFrame, limit: int = AMOUNT_LIMIT) -> DataFrame:
    return validated_claims.filter(stp_rule(limit))


def needs_review(validated_claims: DataFrame, limit: int = AMOUNT_LIMIT) -> DataFrame:
    return validated_claims.filter(hitl_rule(limit))


def untriaged(validated_claims: DataFrame, limit: int = AMOUNT_LIMIT) -> DataFrame:
    return validated_claims.filter(~stp_rule(limit) & ~hitl_rule(limit))


def unrouted(enriched: DataFrame) -> DataFrame:
    """Enriched claims in none of the validation routes, with the reason."""
    rules = validation_rules()
    leftover = enriched.filter(
        ~is_true(rules["rejected"]) & (~is_true(in_force()) | same_state().isNull())
    )
    reason = (
        F.when(F.col("date_of_loss").isNull(), F.lit("bad_loss_date"))
        .when(F.col("policy_expiration_date").isNull(), F.lit("no_expiry"))
        .when(F.col("date_of_loss") == F.col("policy_expiration_date"), F.lit("loss_on_expiry_day"))
        .otherwise(F.lit("no_home_state"))
    )
    return leftover.withColumn("reason", reason)


def routing_predicates(enriched: DataFrame) -> DataFrame:
    """The routing comparisons and connectives, NULL where unknown."""
    return enriched.select(
        "claim_id",
        after_expiry().alias("after_expiry"),
        in_force().alias("in_force"),
        same_state().alias("same_state"),
        (in_force() & ~same_state()).alias("fraud_rule"),
        (in_force() & same_state()).alias("valid_rule"),
    )


def triage_truth_tests(validated_claims: DataFrame, limit: int = AMOUNT_LIMIT) -> DataFrame:
    """The triage terms with truth tests that never return NULL."""
    return validated_claims.select(
        "claim_id",
        (is_true("pictures_needed") & is_false("pictures_uploaded")).alias("pictures_missing"),
        is_false("police_report_uploaded").alias("no_police"),
        (F.col("amount_of_loss") > F.lit(limit)).alias("over_limit"),
        (
            (F.col("police_report_uploaded") == F.lit(True))
            & (F.col("pictures_needed") == F.lit(False))
            & (F.col("amount_of_loss") < F.lit(limit))
        ).alias("stp_rule"),
        hitl_rule(limit).alias("hitl_rule"),
    )


def route_labels_of(enriched: DataFrame, limit: int = AMOUNT_LIMIT) -> DataFrame:
    """Every route each enriched claim meets, evaluated independently in one pass."""
    return enriched.select(
        "claim_id", "account_id", "submitted_at", route_labels(all_route_rules(limit)).alias("routes")
    )


def loss_sums(
    validated_claims: DataFrame, time_col: str = "record_ts", size: str = THIRTY_SECONDS
) -> DataFrame:
    """Total validated loss per tumbling window of ``time_col``; 64-bit sums."""
    return window_sum(validated_claims, time_col, "amount_of_loss", size)


def claim_windows(
    validated_claims: DataFrame, time_col: str = "record_ts", size: str = THIRTY_SECONDS
) -> DataFrame:
    """Each validated claim with its event time and tumbling window."""
    rows = validated_claims.select(
        "claim_id", F.col(time_col).alias("event_time"), "amount_of_loss"
    )
    return tumble(rows, "event_time", size).select(
        "claim_id", "event_time", "window_start", "window_end", "amount_of_loss"
    )

