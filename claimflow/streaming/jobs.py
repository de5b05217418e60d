"""Streaming jobs that read the input tables directly as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.plans.claims import normalize_claims
from claimflow.schemas import AUTO_FNOL
from claimflow.session import new_run_dir, use_utc
from claimflow.sources.sinks import append_stream, read_committed
from claimflow.sources.tables import read_table
from claimflow.streaming import pipeline as P
from claimflow.streaming.asof import hot_accounts


def claim_event_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim events read as a stream under the declared schema, then replayed from the checkpoint.

    The stream lands every event in a file sink. A second run from the same
    checkpoint finds nothing new and writes nothing, so the committed table
    holds every input row exactly once, repeats included, values unchanged.
    """
    use_utc(spark)
    root = new_run_dir(spark, "claim_event_scan")
    table, checkpoint = f"{root}/events", f"{root}/_checkpoint"
    for _ in range(2):
        stream = read_table(spark, source_dir, "auto_fnol", streaming=True)
        append_stream(stream, table, checkpoint).awaitTermination()
    return read_committed(spark, table, AUTO_FNOL)


def quiet_feed_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcomes of the claims that the customer topic's heartbeats settle, with closed window sums beside them.

    Both stages run twice from their checkpoints; the second run finds nothing
    new. Claims that no heartbeat settles stay in the join's state.
    """
    use_utc(spark)
    paths = P.Paths(new_run_dir(spark, "quiet_feed"))
    hot = hot_accounts(read_table(spark, source_dir, "auto_fnol"))
    for _ in range(2):
        claims = normalize_claims(read_table(spark, source_dir, "auto_fnol", streaming=True))
        topic = read_table(spark, source_dir, "customer_topic", streaming=True)
        P.start_heartbeat_outcomes(claims, topic, paths, hot).awaitTermination()
        P.start_windows(spark, paths, by_heartbeat=True).awaitTermination()
    return P.read_outcomes(spark, paths).select(
        "claim_id", "account_id", "submitted_at", "record_ts", "amount_of_loss", "settled_at", "version_seq", "outcome"
    )
