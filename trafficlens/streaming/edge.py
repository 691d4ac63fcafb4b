"""Streaming jobs for edge requests and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from trafficlens.functions.verdicts import (
    DEFAULT_MARKER,
    is_asset_request,
    is_score_bot,
)
from trafficlens.operators.screening import flag_requests, strip_scripts
from trafficlens.streaming.gate import SignalGate
from trafficlens.streaming.live_table import LiveTable
from trafficlens.streaming.runner import StreamConfig, deduplicate_stream

VERDICT_SCHEMA = "request_id bigint, ts timestamp, is_bot boolean, blocked boolean"


def write_verdicts(
    requests: DataFrame, path: str, run: StreamConfig, marker: str = DEFAULT_MARKER
) -> StreamingQuery:
    """Append each request's ``is_bot`` flag and score-based ``blocked`` flag to a Parquet directory."""
    is_blocked = (col("by_score") & is_asset_request(marker)).alias("blocked")
    verdicts = flag_requests(requests).select("request_id", "ts", "is_bot", is_blocked)
    return run.start(
        requests.sparkSession,
        verdicts.writeStream.format("parquet").option("path", path),
    )


def build_response_gate(
    responses: DataFrame,
    requests: DataFrame,
    path: str,
    work_dir: str,
    marker: str = DEFAULT_MARKER,
) -> SignalGate:
    """Build a gate that buffers each response until its request arrives, then applies :func:`strip_scripts`."""

    def strip_response_scripts(joined_df: DataFrame) -> DataFrame:
        return strip_scripts(joined_df, marker).select("response_id", "is_bot", "html")

    verdicts = flag_requests(requests).select("request_id", "is_bot")
    return SignalGate(
        responses, verdicts, "request_id", path, work_dir, strip_response_scripts
    )


def build_burst_alerts(
    requests: DataFrame,
    path: str,
    min_requests: int = 20,
    window_duration: str = "60 seconds",
    slide_duration: str = "30 seconds",
    forget_after: str | None = None,
) -> LiveTable:
    """Build a live table of sliding windows in which a client address sent at least ``min_requests`` requests.

    By default there is no watermark, so late requests always count and state grows unbounded. Setting
    ``forget_after`` (e.g. ``"7 days"``) adds a watermark that evicts older state and drops older requests.
    """
    requests_with_addr = requests.filter(col("client_addr").isNotNull())
    flagged_requests = requests_with_addr.select(
        "request_id", "client_addr", "ts", is_score_bot().alias("by_score")
    )
    bursts = (
        deduplicate_stream(flagged_requests, forget_after)
        .groupBy("client_addr", window("ts", window_duration, slide_duration))
        .agg(count("*").alias("requests"), count_if("by_score").alias("score_bots"))
        .filter(col("requests") >= min_requests)
        .select(
            "client_addr",
            col("window.start").alias("window_start"),
            "requests",
            "score_bots",
        )
    )
    return LiveTable(bursts, ["client_addr", "window_start"], path)
