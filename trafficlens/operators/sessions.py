"""Sessionize traffic by visitor."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, unix_micros, when

from trafficlens.functions.columns import is_non_empty
from trafficlens.functions.dates import time_bucket
from trafficlens.functions.verdicts import is_likely_bot
from trafficlens.operators.skew import build_hot_key_predicate, lookup_join
from trafficlens.workspace import materialize

SESSION_GAP = timedelta(minutes=30)


def sessionize(traffic: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session, with its start, end, hits, distinct user agents and likely-bot hits.

    Inactivity longer than ``gap`` ends a session. Hits are first pre-aggregated into time slots of
    that length, since a visitor's hits within a slot always share a session. Each non-skewed visitor
    is then processed in one window partition. For hot keys, the window runs only over the slot
    bounds, which have one row per slot regardless of the number of hits and user agents.
    """
    gap_micros = gap // timedelta(microseconds=1)
    if gap_micros <= 0:
        raise ValueError("The session gap must be positive")
    hits = traffic.filter(is_non_empty("visitor_id"))
    is_hot_key = build_hot_key_predicate(hits, "visitor_id")
    if is_hot_key is None:
        return _aggregate_sessions(
            _with_session_start(_aggregate_time_slots(hits, gap_micros), gap_micros)
        )

    hot_key_spans = materialize(
        _aggregate_time_slots(hits.filter(is_hot_key), gap_micros).withColumn(
            "slot", struct("visitor_id", "slot")
        )
    )
    slot_bounds = hot_key_spans.groupBy("visitor_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    session_starts = _with_session_start(slot_bounds, gap_micros).select(
        "slot", "session_start"
    )
    non_skewed_spans = _with_session_start(
        _aggregate_time_slots(hits.filter(~is_hot_key), gap_micros), gap_micros
    )
    return _aggregate_sessions(non_skewed_spans).unionByName(
        _aggregate_sessions(lookup_join(hot_key_spans, session_starts, "slot"))
    )


def _aggregate_time_slots(hits: DataFrame, gap_micros: int) -> DataFrame:
    return hits.groupBy(
        "visitor_id", time_bucket("ts", gap_micros).alias("slot"), "ua"
    ).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), count("*").alias("hits")
    )


def _with_session_start(spans: DataFrame, gap_micros: int) -> DataFrame:
    visitor_window = Window.partitionBy("visitor_id").orderBy("first")
    previous_end = F.max("last").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("first") - unix_micros(previous_end)
    new_session_start = when(
        coalesce(idle_micros > gap_micros, lit(True)), col("first")
    )
    return spans.withColumn("session_start", new_session_start).withColumn(
        "session_start",
        F.max("session_start").over(
            visitor_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )


def _aggregate_sessions(spans: DataFrame) -> DataFrame:
    return (
        spans.groupBy("visitor_id", "session_start", "ua")
        .agg(F.max("last").alias("last"), F.sum("hits").alias("hits"))
        .groupBy("visitor_id", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("hits").alias("hits"),
            count("*").alias("agents"),
            F.sum(when(is_likely_bot(), col("hits")).otherwise(0)).alias("bot_hits"),
        )
    )
