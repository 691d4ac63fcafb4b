"""Compare staged decisions with the canonical table by event id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    sha2,
    struct,
    to_json,
)

from trafficlens.operators.ranking import first_per_group
from trafficlens.operators.skew import lookup_join
from trafficlens.operators.times import TIME_COLUMNS

EVENT_ID = "event_uuid"
RERUN_KIND = "decisions-rerun"

# Payload columns of a decision. Rows with the same id and the same payload are duplicates.
DECISION_FIELDS = ("ts", "visitor_id", "experiment_key", "variation_key")

# JSON serialization truncates timestamps to milliseconds by default.
_MICROSECOND_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _deduplicate_by_key(
    df: DataFrame, key: str, sort_fn: Callable[[str], Column]
) -> DataFrame:
    columns = df.columns
    arrival_order = [sort_fn("received_at")] if "received_at" in columns else []
    tiebreakers = [
        asc_nulls_last(name)
        for name in (*TIME_COLUMNS, *DECISION_FIELDS[1:], key)
        if name in columns
    ]
    return first_per_group(
        df.filter(col(key).isNotNull()), [key], [*arrival_order, *tiebreakers]
    )


def find_rows_to_insert(
    target: DataFrame,
    source: DataFrame,
    key: str = EVENT_ID,
    dedupe_source: bool = False,
) -> DataFrame:
    """Return the source rows whose key is not in the target, for an insert-only merge.

    Null keys never match, so those rows bypass the join and are always inserted. Duplicates within
    the source are also inserted, unless ``dedupe_source`` is set to keep only the first one received.
    Only the key column is read from the target.
    """
    has_key = col(key).isNotNull()
    existing_keys = target.select(key).filter(has_key).distinct()
    if dedupe_source:
        new_rows = _deduplicate_by_key(source, key, asc_nulls_last).join(
            existing_keys, key, "left_anti"
        )
    else:
        new_rows = lookup_join(source.filter(has_key), existing_keys, key, "left_anti")
    return source.filter(~has_key).unionByName(new_rows)


def get_latest_corrections(staged: DataFrame) -> DataFrame:
    """Return the most recently received row for each id in the rerun export."""
    reruns = staged.filter(col("export_kind") == RERUN_KIND)
    return _deduplicate_by_key(reruns, EVENT_ID, desc)


def find_rows_to_upsert(target: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the corrections (one per id), except those identical to the target's only row for that id."""
    existing_rows = lookup_join(
        target, corrections.select(EVENT_ID), EVENT_ID, "left_semi"
    )
    combined = corrections.withColumn("_stored", lit(False)).unionByName(
        existing_rows.withColumn("_stored", lit(True)), allowMissingColumns=True
    )
    row_json = to_json(
        struct(*combined.drop("_stored").columns), _MICROSECOND_FORMAT_OPTIONS
    )
    versions = combined.groupBy(EVENT_ID, sha2(row_json, 256)).agg(
        count_if("_stored").alias("copies")
    )
    id_status = versions.groupBy(EVENT_ID).agg(
        ((count("*") == 1) & (F.sum("copies") == 1)).alias("is_settled")
    )
    return corrections.join(
        id_status.filter("is_settled"), EVENT_ID, "left_anti"
    ).select(*corrections.columns)


def find_duplicate_ids(staged: DataFrame) -> DataFrame:
    """Find ids that were loaded more than once, with their delivery and distinct version counts.

    Most ids are unique, so the distinct counts are computed only for duplicates.
    """
    rows_with_id = staged.select(EVENT_ID, "received_at", *DECISION_FIELDS).dropna(
        subset=[EVENT_ID]
    )
    duplicate_ids = rows_with_id.groupBy(EVENT_ID).count().filter(col("count") > 1)
    return (
        lookup_join(rows_with_id, duplicate_ids, EVENT_ID, "left_semi")
        .groupBy(EVENT_ID)
        .agg(
            count("*").alias("copies"),
            count_distinct("received_at").alias("deliveries"),
            count_distinct(struct(*DECISION_FIELDS)).alias("variants"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def find_merge_conflicts(canonical: DataFrame, staged: DataFrame) -> DataFrame:
    """Find staged versions of existing ids that differ from the canonical table and a merge would discard."""
    version_columns = (EVENT_ID, *DECISION_FIELDS)
    existing_rows = canonical.select(*version_columns).dropna(subset=[EVENT_ID])
    incoming_rows = staged.select(*version_columns).dropna(subset=[EVENT_ID])
    matched_rows = lookup_join(
        incoming_rows, existing_rows.select(EVENT_ID).distinct(), EVENT_ID, "left_semi"
    )
    return (
        matched_rows.withColumn("is_stored", lit(False))
        .unionByName(existing_rows.withColumn("is_stored", lit(True)))
        .groupBy(*version_columns)
        .agg(count("*").alias("copies"), bool_or("is_stored").alias("is_stored"))
        .filter(~col("is_stored"))
        .drop("is_stored")
    )
