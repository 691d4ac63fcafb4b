"""Schemas, locations and readers for the site's tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from trafficlens.functions.dates import DateWindow
from trafficlens.functions.rules import RuleSet
from trafficlens.operators.times import event_time, as_timestamp, find_time_columns
from trafficlens.operators.traffic import normalize
from trafficlens.session import scoped_settings
from trafficlens.sinks.tables import read_dataset

DECISION_SCHEMA = """
    event_uuid string, ts timestamp, received_at timestamp, visitor_id string,
    experiment_key string, variation_key string, user_agent string, referer string,
    visitor_attrs array<struct<name: string, value: string>>, batch_id bigint,
    account_id string, export_kind string, export_date date"""

# Schema of one line in the JSON decision feed. event_timestamp is in epoch microseconds.
FEED_RECORD_SCHEMA = """
    event_uuid string, event_timestamp bigint, visitor_id string, experiment_key string,
    variation_key string, user_agent string, referer string"""

SCHEMAS = {
    "decision_log": DECISION_SCHEMA,
    "decision_canon": DECISION_SCHEMA,
    "event_log": """
        event_uuid string, ts timestamp, received_at timestamp, visitor_id string,
        event_name string, user_agent string, referer string, revenue decimal(12, 2),
        device struct<locale: string, screen_width: int>, account_id string, export_date date""",
    "decision_feed": "line_id bigint, file_name string, line_text string",
    "control_counts": "batch_id bigint, event_date date, expected_rows bigint",
    "export_objects": "object_key string, size_bytes bigint, modified_at timestamp",
    "day_markers": "marker_key string, written_at timestamp",
    "load_ledger": """
        attempt_id bigint, run_id bigint, object_key string, size_bytes bigint, outcome string,
        attempted_at timestamp""",
    "edge_requests": """
        request_id bigint, ts timestamp, client_addr string, visitor_id string, user_agent string,
        referer string, bot_score int, verified_bot boolean, url_path string, url_query string""",
    "edge_responses": """
        response_id bigint, request_id bigint, responded_at timestamp, content_type string,
        html string""",
    "agent_reviews": "review_id bigint, user_agent string, is_bot boolean, reviewed_at timestamp",
    "bot_rules": """
        rule_id bigint, rule_field string, rule_pattern string, bot_family string, added_on date""",
}

# Keep partition values as strings until they are cast to their declared types, and read timestamps as UTC.
_READ_SETTINGS = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "false",
}


@dataclass(frozen=True)
class Site:
    """Table locations for a site. Jobs accept this in place of a data directory.

    ``tables`` overrides individual locations with a catalog name or path. Other tables default to
    ``<name>.parquet`` in ``folder``. ``time_column`` is used as the event time in logs that contain it.
    """

    folder: str = "."
    tables: Mapping[str, str] = field(default_factory=dict)
    time_column: str | None = None

    def __post_init__(self) -> None:
        if unknown := set(self.tables) - set(SCHEMAS):
            raise ValueError(
                f"Unknown tables {sorted(unknown)}; the site has {list(SCHEMAS)}"
            )

    @classmethod
    def of(cls, data_dir: TableSource) -> Site:
        """Build a config from a directory path, or return an existing config unchanged."""
        return data_dir if isinstance(data_dir, Site) else cls(str(data_dir))

    def location(self, name: str) -> str:
        """Return a table's path or catalog name."""
        return self.tables.get(name, f"{self.folder}/{name}.parquet")


TableSource = str | Site


def read_table(spark: SparkSession, data_dir: TableSource, name: str) -> DataFrame:
    """Read a site table from a file, directory, batch table or catalog table.

    Known columns are cast to their declared types. Missing columns are not added, so a job that needs one
    fails. A log's ``ts`` may be stored as ``timestamp`` or ``event_timestamp``, including as epoch microseconds.
    """
    site = Site.of(data_dir)
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    with scoped_settings(spark, _READ_SETTINGS):
        df = read_dataset(spark, site.location(name), merge_columns=False)
        if not set(declared_schema.names) <= set(df.columns):
            df = read_dataset(spark, site.location(name))
    stored_types = dict(df.dtypes)
    target_types = {
        column.name: column.dataType.simpleString() for column in declared_schema
    } | {"event_date": "date"}
    conversions = {
        column: (
            as_timestamp(df, column)
            if dtype == "timestamp"
            else col(column).cast(dtype)
        )
        for column, dtype in target_types.items()
        if stored_types.get(column, dtype) != dtype and "struct" not in dtype
    }
    time_column = site.time_column if site.time_column in stored_types else None
    if "ts" in target_types and (time_column or set(find_time_columns(df)) - {"ts"}):
        conversions["ts"] = event_time(df, time_column)
    return df.withColumns(conversions) if conversions else df


def read_logs(
    spark: SparkSession, data_dir: TableSource
) -> tuple[DataFrame, DataFrame]:
    """Read the decision log and the event log."""
    return read_table(spark, data_dir, "decision_log"), read_table(
        spark, data_dir, "event_log"
    )


def read_traffic(
    spark: SparkSession,
    data_dir: TableSource,
    window: DateWindow,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read both logs and return their normalized traffic within the date window."""
    return normalize(*read_logs(spark, data_dir), window, keep)


def read_rules(spark: SparkSession, data_dir: TableSource) -> RuleSet:
    """Read and validate the site's custom bot rules."""
    return RuleSet.from_table(read_table(spark, data_dir, "bot_rules"))
