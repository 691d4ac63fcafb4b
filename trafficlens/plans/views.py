"""Temporary views over the site's tables and classified traffic, for ad hoc queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from trafficlens.functions.dates import REPORTING_YEAR, DateWindow
from trafficlens.functions.rules import COMPACT_RULES, EXTENDED_RULES
from trafficlens.operators.traffic import classify
from trafficlens.sources import storage
from trafficlens.sources.site import (
    SCHEMAS,
    Site,
    TableSource,
    read_table,
    read_traffic,
)


def create_views(
    spark: SparkSession, data_dir: TableSource, window: DateWindow = REPORTING_YEAR
) -> list[str]:
    """Create a temporary view for each available table and return all view names.

    If both logs are available, ``traffic`` is their union within the date window, in a common schema.
    ``extended_traffic`` and ``compact_traffic`` add the ``bot_family`` from each built-in rule set.
    """
    site = Site.of(data_dir)
    storage.require_path_exists(spark, site.folder)
    available_tables = (
        name
        for name in SCHEMAS
        if name in site.tables or storage.exists(spark, site.location(name))
    )
    views = {name: read_table(spark, site, name) for name in available_tables}
    if {"decision_log", "event_log"} <= views.keys():
        traffic_df = read_traffic(spark, data_dir, window)
        views["traffic"] = traffic_df
        views["extended_traffic"] = classify(traffic_df, EXTENDED_RULES)
        views["compact_traffic"] = classify(traffic_df, COMPACT_RULES)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
