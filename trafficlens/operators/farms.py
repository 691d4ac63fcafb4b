"""Detect bot farms: groups of visitor ids connected by shared network addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, substr, when

from trafficlens.functions.columns import is_non_empty
from trafficlens.functions.verdicts import is_score_bot
from trafficlens.operators.components import connected_components
from trafficlens.operators.skew import lookup_join

# Node id prefixes prevent collisions between a visitor id and an address with the same value.
_VISITOR, _ADDRESS = "v", "a"


def find_bot_farms(requests: DataFrame) -> DataFrame:
    """Assign each visitor with a bot-scored request to a farm, a connected component of the visitor-address graph.

    ``farm_id`` is the farm's smallest visitor id. Each row includes the farm's visitor and address counts.
    """
    edges = requests.filter(
        is_score_bot() & is_non_empty("visitor_id") & is_non_empty("client_addr")
    ).select(
        concat(lit(_VISITOR), "visitor_id").alias("a"),
        concat(lit(_ADDRESS), "client_addr").alias("b"),
    )
    node = col("node")
    visitor_id = when(node.startswith(_VISITOR), substr(node, lit(len(_VISITOR) + 1)))
    members = connected_components(edges.distinct()).select(
        visitor_id.alias("visitor_id"), "component"
    )
    farms = members.groupBy("component").agg(
        F.min("visitor_id").alias("farm_id"),
        count("visitor_id").alias("farm_visitors"),
        count_if(col("visitor_id").isNull()).alias("farm_addresses"),
    )
    return lookup_join(members.dropna(), farms, "component").drop("component")
