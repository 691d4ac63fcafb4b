"""Classify requests and strip experiment scripts from pages served to bots.

The request log has at-least-once delivery. Operators that count requests deduplicate them after
projecting the columns they need, so that long headers are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from trafficlens.functions import html, verdicts
from trafficlens.functions.columns import (
    with_pushdown_barrier,
    is_non_empty,
    normalize_header,
    create_local_df,
)
from trafficlens.functions.dates import utc_month
from trafficlens.functions.rules import RuleSet
from trafficlens.functions.verdicts import DEFAULT_MARKER
from trafficlens.operators.skew import lookup_join
from trafficlens.operators.traffic import (
    filter_by_headers,
    filter_bots,
    with_normalized_headers,
)

MAX_THRESHOLD = 100


def flag_requests(
    requests: DataFrame, use_score: bool = True, boundary: str = "word"
) -> DataFrame:
    """Add ``is_bot`` and its reason flags: ``by_agent``, ``by_referer``, ``by_score``, ``header_bot``.

    Verified bots are exempt from the score check only. If ``use_score`` is false, no score column is read.
    """
    by_header = col("by_agent") | col("by_referer")
    return (
        with_normalized_headers(requests)
        .withColumn(
            "by_agent", with_pushdown_barrier(verdicts.is_edge_agent_bot(boundary))
        )
        .withColumn("by_referer", with_pushdown_barrier(verdicts.matches_proxy()))
        .select(*requests.columns, "by_agent", "by_referer")
        .withColumn("by_score", verdicts.is_score_bot() if use_score else lit(False))
        .withColumns({"header_bot": by_header, "is_bot": by_header | col("by_score")})
    )


def find_firewall_matches(
    requests: DataFrame, marker: str = DEFAULT_MARKER, use_score: bool = True
) -> DataFrame:
    """Return experiment asset requests the firewall blocks: by score if ``use_score``, else by headers."""
    asset_requests = requests.filter(verdicts.is_asset_request(marker))
    if use_score:
        return asset_requests.filter(verdicts.is_score_bot())
    return filter_by_headers(
        with_normalized_headers(asset_requests), verdicts.is_firewall_listed()
    ).select(*requests.columns)


def compute_firewall_impact(
    requests: DataFrame,
    events: DataFrame,
    marker: str = DEFAULT_MARKER,
    goal: str = "purchase",
) -> DataFrame:
    """Count blocked requests and visitors per firewall ``rule`` and month, and how many ever convert."""
    by_score, by_headers = (
        find_firewall_matches(requests, marker, use_score).select(
            lit(rule).alias("rule"),
            utc_month("ts").alias("month_start"),
            "visitor_id",
            "request_id",
        )
        for rule, use_score in (("score", True), ("headers", False))
    )
    blocked_counts = (
        by_score.union(by_headers)
        .distinct()
        .groupBy("rule", "month_start", "visitor_id")
        .count()
    )
    goal_events = events.filter(
        (col("event_name") == goal) & is_non_empty("visitor_id")
    )
    buyers = goal_events.select("visitor_id", lit(True).alias("is_buyer")).distinct()
    return (
        blocked_counts.join(buyers, "visitor_id", "left")
        .groupBy("rule", "month_start")
        .agg(
            F.sum("count").alias("requests"),
            count_if(is_non_empty("visitor_id")).alias("visitors"),
            F.sum(when(col("is_buyer"), col("count")).otherwise(0)).alias(
                "buyer_requests"
            ),
            count("is_buyer").alias("buyers"),
        )
    )


def summarize_family_verification(requests: DataFrame, rules: RuleSet) -> DataFrame:
    """Count requests per bot family, and how many the edge verified, flagged by score or missed."""
    is_verified = col("verified_bot").eqNullSafe(True)
    by_score = verdicts.is_score_bot()
    return (
        filter_bots(with_normalized_headers(requests), rules)
        .select("request_id", "bot_family", "client_addr", "bot_score", "verified_bot")
        .distinct()
        .groupBy("bot_family")
        .agg(
            count("*").alias("requests"),
            count_if(is_verified).alias("verified"),
            count_if(by_score).alias("score_bots"),
            count_if(~is_verified & ~by_score).alias("unnoticed"),
            count_distinct(when(~is_verified, col("client_addr"))).alias(
                "unverified_addresses"
            ),
        )
    )


def strip_scripts(pages: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Remove marked scripts from ``html`` where ``is_bot`` is true and the content type is HTML.

    Adds ``scripts_removed``. All other page content is preserved exactly.
    """
    should_strip = col("is_bot") & html.is_html(col("content_type"))
    retained_segments = F.filter(
        "_pieces", lambda segment: ~html.is_marked_script(segment, marker)
    )
    return (
        pages.withColumn(
            "_pieces", when(should_strip, html.split_html_segments("html"))
        )
        .withColumn("_kept", retained_segments)
        .withColumn(
            "scripts_removed", zeroifnull(array_size("_pieces") - array_size("_kept"))
        )
        .withColumn("html", coalesce(array_join("_kept", ""), "html"))
        .drop("_pieces", "_kept")
    )


def screen_pages(
    responses: DataFrame,
    requests: DataFrame,
    marker: str = DEFAULT_MARKER,
    use_score: bool = True,
) -> DataFrame:
    """Return one row per response with its request's ``is_bot`` flag, stripping marked scripts for bots.

    A response with no matching request in the log is treated as human traffic.
    """
    bots = (
        flag_requests(requests, use_score)
        .filter("is_bot")
        .select("request_id", "is_bot")
        .distinct()
    )
    pages = lookup_join(responses, bots, "request_id", "left").fillna(False, ["is_bot"])
    return strip_scripts(pages, marker)


def summarize_script_sources(
    responses: DataFrame, marker: str = DEFAULT_MARKER
) -> DataFrame:
    """Count script elements, HTML responses and removable scripts per script source."""
    segment = col("piece")
    return (
        responses.filter(html.is_html(col("content_type")))
        .select("response_id", explode(html.split_html_segments("html")).alias("piece"))
        .filter(html.is_script(segment))
        .select(
            "response_id",
            html.extract_script_src(segment).alias("script_src"),
            html.is_marked_script(segment, marker).alias("is_marked"),
        )
        .groupBy("script_src")
        .agg(
            count("*").alias("scripts"),
            count_distinct("response_id").alias("responses"),
            count_if("is_marked").alias("removable"),
        )
    )


def find_unlisted_bots(requests: DataFrame) -> DataFrame:
    """Find user agents missed by the header rules but flagged by score on at least half their scored requests."""
    unmatched_requests = flag_requests(
        requests.filter(is_non_empty("user_agent"))
    ).filter(~col("header_bot"))
    score_bots = col("score_bots")
    return (
        unmatched_requests.select(
            "request_id", "user_agent", "client_addr", "bot_score", "by_score"
        )
        .distinct()
        .groupBy(normalize_header("user_agent").alias("user_agent"))
        .agg(
            count("*").alias("requests"),
            count("bot_score").alias("scored_requests"),
            count_if("by_score").alias("score_bots"),
            count_distinct("client_addr").alias("addresses"),
        )
        .filter((score_bots > 0) & (score_bots * 2 >= col("scored_requests")))
    )


def sweep_thresholds(requests: DataFrame) -> DataFrame:
    """Count the requests flagged at each score threshold and their overlap with the header rules.

    Thresholds are applied to a score histogram rather than to individual requests.
    """
    histogram = (
        flag_requests(requests)
        .select("request_id", verdicts.unverified_score().alias("score"), "header_bot")
        .distinct()
        .groupBy("score", "header_bot")
        .count()
    )
    # A zero-count bin ensures every threshold has an output row even when there are no requests.
    empty_bin = create_local_df(
        requests.sparkSession,
        [(None, False, 0)],
        "score int, header_bot boolean, count bigint",
    )
    by_score = coalesce(col("score") < col("threshold"), lit(False))
    by_header = col("header_bot")
    conditions = {
        "flagged": by_score,
        "also_header": by_score & by_header,
        "score_only": by_score & ~by_header,
        "header_only": by_header & ~by_score,
    }
    return (
        histogram.unionByName(empty_bin)
        .withColumn("threshold", explode(sequence(lit(1), lit(MAX_THRESHOLD))))
        .groupBy("threshold")
        .agg(
            *(
                F.sum(col("count") * condition.cast("int")).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
