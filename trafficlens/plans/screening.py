"""Jobs that apply edge bot detection rules to logged requests and captured pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.functions.rules import EXTENDED_RULES
from trafficlens.functions.verdicts import DEFAULT_MARKER
from trafficlens.operators import screening
from trafficlens.sinks.tables import write_result
from trafficlens.sources.site import TableSource, read_table


def flag_requests(
    spark: SparkSession, data_dir: TableSource, boundary: str = "word"
) -> DataFrame:
    """Flag bot requests, with and without the bot score, and report which rules matched.

    Returns one row per request after deduplication. ``header_bot`` is ``by_agent`` or
    ``by_referer``, the result for an edge without bot scores. ``is_bot`` also includes
    ``by_score``, which exempts verified bots. Flags are never null.
    """
    flagged_df = screening.flag_requests(
        read_table(spark, data_dir, "edge_requests"), boundary=boundary
    )
    reason_columns = ("by_agent", "by_referer", "by_score")
    return flagged_df.select(
        "request_id", *reason_columns, "header_bot", "is_bot"
    ).distinct()


def firewall_assets_scored(
    spark: SparkSession, data_dir: TableSource, marker: str = DEFAULT_MARKER
) -> DataFrame:
    """Return the experiment asset requests that the firewall would block by bot score.

    An asset URL has ``marker`` at the start of a path segment or anywhere in its query string. The
    rule blocks unverified requests that score below 30 and allows unscored ones. Returns one row
    per request.
    """
    blocked_df = screening.find_firewall_matches(
        read_table(spark, data_dir, "edge_requests"), marker
    )
    columns = ("request_id", "ts", "client_addr", "bot_score", "url_path", "url_query")
    return blocked_df.select(*columns).distinct()


def firewall_assets_headers(
    spark: SparkSession, data_dir: TableSource, marker: str = DEFAULT_MARKER
) -> DataFrame:
    """Return the experiment asset requests that the firewall would block by headers.

    This rule is for sites without bot scores. It only matches a few literal substrings in the user
    agent and referer, so it detects fewer bots than page screening. Returns one row per request.
    """
    requests_df = read_table(spark, data_dir, "edge_requests")
    blocked_df = screening.find_firewall_matches(requests_df, marker, use_score=False)
    columns = ("request_id", "ts", "user_agent", "referer", "url_path", "url_query")
    return blocked_df.select(*columns).distinct()


def firewall_collateral_report(
    spark: SparkSession,
    data_dir: TableSource,
    marker: str = DEFAULT_MARKER,
    goal: str = "purchase",
) -> DataFrame:
    """Count the customers each firewall rule would block, to assess whether blocking is safe.

    Returns one row per ``rule`` (``score`` or ``headers``) and month with at least one match.
    ``buyers`` counts the blocked ``visitors`` with a ``goal`` event at any time, and
    ``buyer_requests`` counts their ``requests``. Requests without a cookie are not attributed to a
    visitor. A rule that matches buyers should challenge rather than block.
    """
    requests_df = read_table(spark, data_dir, "edge_requests")
    return screening.compute_firewall_impact(
        requests_df, read_table(spark, data_dir, "event_log"), marker, goal
    )


def family_verification_report(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Compare each extended bot family with the edge's own signals to detect spoofing.

    Returns one row per family in the request log. ``requests`` is split into ``verified``,
    ``score_bots`` and ``unnoticed`` (detectable only by a header rule). A search engine family with
    many ``unverified_addresses`` indicates a spoofed user agent.
    """
    return screening.summarize_family_verification(
        read_table(spark, data_dir, "edge_requests"), EXTENDED_RULES
    )


def screen_pages_scored(
    spark: SparkSession,
    data_dir: TableSource,
    marker: str = DEFAULT_MARKER,
    output: str | None = None,
) -> DataFrame:
    """Write all responses, stripping experiment scripts for bots detected by score or headers.

    A bot that never receives the script generates no decisions, so it is not counted as a visitor.
    Returns one row per response, with ``is_bot`` and the ``html`` as it would be served. Pages for
    human visitors, other content types and responses with no logged request are left unchanged.
    """
    return _screen_and_store_pages(
        spark, data_dir, marker, output, use_score=True
    ).drop("scripts_removed")


def screen_pages_headers_only(
    spark: SparkSession,
    data_dir: TableSource,
    marker: str = DEFAULT_MARKER,
    output: str | None = None,
) -> DataFrame:
    """Write all responses, stripping experiment scripts for bots detected by headers alone.

    Equivalent to :func:`screen_pages_scored` for sites without bot scores. Also returns
    ``scripts_removed``, the number of elements removed from each page.
    """
    return _screen_and_store_pages(spark, data_dir, marker, output, use_score=False)


def _screen_and_store_pages(
    spark: SparkSession,
    data_dir: TableSource,
    marker: str,
    output: str | None,
    use_score: bool,
) -> DataFrame:
    responses_df = read_table(spark, data_dir, "edge_responses")
    requests_df = read_table(spark, data_dir, "edge_requests")
    pages_df = screening.screen_pages(responses_df, requests_df, marker, use_score)
    columns = ("response_id", "is_bot", "scripts_removed", "html")
    return write_result(pages_df.select(*columns), "screened-pages", output)


def script_source_inventory(
    spark: SparkSession, data_dir: TableSource, marker: str = DEFAULT_MARKER
) -> DataFrame:
    """Summarize the script sources in served pages to find experiment scripts that screening misses.

    Returns one row per raw ``script_src``, with inline scripts grouped under the empty string.
    ``scripts`` counts the elements, ``responses`` the pages containing them, and ``removable`` the
    elements that screening would strip. A renamed copy of the experiment script appears as a
    frequent source with no removable scripts.
    """
    return screening.summarize_script_sources(
        read_table(spark, data_dir, "edge_responses"), marker
    )


def unlisted_bot_candidates(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Find user agents that mostly score as bots but match no header rule, as candidates for new rules.

    Returns one row per lowercased ``user_agent`` where ``score_bots`` is nonzero and at least half
    of ``scored_requests``. Many ``requests`` from few ``addresses`` is a stronger signal.
    Duplicate requests are counted once.
    """
    return screening.find_unlisted_bots(read_table(spark, data_dir, "edge_requests"))


def score_threshold_sweep(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Compare each bot score threshold from 1 to 100 with the header rules.

    Returns one row per ``threshold``. ``flagged`` counts the unverified requests that score below
    it and is split into ``also_header`` and ``score_only``. ``header_only`` counts the requests
    flagged only by the header rules. Duplicate requests are counted once.
    """
    return screening.sweep_thresholds(read_table(spark, data_dir, "edge_requests"))
