"""Test that streaming results are exact regardless of arrival order and after a failure in any batch.

All requests and pages are synthetic.
"""

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

import pytest

from tests.support import (
    create_arrow_table,
    parse_utc,
    to_multiset,
    frame,
    values,
    write_parquet_file,
)
from trafficlens.functions.dates import REPORTING_YEAR
from trafficlens.sinks.batch_table import BatchTable
from trafficlens.sinks.canonical import open_canonical_table, insert_new_records
from trafficlens.sources.site import SCHEMAS
from trafficlens.streaming import edge, ingest, reports
from trafficlens.streaming.runner import StreamConfig, read_file_stream


class StreamHarness:
    """Write input files for a stream and run each batch twice to simulate a crash before its commit."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.batches = 0
        self.run = StreamConfig(
            str(base_dir / "checkpoint"), state_partitions=2, consolidate_after=2
        )

    def path(self, name):
        return str(self.folder / name)

    def stream(self, table):
        (self.folder / table).mkdir()
        return read_file_stream(self.spark, self.path(table), SCHEMAS[table])

    def deliver(self, start_query, **tables):
        for table, records in tables.items():
            write_parquet_file(
                self.folder / table / f"{self.batches}.parquet",
                create_arrow_table(table, records),
            )
        start_query(self.run).awaitTermination()
        for commit_file in (str(self.batches), f".{self.batches}.crc"):
            (self.folder / "checkpoint/commits" / commit_file).unlink()
        start_query(self.run).awaitTermination()
        self.batches += 1


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def ids(*event_ids, **columns):
    return [{"event_uuid": event_id, **columns} for event_id in event_ids]


def test_canonical_ingest_deduplicates_event_ids(spark, feed):
    initial_df = frame(spark, "decision_log", ids("old", "old"))
    canonical = open_canonical_table(spark, feed.path("canonical"), initial_df)
    quarantine = BatchTable(spark, feed.path("quarantine"))
    stream_df = feed.stream("decision_log")

    def start_query(config):
        return ingest.ingest_canonical(stream_df, canonical, quarantine, config)

    feed.deliver(start_query, decision_log=ids("old", "a", "a", "", None))
    feed.deliver(start_query, decision_log=ids("old", "a", "A", None))
    assert values(canonical.read(), "event_uuid") == {"old": 2, "a": 1, "A": 1, "": 1}
    assert values(quarantine.read(), "event_uuid") == {None: 2}

    insert_new_records(canonical, frame(spark, "decision_log", ids("m1", "m2", "m3")))
    feed.deliver(start_query, decision_log=ids("m1", "b"))
    feed.deliver(start_query, decision_log=ids("m2", "c"))
    with pytest.MonkeyPatch.context() as patch:
        # The state store now contains every stored ID, so no batch should read IDs from files.
        patch.delattr(ingest, "read_parts")
        feed.deliver(start_query, decision_log=ids("m3", "old", "b", "d"))
    inserted_counts = values(canonical.read(), "event_uuid") - Counter(
        {"old": 2, "a": 1, "A": 1, "": 1}
    )
    assert inserted_counts == dict.fromkeys(["m1", "m2", "m3", "b", "c", "d"], 1)


def make_export_date_rows(*days):
    export = {"account_id": "1", "export_kind": "decisions"}
    return [{**export, "export_date": date(2025, 1, day)} for day in days]


def markers(*days):
    return [
        {"marker_key": f"v1/account_id=1/type=decisions/date=2025-01-0{day}/_SUCCESS"}
        for day in days
    ]


def test_rows_are_buffered_until_success_marker_arrives(feed):
    streams = feed.stream("decision_log"), feed.stream("day_markers")
    gate = ingest.build_marker_gate(*streams, feed.path("raw"), feed.path("gate"))

    def get_status_by_day():
        return {
            row[2].day: row[3:]
            for row in ingest.summarize_gate_status(
                gate.read(), gate.waiting()
            ).collect()
        }

    feed.deliver(
        gate.start,
        decision_log=make_export_date_rows(1, 2, 2, 3),
        day_markers=markers(1, 4, 5),
    )
    assert get_status_by_day() == {1: (1, 0), 2: (0, 2), 3: (0, 1)}
    feed.deliver(
        gate.start, decision_log=make_export_date_rows(2, 4), day_markers=markers(2, 2)
    )
    feed.deliver(gate.start, day_markers=markers(1, 2))
    assert get_status_by_day() == {1: (1, 0), 2: (3, 0), 3: (0, 1), 4: (1, 0)}
    assert gate.read().dtypes == streams[0].dtypes


def test_gate_keeps_batch_directory_count_bounded(spark, feed):
    days = [date(2025, 1, 1) + timedelta(n) for n in range(14)]
    for day in days:
        marker = {"marker_key": f"v1/account_id=1/type=decisions/date={day}/_SUCCESS"}
        write_parquet_file(
            feed.folder / f"day_markers/{day}.parquet",
            create_arrow_table("day_markers", [marker]),
        )
    markers_df = read_file_stream(
        spark, feed.path("day_markers"), SCHEMAS["day_markers"], files_per_batch=1
    )
    gate = ingest.build_marker_gate(
        feed.stream("decision_log"), markers_df, feed.path("raw"), feed.path("gate")
    )
    write_parquet_file(
        feed.folder / "decision_log/all.parquet",
        create_arrow_table("decision_log", make_export_date_rows(*range(1, 16))),
    )
    gate.start(replace(feed.run, consolidate_after=4)).awaitTermination()
    assert (
        values(gate.read(), "export_date") == dict.fromkeys(days, 1)
        and gate.waiting().count() == 1
    )
    assert all(
        len(list(feed.folder.glob(f"{table}/batch=*"))) <= 4
        for table in ("raw", "gate/signals", "gate/held")
    )


@pytest.mark.parametrize("failing_table", ["raw", "held"])
def test_gate_recovers_from_failure_between_writes(feed, failing_table):
    streams = feed.stream("decision_log"), feed.stream("day_markers")
    gate = ingest.build_marker_gate(*streams, feed.path("raw"), feed.path("gate"))
    feed.deliver(gate.start, decision_log=make_export_date_rows(1, 2))
    original_append = BatchTable.append

    def failing_append(table, df, name=None):
        if table.path.endswith(failing_table):
            raise OSError("made-up failure")
        return original_append(table, df, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(BatchTable, "append", failing_append)
        feed.deliver(
            gate.start, decision_log=make_export_date_rows(1, 3), day_markers=markers(1)
        )
    gate.start(feed.run).awaitTermination()
    assert values(gate.read(), "export_date") == {date(2025, 1, 1): 2}
    assert values(gate.waiting(), "export_date") == {
        date(2025, 1, 2): 1,
        date(2025, 1, 3): 1,
    }


def test_writes_one_verdict_per_input_row(spark, feed):
    stream_df = feed.stream("edge_requests")
    bot_by_score = {"request_id": 1, "bot_score": 5, "url_path": "/abtest.js"}
    bot_by_user_agent = {
        "request_id": 2,
        "user_agent": "PhantomJS",
        "url_path": "/abtest.js",
    }
    for requests in (
        [bot_by_score, bot_by_user_agent],
        [bot_by_score, {"request_id": 3}],
    ):
        feed.deliver(
            partial(edge.write_verdicts, stream_df, feed.path("verdicts")),
            edge_requests=requests,
        )
    expected = [(1, True, True), (1, True, True), (2, True, False), (3, False, False)]
    assert to_multiset(
        spark.read.parquet(feed.path("verdicts")).drop("ts")
    ) == to_multiset(expected)


def test_response_is_screened_once_regardless_of_arrival_order(feed):
    streams = feed.stream("edge_responses"), feed.stream("edge_requests")
    gate = edge.build_response_gate(*streams, feed.path("pages"), feed.path("gate"))
    html = "a<script>abtest()</script>"
    bot_request = {"request_id": 1, "bot_score": 5}
    human_request = {"request_id": 2}

    def make_responses(**request_ids):
        body = {"content_type": "text/html", "html": html}
        return [
            {"response_id": int(name[1:]), "request_id": request_id, **body}
            for name, request_id in request_ids.items()
        ]

    feed.deliver(
        gate.start,
        edge_responses=make_responses(r10=1, r30=3),
        edge_requests=[human_request],
    )
    assert gate.read().isEmpty()
    feed.deliver(
        gate.start,
        edge_responses=make_responses(r20=2),
        edge_requests=[bot_request, bot_request],
    )
    feed.deliver(
        gate.start,
        edge_responses=make_responses(r11=1),
        edge_requests=[bot_request, human_request],
    )
    assert to_multiset(gate.read()) == to_multiset(
        [(10, True, "a"), (11, True, "a"), (20, False, html)]
    )


def test_late_rows_update_reconciliation_for_their_event_date(spark, feed):
    earlier_ts = parse_utc("2024-11-01 23:59:59")
    later_ts = parse_utc("2025-10-01")
    control_df = frame(
        spark, "control_counts", [{"event_date": earlier_ts.date(), "expected_rows": 5}]
    )
    decisions_df = feed.stream("decision_log")
    report = reports.build_daily_reconciliation(
        decisions_df, control_df, REPORTING_YEAR, feed.path("daily")
    )
    feed.deliver(
        report.start,
        decision_log=ids("a", "a", None, ts=earlier_ts)
        + ids("a", ts=later_ts)
        + ids("x"),
    )
    assert to_multiset(report.read()) == to_multiset(
        [(earlier_ts.date(), 3, 2, 5, -3), (later_ts.date(), 1, 1, None, None)]
    )
    feed.deliver(report.start, decision_log=ids("a", "b", None, ts=earlier_ts))
    feed.deliver(report.start, decision_log=ids("b", "c", ts=earlier_ts))
    assert to_multiset(report.read()) == to_multiset(
        [(earlier_ts.date(), 8, 5, 5, 0), (later_ts.date(), 1, 1, None, None)]
    )


def test_stream_can_switch_trigger_between_runs(spark, feed):
    event_ts = parse_utc("2025-01-01")
    control_df = frame(spark, "control_counts", [])
    for event_id in ("a", "b"):
        arrow_table = create_arrow_table(
            "decision_log", ids("a", event_id, ts=event_ts)
        )
        write_parquet_file(
            feed.folder / f"decision_log/{event_id}.parquet", arrow_table
        )
    decisions_df = read_file_stream(
        spark, feed.path("decision_log"), SCHEMAS["decision_log"], files_per_batch=1
    )
    report = reports.build_daily_reconciliation(
        decisions_df, control_df, REPORTING_YEAR, feed.path("daily")
    )

    query = report.start(replace(feed.run, interval="1 second"))
    query.processAllAvailable()
    query.stop()
    feed.batches = 2
    feed.deliver(report.start, decision_log=ids("b", "c", ts=event_ts))

    assert to_multiset(report.read()) == to_multiset(
        [(event_ts.date(), 6, 3, None, None)]
    )


def test_visitor_is_counted_once_per_month_across_logs_and_batches(feed):
    streams = feed.stream("decision_log"), feed.stream("event_log")
    report = reports.build_monthly_family_counts(
        *streams, REPORTING_YEAR, feed.path("report")
    )

    def make_hits(day, *visitor_ids):
        return [
            {"ts": parse_utc(day), "visitor_id": visitor_id, "user_agent": "curl/8"}
            for visitor_id in visitor_ids
        ]

    feed.deliver(
        report.start,
        decision_log=make_hits("2025-09-01", "v") + make_hits("2025-01-01", "v", None),
    )
    feed.deliver(report.start, event_log=make_hits("2025-01-31", "v", ""))
    assert to_multiset(report.read()) == to_multiset(
        [("curl", date(2025, 1, 1), 3, 2), ("curl", date(2025, 9, 1), 1, 1)]
    )


def test_burst_alerts_ignore_duplicates_and_count_late_requests(feed):
    alerts = edge.build_burst_alerts(feed.stream("edge_requests"), feed.path("alerts"))
    start_ts = parse_utc("2025-01-01")

    def make_requests(request_ids):
        return [
            {
                "request_id": n,
                "ts": start_ts + timedelta(seconds=3 * n),
                "client_addr": "a",
                "bot_score": 25 + n,
            }
            for n in request_ids
        ]

    feed.deliver(
        alerts.start, edge_requests=make_requests([*range(19), 0, 20, 1_000_000])
    )
    feed.deliver(alerts.start, edge_requests=make_requests([1]))
    assert alerts.read().isEmpty()
    feed.deliver(alerts.start, edge_requests=make_requests([19]))
    assert to_multiset(alerts.read()) == to_multiset(
        [("a", start_ts.replace(tzinfo=None), 20, 5)]
    )


def test_burst_alerts_persist_after_state_expires(feed):
    alerts = edge.build_burst_alerts(
        feed.stream("edge_requests"), feed.path("alerts"), 2, forget_after="1 day"
    )
    for day, request_ids in [("2025-01-01", [1, 1, 2]), ("2025-02-01", [3])]:
        requests = [
            {"request_id": request_id, "ts": parse_utc(day), "client_addr": "a"}
            for request_id in request_ids
        ]
        write_parquet_file(
            feed.folder / f"edge_requests/{day}.parquet",
            create_arrow_table("edge_requests", requests),
        )
        query = alerts.start(feed.run)
        query.awaitTermination()
    assert values(alerts.read(), "requests") == {2: 2}
    # The first day's two requests and two windows are evicted from the state store.
    assert [state.numRowsRemoved for state in query.lastProgress.stateOperators] == [
        2,
        2,
    ]


def test_only_user_agents_without_a_verdict_are_queued(spark, feed):
    verdicts = [
        {"user_agent": "JUDGED bot", "is_bot": False},
        {"user_agent": "undecided bot"},
    ]
    reviews_df = frame(spark, "agent_reviews", verdicts)
    queue = reports.build_agent_review_queue(
        feed.stream("event_log"), reviews_df, feed.path("queue")
    )
    agents_by_day = {
        "2025-03-01": ["Judged Bot", "Undecided Bot", "person"],
        "1999-01-01": ["undecided bot"],
    }
    for day, agents in agents_by_day.items():
        feed.deliver(
            queue.start,
            event_log=[{"ts": parse_utc(day), "user_agent": agent} for agent in agents],
        )
    ((agent, hits, first_seen, last_seen),) = to_multiset(queue.read())
    assert (agent, hits, first_seen.year, last_seen.year) == (
        "undecided bot",
        2,
        1999,
        2025,
    )
