"""Tests for date windows and UTC date conversion."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import parse_utc, frame, rows_of
from trafficlens.functions.columns import create_local_df
from trafficlens.functions.dates import (
    REPORTING_YEAR,
    DateWindow,
    micros_to_timestamp,
    utc_day,
)
from trafficlens.operators.traffic import normalize
from trafficlens.plans.families import family_report_extended, normalize_traffic


@pytest.mark.parametrize("end", [date(2025, 1, 1), None])
def test_rejects_reversed_or_open_ended_window(end):
    with pytest.raises(ValueError, match="window"):
        DateWindow(date(2025, 1, 2), end)


def test_cap_never_extends_window():
    window = DateWindow(date(2025, 1, 30), date(2025, 3, 1))
    assert window.capped(today=date(2025, 2, 1)).months() == [
        date(2025, 1, 1),
        date(2025, 2, 1),
    ]
    assert window.capped(today=date(2030, 1, 1)).last == window.end
    assert window.capped(False, today=date(2025, 2, 1)).last == window.end


def test_window_capped_before_start_returns_no_rows(spark, awkward_dir):
    assert normalize_traffic(spark, awkward_dir, today=date(2020, 1, 1)).isEmpty()
    assert REPORTING_YEAR.capped(today=date(2020, 1, 1)).calendar(spark).isEmpty()


def test_reports_exclude_future_timestamps_by_default(spark, tmp_path):
    hit = {"ts": parse_utc("2999-01-01"), "user_agent": "curl/8"}
    for name in ("decision_log", "event_log"):
        frame(spark, name, [hit]).write.parquet(str(tmp_path / f"{name}.parquet"))
    window = DateWindow(date(2024, 1, 1), date(3000, 1, 1))
    assert family_report_extended(spark, str(tmp_path), window).isEmpty()
    assert (
        family_report_extended(spark, str(tmp_path), window, cap_at_today=False).count()
        == 1
    )


def test_converts_epoch_microseconds_to_utc_date(spark):
    cases = [
        (-1, "1969-12-31"),
        (0, "1970-01-01"),
        (-62_135_596_800_000_000, "0001-01-01"),
        (-62_135_596_800_000_001, None),
        (253_402_300_799_999_999, "9999-12-31"),
        (253_402_300_800_000_000, None),
        (-(2**63), None),
        (None, None),
    ]
    df = create_local_df(spark, cases, "micros bigint, day string")
    assert (
        rows_of(
            df.select(
                "micros", utc_day(micros_to_timestamp(col("micros"))).cast("string")
            )
        )
        == cases
    )


def test_normalize_accepts_custom_timestamp_column(spark):
    log_df = frame(
        spark, "event_log", [{"ts": parse_utc("2025-02-28 23:59:59")}]
    ).withColumnRenamed("ts", "timestamp")
    traffic_df = normalize(
        log_df, log_df.limit(0), REPORTING_YEAR, ts_column="timestamp"
    )
    assert rows_of(traffic_df.select("source", "month_start", "ua")) == [
        ("decisions", date(2025, 2, 1), "")
    ]
