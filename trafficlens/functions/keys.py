"""Build and parse object storage keys: export prefixes, dates and event names."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    substring_index,
    transform,
    translate,
    try_url_decode,
    when,
)

from trafficlens.functions.dates import DateWindow

EXPORT_KINDS = ("decisions", "decisions-rerun", "events")
SUCCESS_MARKER = "_SUCCESS"
UNKNOWN = "unknown"

# The columns that identify a decision record's source export partition.
EXPORT_PARTITION_COLUMNS = ("account_id", "export_kind", "export_date")

# Event names are truncated to this length in flattened file names.
MAX_FLAT_EVENT_LENGTH = 50

# A year, month and day with optional separators and no digit on either side.
KEY_DATE_PATTERN = r"(?<![0-9])(20[0-9]{2})[-/_]?([01][0-9])[-/_]?([0-3][0-9])(?![0-9])"

# Temporary directories used by the Hadoop, Spark, Hive and trafficlens writers.
TEMP_DIR_PATTERNS = (
    "_temporary",
    "__magic[^/]*",
    r"\.(?:spark|hive)-staging[^/]*",
    "_drafts",
    "_replaced",
    "_idle",
)

# Matches the daily partition prefix in the export layout.
EXPORT_KEY_PATTERN = r"\Av1/account_id=([^/]*)/type=([^/]*)/date=([^/]*)/"
_EXPORT_KEY_GROUPS = {"account_id": 1, "export_kind": 2, "date_text": 3}


@dataclass(frozen=True)
class Export:
    """An export identified by account ID and export kind."""

    account_id: str
    kind: str = "decisions"

    def __post_init__(self) -> None:
        if not self.account_id.isdigit():
            raise ValueError(
                f"An account id is made of digits, unlike {self.account_id!r}"
            )
        if self.kind not in EXPORT_KINDS:
            raise ValueError(
                f"Unknown export type {self.kind!r}; use one of {list(EXPORT_KINDS)}"
            )

    @property
    def prefix(self) -> str:
        """The key prefix shared by the export's daily partitions."""
        return f"v1/account_id={self.account_id}/type={self.kind}/"

    def day_folders(self, window: DateWindow) -> list[str]:
        """Return the export's partition prefix for each day in the window."""
        return [f"{self.prefix}date={day}/" for day in window.days()]


def ymd_folder(day: date) -> str:
    """Format a date as a ``YYYY/MM/DD/`` prefix."""
    return f"{day:%Y/%m/%d}/"


def build_export_prefix(
    account_id: Column | str = "account_id",
    export_kind: Column | str = "export_kind",
    day: Column | str = "export_date",
) -> Column:
    """Build the partition prefix for an account, export kind and date, with a trailing ``/``."""
    return concat(
        lit("v1/account_id="),
        account_id,
        lit("/type="),
        export_kind,
        lit("/date="),
        day,
        lit("/"),
    )


def extract_export_prefix(key: Column) -> Column:
    """Extract a key's first four segments, which form its daily partition prefix in the export layout."""
    return concat(substring_index(key, "/", 4), lit("/"))


def extract_export_field(key: Column, field_name: str) -> Column:
    """Extract ``account_id``, ``export_kind`` or ``date_text`` from an export key."""
    return regexp_extract(
        key, EXPORT_KEY_PATTERN, _EXPORT_KEY_GROUPS[field_name]
    ).alias(field_name)


def is_parquet(key: Column) -> Column:
    """Return true for Parquet data files, excluding directory placeholders, markers and sidecar files."""
    return key.endswith(".parquet")


def is_temporary_path(key: Column) -> Column:
    """Return true for keys in temporary directories, where writers keep uncommitted or superseded files."""
    return key.rlike(rf"(?:\A|/)(?:{'|'.join(TEMP_DIR_PATTERNS)})/")


def is_hidden(key: Column) -> Column:
    """Return true for the hidden paths that Spark readers skip: names starting with ``.`` or ``_``."""
    return key.rlike(r"(?:\A|/)(?:\.|_[^/=]*(?:/|\z))")


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes in ``text``, preserving ``+``. Malformed input is returned unchanged."""
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)


def extract_dates_in_window(key: Column, window: DateWindow) -> Column:
    """Extract the valid dates in a key that fall within the window, from left to right."""
    date_strings = regexp_extract_all(key, lit(KEY_DATE_PATTERN), 0)
    dates = transform(
        date_strings,
        lambda text: regexp_replace(text, KEY_DATE_PATTERN, "$1-$2-$3").try_cast(
            "date"
        ),
    )
    return F.filter(dates, lambda day: window.holds_day(day))


def parse_date_prefix(key: Column) -> Column:
    """Parse a key's ``YYYY/MM/DD/`` prefix as a date, returning null if it is missing or invalid."""
    date_prefix = regexp_extract(key, r"\A([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return translate(date_prefix, "/", "-").try_cast("date")


def extract_partition_value(key: Column, name: str) -> Column:
    """Extract the value of a key's first ``name=`` segment, up to any further ``=``, or ``unknown`` if absent."""
    values = regexp_extract_all(key, lit(rf"(?:\A|/){name}=([^/=]*)"), 1)
    return coalesce(get(values, 0), lit(UNKNOWN))


def build_flat_name(
    date_text: Column | str, event_text: Column | str, file_name: Column | str
) -> Column:
    """Build a file name for a flat directory layout. The name is not guaranteed to be unique."""
    event_name = translate(substring(event_text, 1, MAX_FLAT_EVENT_LENGTH), " ", "_")
    return concat_ws("_", date_text, event_name, file_name)
