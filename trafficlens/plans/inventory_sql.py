"""Reference DuckDB SQL for the bucket inventory jobs."""

from trafficlens.plans.shared_sql import CALENDAR, END, START, in_utc

_PARQUET_FILES = "(FROM export_objects WHERE ends_with(object_key, '.parquet'))"

FETCH_PLAN = f"""
    WITH days AS (
        SELECT 'v1/account_id=7001/type=decisions/date=' || event_date || '/' AS folder
        FROM {CALENDAR} WHERE folder || '_SUCCESS' IN (SELECT marker_key FROM day_markers)),
    held AS (
        SELECT DISTINCT ON (object_key) object_key, outcome, size_bytes AS held_bytes
        FROM load_ledger WHERE outcome = 'loaded' ORDER BY attempted_at DESC, attempt_id DESC)
    SELECT object_key, size_bytes,
           if(outcome IS NULL, 'fetch', if(held_bytes = size_bytes, 'skip', 'refetch')) AS planned
    FROM {_PARQUET_FILES} JOIN days ON starts_with(object_key, folder) LEFT JOIN held USING (object_key)"""

DAY_STATES = f"""
    WITH days AS (
        SELECT *, 'v1/account_id=7001/type=' || export_kind || '/date=' || export_date || '/' AS folder
        FROM (SELECT unnest(['decisions', 'decisions-rerun', 'events']) AS export_kind,
                     event_date AS export_date FROM {CALENDAR}))
    SELECT export_kind, export_date, count(object_key) AS file_count,
           coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
           CASE WHEN folder || '_SUCCESS' NOT IN (SELECT marker_key FROM day_markers) THEN 'no_marker'
                WHEN file_count = 0 THEN 'no_files' ELSE 'ready' END AS day_state
    FROM days LEFT JOIN {_PARQUET_FILES} ON starts_with(object_key, folder)
    GROUP BY export_kind, export_date, folder"""

# DuckDB regexes do not support lookaround, so parse the key left to right, one date per iteration.
_DATES_IN_YEAR = f"""(
    WITH RECURSIVE scan(object_key, place, hit) AS (
        SELECT object_key, 0, {{'y': '', 'm': '', 'd': '', 'rest': object_key}} FROM export_objects
        UNION ALL
        SELECT object_key, place + 1, regexp_extract(
            hit.rest,
            '(?s)(?:^|[^0-9])(20[0-9][0-9])[-/_]?([01][0-9])[-/_]?([0-3][0-9])([^0-9].*|$)',
            ['y', 'm', 'd', 'rest'])
        FROM scan WHERE hit.rest <> '')
    SELECT object_key, place, try_cast(hit.y || '-' || hit.m || '-' || hit.d AS DATE) AS found
    FROM scan WHERE found BETWEEN {START} AND {END})"""

KEYS_WITH_DATES = f"""
    SELECT object_key, size_bytes, arg_min(found, place) AS matched_date,
           count(*)::INT AS dates_in_range
    FROM export_objects JOIN {_DATES_IN_YEAR} USING (object_key) GROUP BY 1, 2 ORDER BY 1"""

DATED_SELECTION = f"""
    WITH layouts AS (
        SELECT key_prefix, if(EXISTS (
            FROM export_objects WHERE starts_with(object_key, key_prefix || '2024/10/30/')),
            'folders', 'scan') AS layout
        FROM (VALUES ('decision_events/'), ('legacy_dump/')) AS prefixes(key_prefix))
    SELECT object_key, key_prefix, layout, size_bytes
    FROM export_objects JOIN layouts ON starts_with(object_key, key_prefix)
    WHERE if(layout = 'folders',
             substr(object_key, length(key_prefix) + 1, 11)
                 IN (SELECT strftime(event_date, '%Y/%m/%d/') FROM {CALENDAR}),
             object_key IN (SELECT object_key FROM {_DATES_IN_YEAR}))"""


def _partition_value_sql(partition_key: str) -> str:
    first_match_sql = (
        f"list_filter(segments, lambda s: starts_with(s, '{partition_key}='))[1]"
    )
    return f"coalesce(string_split({first_match_sql}, '=')[2], 'unknown')"


LINEAGE = f"""
    SELECT object_key, {_partition_value_sql("date")} AS date_text, {_partition_value_sql("event")} AS event_text,
           segments[-1] AS file_name,
           date_text || '_' || replace(left(event_text, 50), ' ', '_') || '_' || file_name AS flat_name
    FROM (SELECT *, string_split(object_key, '/') AS segments FROM {_PARQUET_FILES})"""

FLAT_NAME_COLLISIONS = f"""
    SELECT flat_name, count(*) AS file_count, count(DISTINCT size_bytes) AS distinct_sizes,
           min(object_key) AS first_key, max(object_key) AS last_key
    FROM ({LINEAGE}) JOIN export_objects USING (object_key) GROUP BY 1 HAVING file_count > 1"""

EXPORT_TOTALS = f"""
    SELECT CASE grouping(account_id, date_text) WHEN 0 THEN 'day' WHEN 1 THEN 'kind' ELSE 'total' END
               AS grain,
           account_id, export_kind, date_text, count(*) AS file_count,
           coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
    FROM (SELECT size_bytes, split_part(object_key, '/', 2)[12:] AS account_id,
                 split_part(object_key, '/', 3)[6:] AS export_kind,
                 split_part(object_key, '/', 4)[6:] AS date_text
          FROM {_PARQUET_FILES}
          WHERE regexp_matches(object_key, '^v1/account_id=[^/]*/type=[^/]*/date=[^/]*/'))
    GROUP BY GROUPING SETS ((account_id, export_kind, date_text), (account_id, export_kind), ())"""

RUN_SUMMARIES = f"""
    WITH attempts AS (
        SELECT *, max(attempted_at) FILTER (outcome = 'loaded') OVER (PARTITION BY object_key)
                  > attempted_at AS made_good
        FROM {in_utc("load_ledger", "attempted_at")})
    SELECT run_id, count(*) FILTER (outcome = 'loaded') AS loaded,
           count(*) FILTER (outcome = 'skipped') AS skipped,
           count(*) FILTER (outcome = 'failed') AS failed,
           coalesce(sum(size_bytes) FILTER (outcome = 'loaded'), 0)::BIGINT AS loaded_bytes,
           count(DISTINCT object_key) FILTER (outcome = 'failed' AND made_good IS NOT TRUE)
               AS open_failures,
           min(attempted_at) AS started_at, max(attempted_at) AS ended_at
    FROM attempts GROUP BY 1"""

BATCHES_BY_COUNT = f"""
    SELECT load_path, place // batch_files + 1 AS batch_no, count(*) AS file_count,
           sum(size_bytes)::BIGINT AS total_bytes, min(object_key) AS first_key,
           max(object_key) AS last_key
    FROM (SELECT *, unnest(['staged', 'direct']) AS load_path, unnest([9000, 500]) AS batch_files
          FROM (SELECT *, row_number() OVER (ORDER BY object_key) - 1 AS place FROM {_PARQUET_FILES}))
    GROUP BY 1, 2"""
