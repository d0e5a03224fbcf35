WITH versions AS (
    SELECT $1_id AS id, start_at, end_at,
           struct_pack(*COLUMNS(* EXCLUDE (version_id, start_at, end_at))) AS state
    FROM $1s_legacy WHERE id IS NOT NULL AND start_at IS NOT NULL
), followed AS (
    SELECT *, lead(start_at) OVER timeline AS next_start, lead(state) OVER timeline AS next_state
    FROM versions WINDOW timeline AS (PARTITION BY id ORDER BY start_at, end_at NULLS LAST, state)
)
SELECT count(DISTINCT id) AS key_count, count(*) AS version_count,
       count(*) - count(end_at) AS open_versions,
       count(*) FILTER (end_at < next_start) AS gaps,
       count(next_start) FILTER (end_at IS NULL OR end_at > next_start) AS overlapping,
       count(*) FILTER (state IS NOT DISTINCT FROM next_state) AS redundant,
       count(end_at) FILTER (next_start IS NULL) AS unfinished
FROM followed
