WITH stored AS (
    -- These pairs order like the values in them, but with nulls first.
    SELECT $1_id AS id, start_at, end_at,
           struct_pack(*COLUMNS(* EXCLUDE (version_id, start_at, end_at))) AS state,
           row(
               COLUMNS(* EXCLUDE (version_id, start_at, end_at)) IS NOT NULL,
               COLUMNS(* EXCLUDE (version_id, start_at, end_at))
           ) AS 'pair_\0'
    FROM $1s_legacy
), forwards AS (
    SELECT id, state, row(*COLUMNS('^pair_')) AS precedence,
           if(end_at < start_at, end_at, start_at) AS since,
           if(end_at < start_at, start_at, end_at) AS till
    FROM stored WHERE id IS NOT NULL
), started AS (
    SELECT *, coalesce(since, lag(till) OVER by_end) AS start_at FROM forwards
    WINDOW by_end AS (PARTITION BY id ORDER BY till NULLS LAST, since NULLS FIRST, precedence DESC)
), placed AS (
    SELECT * FROM started WHERE start_at IS NOT NULL AND start_at IS DISTINCT FROM till
    QUALIFY row_number() OVER (PARTITION BY id, start_at ORDER BY precedence DESC) = 1
)
SELECT * FROM {{fused_versions placed}}
