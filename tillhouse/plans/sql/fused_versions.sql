WITH changes AS (
    SELECT id, state, start_at FROM $1
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY start_at)
)
SELECT *, lead(start_at) OVER (PARTITION BY id ORDER BY start_at) AS end_at FROM changes
