WITH sightings AS (
    SELECT user_id, ts, max(event_type) AS event_type
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, ts
), changes AS (
    SELECT * FROM sightings
    WINDOW timeline AS (PARTITION BY user_id ORDER BY ts)
    QUALIFY row_number() OVER timeline = 1
        OR event_type IS DISTINCT FROM lag(event_type) OVER timeline
)
SELECT user_id, event_type, ts AS start_at,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS end_at
FROM changes
