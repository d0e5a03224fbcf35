WITH own AS (
    SELECT product_id AS id, struct_pack(*COLUMNS(* EXCLUDE (start_at, end_at))) AS state, start_at
    FROM {{products_scd2}}
), joined AS (
    SELECT * FROM own
    UNION ALL
    SELECT id, state, start_at FROM {{mended_versions product}} AS legacy
    WHERE NOT EXISTS (FROM own WHERE own.id = legacy.id AND own.start_at <= legacy.start_at)
)
SELECT state.*, start_at, end_at FROM {{fused_versions joined}}
