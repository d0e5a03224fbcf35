WITH firsts AS (
    SELECT $1_id AS id, struct_pack(*COLUMNS(* EXCLUDE (start_at, end_at))) AS state
    FROM $1_history QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_at) = 1
), differing AS (
    SELECT id, to_json(legacy.state) AS old, to_json(firsts.state) AS new
    FROM {{mended_versions $1}} AS legacy LEFT JOIN firsts USING (id)
    WHERE end_at IS NULL AND legacy.state IS DISTINCT FROM firsts.state
)
SELECT '$1s' AS entity_name, id AS record_id, if(new IS NULL, 'missing', 'changed') AS finding,
       CASE WHEN new IS NOT NULL THEN array_to_string(
           [name FOR name IN json_keys(old) IF (old ->> name) IS DISTINCT FROM (new ->> name)], ','
       ) END AS changed_columns
FROM differing
