SELECT entity_name, file_name, count(DISTINCT source_file_path) AS file_count,
       sum(row_count)::BIGINT AS row_count,
       {{routed_entity file_name}} AS routed_to,
       routed_to IS DISTINCT FROM entity_name AS would_move
FROM {{file_loads}}
GROUP BY entity_name, file_name
