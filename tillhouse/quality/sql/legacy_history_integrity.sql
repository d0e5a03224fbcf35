SELECT 'customers' AS entity_name, * FROM {{legacy_timeline_faults customer}}
UNION ALL SELECT 'products', * FROM {{legacy_timeline_faults product}}
UNION ALL SELECT 'stores', * FROM {{legacy_timeline_faults store}}
