SELECT state.*, start_at, end_at FROM {{mended_versions customer}}
