try_cast(regexp_extract($1, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INT)
