try(make_date(
    nullif(
        regexp_extract($1, '^[\s\v]*(\d{4})(-\d\d?(-\d\d?([ T](?s:.*))?)?)?[\s\v]*$', 1),
        '0000'
    )::INT,
    coalesce(try_cast(regexp_extract($1, '^[\s\v]*\d+-(\d+)', 1) AS INT), 1),
    coalesce(try_cast(regexp_extract($1, '^[\s\v]*\d+-\d+-(\d+)', 1) AS INT), 1)
))
