try_cast(
    regexp_extract($1, '^[\s\v]*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity))[\s\v]*$', 1)
    AS DOUBLE
)
