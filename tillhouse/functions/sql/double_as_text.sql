CASE
    WHEN isnan($1) THEN 'NaN'
    WHEN isinf($1) THEN if($1 > 0, 'Infinity', '-Infinity')
    WHEN $1 = 0 OR (abs($1) >= 1e-3 AND abs($1) < 1e7) THEN $1::VARCHAR
    ELSE regexp_replace(
        [text FOR text IN [printf('%.' || n || 'e', $1) FOR n IN range(1, 17)]
         IF text::DOUBLE = $1][1],
        'e\+?(-?)0*', 'E\1'
    )
END
