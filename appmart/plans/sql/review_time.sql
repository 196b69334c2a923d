-- Review time text to a timestamp at whole seconds: ISO text (zone ignored), {"$date": millis}, or epoch nanoseconds.
CASE
    WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?')
        THEN try_cast(substr({col}, 1, 10) || ' ' || substr({col}, 12, 8) AS TIMESTAMP)
    WHEN {col} LIKE '{{%' AND regexp_matches({col}, '"\$date"\s*:\s*-?[0-9]+')
        THEN date_trunc('second', epoch_ms(try_cast(regexp_extract({col}, '"\$date"\s*:\s*(-?[0-9]+)', 1) AS BIGINT)))
    WHEN regexp_full_match({col}, '[0-9]{{16,}}')
        THEN date_trunc('second', make_timestamp(try_cast({col} AS BIGINT) // 1000))
END
