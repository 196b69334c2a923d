-- Clean catalogue: first record per exact appId of the latest scrape run, typed with defaults.
SELECT appId,
       title,
       coalesce(developer, 'Unknown') AS developer,
       coalesce(CASE WHEN regexp_full_match(score, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                     THEN try_cast(trim(score) AS DOUBLE) END, 0.0) AS score,
       coalesce(try_cast(trunc(CASE WHEN regexp_full_match(ratings, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                     THEN try_cast(trim(ratings) AS DOUBLE) END) AS BIGINT), 0) AS ratings,
       CASE WHEN regexp_full_match(replace(replace(installs, '+', ''), ',', ''), '-?[0-9]+')
            THEN coalesce(try_cast(replace(replace(installs, '+', ''), ',', '') AS BIGINT), 0) ELSE 0 END AS installs,
       coalesce(genre, 'Unknown') AS genre,
       CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]+(\.[0-9]*)?|\.[0-9]+')
            THEN try_cast(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) ELSE 0.0 END AS price
FROM (
    SELECT *, row_number() OVER (PARTITION BY appId ORDER BY source_file, record_no) AS rn
    FROM app_records
    WHERE scraped_at = (SELECT max(scraped_at) FROM app_records)
) AS latest
WHERE rn = 1
