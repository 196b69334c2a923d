-- Changes of the catalogue between runs: listing from every app and run, other fields against the last known value.
WITH typed AS (
    SELECT scraped_at, source_file, record_no, regexp_replace(appId, '^[\p{{Zs}}]+|[\p{{Zs}}]+$', '', 'g') AS app_id,
           regexp_replace(title, '^[\p{{Zs}}]+|[\p{{Zs}}]+$', '', 'g') AS app_name,
           regexp_replace(developer, '^[\p{{Zs}}]+|[\p{{Zs}}]+$', '', 'g') AS developer_name,
           regexp_replace(genre, '^[\p{{Zs}}]+|[\p{{Zs}}]+$', '', 'g') AS category_name,
           CAST(try_cast(nullif(regexp_replace(installs, '[^0-9]', '', 'g'), '') AS BIGINT) AS VARCHAR) AS installs,
           CASE WHEN price IS NULL THEN NULL
                WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]+(\.[0-9]*)?|\.[0-9]+')
                     AND try_cast(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) > 0 THEN 'paid'
                ELSE 'free' END AS pricing
    FROM app_records WHERE appId IS NOT NULL
), staged AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY scraped_at, app_id ORDER BY source_file, record_no) AS copy FROM typed
    ) AS t WHERE copy = 1
), listing AS (
    SELECT scraped_at, app_id, status AS new_value, lag(status) OVER (PARTITION BY app_id ORDER BY scraped_at) AS old_value
    FROM (
        SELECT r.scraped_at, a.app_id,
               CASE WHEN s.app_id IS NOT NULL THEN 'listed' WHEN r.scraped_at > a.first_run THEN 'gone' END AS status
        FROM (SELECT DISTINCT scraped_at FROM staged) AS r
        CROSS JOIN (SELECT app_id, min(scraped_at) AS first_run FROM staged GROUP BY app_id) AS a
        LEFT JOIN staged AS s ON s.app_id = a.app_id AND s.scraped_at = r.scraped_at
    ) AS every_run
), known AS (
    SELECT scraped_at, app_id, field, value
    FROM (UNPIVOT staged ON app_name, developer_name, category_name, installs, pricing INTO NAME field VALUE value) AS u
    WHERE regexp_matches(value, '[^\s\p{{Z}}]') AND value <> 'Unknown'
), compared AS (
    SELECT *, lag(value) OVER (PARTITION BY app_id, field ORDER BY scraped_at) AS old_value FROM known
)
SELECT scraped_at, app_id, field, old_value, value AS new_value FROM compared WHERE old_value <> value
UNION ALL
SELECT scraped_at, app_id, 'listing', old_value, new_value FROM listing
WHERE new_value IS DISTINCT FROM old_value AND scraped_at > (SELECT min(scraped_at) FROM staged)
