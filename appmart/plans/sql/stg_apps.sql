-- Staged catalogue: trimmed names, typed measures, latest row per trimmed app id.
SELECT app_id, app_name, developer_name, catalog_rating, ratings_count, installs, category_name, price,
       price > 0 AS is_paid, _loaded_at
FROM (
    SELECT regexp_replace(appId, '^[\p{{Zs}}]+|[\p{{Zs}}]+$', '', 'g') AS app_id,
           regexp_replace(title, '^[\p{{Zs}}]+|[\p{{Zs}}]+$', '', 'g') AS app_name,
           coalesce(regexp_replace(developer, '^[\p{{Zs}}]+|[\p{{Zs}}]+$', '', 'g'), 'Unknown') AS developer_name,
           CASE WHEN regexp_full_match(score, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN try_cast(trim(score) AS DOUBLE) END AS catalog_rating,
           try_cast(round_even(CASE WHEN regexp_full_match(ratings, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN try_cast(trim(ratings) AS DOUBLE) END, 0) AS INTEGER) AS ratings_count,
           try_cast(nullif(regexp_replace(installs, '[^0-9]', '', 'g'), '') AS BIGINT) AS installs,
           coalesce(regexp_replace(genre, '^[\p{{Zs}}]+|[\p{{Zs}}]+$', '', 'g'), 'Unknown') AS category_name,
           coalesce(CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                         THEN try_cast(trim(price) AS DOUBLE) END, 0.0) AS price,
           _loaded_at,
           row_number() OVER (PARTITION BY regexp_replace(appId, '^[\p{{Zs}}]+|[\p{{Zs}}]+$', '', 'g')
                              ORDER BY _loaded_at DESC, _source_file, _seq) AS rn
    FROM ({landing_catalog}) AS l
    WHERE appId IS NOT NULL
) AS s
WHERE rn = 1
