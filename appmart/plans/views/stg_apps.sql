-- Staged apps as a view: reads the newest catalogue run landed when it is queried. The rules are those of the staging job.
WITH runs AS (
    SELECT * FROM parquet.`{catalog}/*`
), typed AS (
    SELECT regexp_replace(appId, r'{spaces}', '') AS app_id,
           regexp_replace(title, r'{spaces}', '') AS app_name,
           coalesce(regexp_replace(developer, r'{spaces}', ''), 'Unknown') AS developer_name,
           {score} AS catalog_rating,
           try_cast(rint({ratings}) AS INT) AS ratings_count,
           try_cast(nullif(regexp_replace(installs, '[^0-9]', ''), '') AS BIGINT) AS installs,
           coalesce(regexp_replace(genre, r'{spaces}', ''), 'Unknown') AS category_name,
           coalesce({price}, 0.0D) AS price,
           _loaded_at, _source_file, _seq
    FROM runs
    WHERE appId IS NOT NULL AND _loaded_at = (SELECT max(_loaded_at) FROM runs)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY _source_file, _seq) AS copy
    FROM typed
)
SELECT app_id, app_name, developer_name, catalog_rating, ratings_count, installs, category_name, price,
       price > 0 AS is_paid, _loaded_at
FROM ranked
WHERE copy = 1
