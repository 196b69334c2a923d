-- Renames of developers, with the reviews of all apps that ever bore either name.
WITH records AS (
    SELECT scraped_at, regexp_replace(appId, '^[\p{{Zs}}]+|[\p{{Zs}}]+$', '', 'g') AS app_id,
           regexp_replace(developer, '^[\p{{Zs}}]+|[\p{{Zs}}]+$', '', 'g') AS name
    FROM app_records
), borne AS (
    SELECT DISTINCT * FROM records WHERE app_id IS NOT NULL AND name NOT IN ('', 'Unknown')
), renames AS (
    SELECT DISTINCT old.name AS from_name, new.name AS to_name, new.scraped_at AS renamed_at
    FROM borne AS new JOIN borne AS old ON old.app_id = new.app_id AND old.scraped_at = (
        SELECT max(b.scraped_at) FROM borne AS b WHERE b.app_id = new.app_id AND b.scraped_at < new.scraped_at)
    JOIN ({snapshot_developers}) AS h ON h.developer_name = new.name AND h.valid_from = new.scraped_at
    WHERE NOT EXISTS (SELECT 1 FROM records AS r WHERE r.scraped_at = new.scraped_at AND r.name = old.name)
), apps AS (
    SELECT DISTINCT r.*, b.app_id FROM renames AS r JOIN borne AS b ON b.name IN (r.from_name, r.to_name)
)
SELECT from_name, to_name, renamed_at, count(DISTINCT a.app_id) AS n_apps,
       count(*) FILTER (s.reviewed_at < renamed_at) AS reviews_before,
       round_even(avg(s.rating) FILTER (s.reviewed_at < renamed_at) * 100, 0) / 100 AS rating_before,
       count(*) FILTER (s.reviewed_at >= renamed_at) AS reviews_after,
       round_even(avg(s.rating) FILTER (s.reviewed_at >= renamed_at) * 100, 0) / 100 AS rating_after
FROM apps AS a LEFT JOIN ({stg_reviews}) AS s ON s.app_id = a.app_id
GROUP BY from_name, to_name, renamed_at
