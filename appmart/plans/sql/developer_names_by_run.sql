-- Distinct non-empty developer names per scrape run, Unicode space separators trimmed.
SELECT DISTINCT scraped_at, developer_name
FROM (
    SELECT scraped_at, regexp_replace(developer, '^[\p{{Zs}}]+|[\p{{Zs}}]+$', '', 'g') AS developer_name
    FROM app_records
) AS d
WHERE developer_name IS NOT NULL AND developer_name <> ''
