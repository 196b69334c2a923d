-- Developer history: each unbroken streak of scrape runs holding a trimmed name is one row, closed by the next run.
WITH names AS (
    SELECT DISTINCT scraped_at, developer_name
    FROM (SELECT scraped_at, regexp_replace(developer, '^[\p{{Zs}}]+|[\p{{Zs}}]+$', '', 'g') AS developer_name
          FROM app_records) AS t
    WHERE developer_name IS NOT NULL AND developer_name <> ''
), runs AS (
    SELECT scraped_at, row_number() OVER (ORDER BY scraped_at) AS run_no
    FROM (SELECT DISTINCT scraped_at FROM app_records) AS r
), streaks AS (
    SELECT n.developer_name, n.scraped_at, r.run_no,
           r.run_no - row_number() OVER (PARTITION BY n.developer_name ORDER BY r.run_no) AS streak
    FROM names AS n JOIN runs AS r ON n.scraped_at = r.scraped_at
), grouped AS (
    SELECT developer_name, streak, min(scraped_at) AS valid_from, max(run_no) AS last_run
    FROM streaks GROUP BY developer_name, streak
)
SELECT g.developer_name, g.valid_from, r.scraped_at AS valid_to
FROM grouped AS g LEFT JOIN runs AS r ON r.run_no = g.last_run + 1
