-- Rated days among the last 90 days with reviews, with their 0-based position.
SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS x, daily_avg_rating AS actual
FROM (SELECT * FROM ({daily_metrics}) AS d ORDER BY date DESC LIMIT 90) AS l
WHERE daily_avg_rating IS NOT NULL
