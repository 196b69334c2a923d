-- Mean daily count of the last 30 rows against the first 30 of the last 60 rows.
WITH d AS (
    SELECT daily_review_count AS c, row_number() OVER (ORDER BY date DESC) AS pos, count(*) OVER () AS n
    FROM ({daily_metrics}) AS m
), f AS (
    SELECT CAST(avg(c) FILTER (WHERE pos <= 30) AS DOUBLE) AS recent,
           CAST(avg(c) FILTER (WHERE pos > least(n, 60) - 30 AND pos <= least(n, 60)) AS DOUBLE) AS previous
    FROM d
)
SELECT recent, previous, CASE WHEN previous > 0 THEN (recent - previous) / previous * 100 ELSE 0.0 END AS momentum FROM f
