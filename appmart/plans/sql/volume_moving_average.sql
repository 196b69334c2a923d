-- Daily counts with the mean of this row and up to 29 rows before it.
SELECT date, daily_review_count,
       avg(daily_review_count) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30
FROM ({daily_metrics}) AS d
