-- The last 180 days with reviews.
SELECT date, daily_avg_rating FROM ({daily_metrics}) AS d ORDER BY date DESC LIMIT 180
