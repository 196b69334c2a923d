-- Least-squares line of the daily mean rating over its trend points, when there are more than ten.
SELECT regr_slope(actual, x) AS slope, regr_intercept(actual, x) AS intercept,
       CASE WHEN min(actual) = max(actual) THEN 0.0 ELSE regr_r2(actual, x) END AS r2,
       regr_slope(actual, x) * 1000 AS slope_x1000,
       CASE WHEN regr_slope(actual, x) > 0 THEN 'UP' ELSE 'DOWN' END AS direction,
       count(*) AS n_points
FROM ({trend_points}) AS p
HAVING count(*) > 10
