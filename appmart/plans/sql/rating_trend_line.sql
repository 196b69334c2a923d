-- Actual and fitted daily mean rating at each trend point.
SELECT p.date, p.x, p.actual, t.slope * p.x + t.intercept AS fitted
FROM ({trend_points}) AS p, ({rating_trend}) AS t
