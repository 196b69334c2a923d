-- One-row market report: overview, winner and at-risk counts, momentum and trend.
SELECT o.n_apps, o.total_reviews, o.mean_app_rating,
       (SELECT count(*) FROM ({app_kpis}) AS k WHERE num_reviews >= 20 AND avg_rating >= 4.2) AS n_winners,
       (SELECT count(*) FROM ({app_kpis}) AS k WHERE num_reviews >= 10 AND pct_low_ratings > 40) AS n_at_risk,
       m.momentum, t.direction, t.slope_x1000, t.r2
FROM ({market_overview}) AS o CROSS JOIN ({review_momentum}) AS m LEFT JOIN ({rating_trend}) AS t ON true
