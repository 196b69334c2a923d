-- Share of each top-ten app in the top ten's reviews.
SELECT rank, app_id, label, num_reviews, 100.0 * num_reviews / sum(num_reviews) OVER () AS share_pct
FROM ({top_apps_by_volume}) AS t
