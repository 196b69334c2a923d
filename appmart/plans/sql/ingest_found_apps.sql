-- The newest 50 reviews of every app found among the top 20 hits of the searches.
SELECT * FROM ({newest_reviews_per_app}) AS n
WHERE app_id IN (SELECT app_id FROM ({search_app_ids}) AS s)
