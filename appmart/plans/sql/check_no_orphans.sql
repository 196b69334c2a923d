-- Facts whose app key is NULL or names no app.
SELECT review_id, app_key FROM ({fact_reviews_incremental}) AS f
WHERE app_key IS NULL OR app_key NOT IN (SELECT app_key FROM ({dim_apps}) AS a WHERE app_key IS NOT NULL)
