-- NULL count of every column declared to be filled.
SELECT 'raw_apps_catalog' AS table_name, 'appId' AS column_name, count(*) FILTER (WHERE "appId" IS NULL) AS failures FROM ({landing_catalog}) AS t
UNION ALL
SELECT 'raw_apps_catalog' AS table_name, 'title' AS column_name, count(*) FILTER (WHERE "title" IS NULL) AS failures FROM ({landing_catalog}) AS t
UNION ALL
SELECT 'raw_apps_reviews' AS table_name, 'reviewId' AS column_name, count(*) FILTER (WHERE "reviewId" IS NULL) AS failures FROM ({land_review_batches}) AS t
UNION ALL
SELECT 'raw_apps_reviews' AS table_name, 'score' AS column_name, count(*) FILTER (WHERE "score" IS NULL) AS failures FROM ({land_review_batches}) AS t
UNION ALL
SELECT 'dim_apps' AS table_name, 'app_key' AS column_name, count(*) FILTER (WHERE "app_key" IS NULL) AS failures FROM ({dim_apps}) AS t
UNION ALL
SELECT 'dim_apps' AS table_name, 'app_id' AS column_name, count(*) FILTER (WHERE "app_id" IS NULL) AS failures FROM ({dim_apps}) AS t
UNION ALL
SELECT 'dim_apps' AS table_name, 'developer_key' AS column_name, count(*) FILTER (WHERE "developer_key" IS NULL) AS failures FROM ({dim_apps}) AS t
UNION ALL
SELECT 'dim_apps' AS table_name, 'category_key' AS column_name, count(*) FILTER (WHERE "category_key" IS NULL) AS failures FROM ({dim_apps}) AS t
UNION ALL
SELECT 'dim_apps' AS table_name, 'is_paid' AS column_name, count(*) FILTER (WHERE "is_paid" IS NULL) AS failures FROM ({dim_apps}) AS t
UNION ALL
SELECT 'dim_developers' AS table_name, 'developer_key' AS column_name, count(*) FILTER (WHERE "developer_key" IS NULL) AS failures FROM ({dim_developers}) AS t
UNION ALL
SELECT 'dim_developers' AS table_name, 'developer_name' AS column_name, count(*) FILTER (WHERE "developer_name" IS NULL) AS failures FROM ({dim_developers}) AS t
UNION ALL
SELECT 'dim_developers' AS table_name, 'is_current' AS column_name, count(*) FILTER (WHERE "is_current" IS NULL) AS failures FROM ({dim_developers}) AS t
UNION ALL
SELECT 'dim_categories' AS table_name, 'category_key' AS column_name, count(*) FILTER (WHERE "category_key" IS NULL) AS failures FROM ({dim_categories}) AS t
UNION ALL
SELECT 'dim_categories' AS table_name, 'category_name' AS column_name, count(*) FILTER (WHERE "category_name" IS NULL) AS failures FROM ({dim_categories}) AS t
UNION ALL
SELECT 'dim_date' AS table_name, 'date_key' AS column_name, count(*) FILTER (WHERE "date_key" IS NULL) AS failures FROM ({dim_date}) AS t
UNION ALL
SELECT 'fact_reviews' AS table_name, 'review_id' AS column_name, count(*) FILTER (WHERE "review_id" IS NULL) AS failures FROM ({fact_reviews_incremental}) AS t
UNION ALL
SELECT 'fact_reviews' AS table_name, 'app_key' AS column_name, count(*) FILTER (WHERE "app_key" IS NULL) AS failures FROM ({fact_reviews_incremental}) AS t
UNION ALL
SELECT 'fact_reviews' AS table_name, 'developer_key' AS column_name, count(*) FILTER (WHERE "developer_key" IS NULL) AS failures FROM ({fact_reviews_incremental}) AS t
UNION ALL
SELECT 'fact_reviews' AS table_name, 'date_key' AS column_name, count(*) FILTER (WHERE "date_key" IS NULL) AS failures FROM ({fact_reviews_incremental}) AS t
UNION ALL
SELECT 'fact_reviews' AS table_name, 'rating' AS column_name, count(*) FILTER (WHERE "rating" IS NULL) AS failures FROM ({fact_reviews_incremental}) AS t
