-- Non-NULL values repeated in columns declared unique.
SELECT 'raw_apps_catalog' AS table_name, 'appId' AS column_name, CAST("appId" AS VARCHAR) AS value, count(*) AS n FROM ({landing_catalog}) AS t WHERE "appId" IS NOT NULL GROUP BY "appId" HAVING count(*) > 1
UNION ALL
SELECT 'dim_apps' AS table_name, 'app_key' AS column_name, CAST("app_key" AS VARCHAR) AS value, count(*) AS n FROM ({dim_apps}) AS t WHERE "app_key" IS NOT NULL GROUP BY "app_key" HAVING count(*) > 1
UNION ALL
SELECT 'dim_apps' AS table_name, 'app_id' AS column_name, CAST("app_id" AS VARCHAR) AS value, count(*) AS n FROM ({dim_apps}) AS t WHERE "app_id" IS NOT NULL GROUP BY "app_id" HAVING count(*) > 1
UNION ALL
SELECT 'dim_categories' AS table_name, 'category_key' AS column_name, CAST("category_key" AS VARCHAR) AS value, count(*) AS n FROM ({dim_categories}) AS t WHERE "category_key" IS NOT NULL GROUP BY "category_key" HAVING count(*) > 1
UNION ALL
SELECT 'dim_categories' AS table_name, 'category_name' AS column_name, CAST("category_name" AS VARCHAR) AS value, count(*) AS n FROM ({dim_categories}) AS t WHERE "category_name" IS NOT NULL GROUP BY "category_name" HAVING count(*) > 1
UNION ALL
SELECT 'dim_date' AS table_name, 'date_key' AS column_name, CAST("date_key" AS VARCHAR) AS value, count(*) AS n FROM ({dim_date}) AS t WHERE "date_key" IS NOT NULL GROUP BY "date_key" HAVING count(*) > 1
UNION ALL
SELECT 'fact_reviews' AS table_name, 'review_id' AS column_name, CAST("review_id" AS VARCHAR) AS value, count(*) AS n FROM ({fact_reviews_incremental}) AS t WHERE "review_id" IS NOT NULL GROUP BY "review_id" HAVING count(*) > 1
