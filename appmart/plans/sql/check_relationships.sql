-- Non-NULL foreign-key values without a parent row, with their child row counts.
SELECT 'dim_apps' AS table_name, 'developer_key' AS column_name, CAST(t."developer_key" AS VARCHAR) AS value, count(*) AS n FROM ({dim_apps}) AS t WHERE t."developer_key" IS NOT NULL AND t."developer_key" NOT IN (SELECT "developer_key" FROM ({dim_developers}) AS p WHERE "developer_key" IS NOT NULL) GROUP BY t."developer_key"
UNION ALL
SELECT 'dim_apps' AS table_name, 'category_key' AS column_name, CAST(t."category_key" AS VARCHAR) AS value, count(*) AS n FROM ({dim_apps}) AS t WHERE t."category_key" IS NOT NULL AND t."category_key" NOT IN (SELECT "category_key" FROM ({dim_categories}) AS p WHERE "category_key" IS NOT NULL) GROUP BY t."category_key"
UNION ALL
SELECT 'fact_reviews' AS table_name, 'app_key' AS column_name, CAST(t."app_key" AS VARCHAR) AS value, count(*) AS n FROM ({fact_reviews_incremental}) AS t WHERE t."app_key" IS NOT NULL AND t."app_key" NOT IN (SELECT "app_key" FROM ({dim_apps}) AS p WHERE "app_key" IS NOT NULL) GROUP BY t."app_key"
UNION ALL
SELECT 'fact_reviews' AS table_name, 'developer_key' AS column_name, CAST(t."developer_key" AS VARCHAR) AS value, count(*) AS n FROM ({fact_reviews_incremental}) AS t WHERE t."developer_key" IS NOT NULL AND t."developer_key" NOT IN (SELECT "developer_key" FROM ({dim_developers}) AS p WHERE "developer_key" IS NOT NULL) GROUP BY t."developer_key"
UNION ALL
SELECT 'fact_reviews' AS table_name, 'date_key' AS column_name, CAST(t."date_key" AS VARCHAR) AS value, count(*) AS n FROM ({fact_reviews_incremental}) AS t WHERE t."date_key" IS NOT NULL AND t."date_key" NOT IN (SELECT "date_key" FROM ({dim_date}) AS p WHERE "date_key" IS NOT NULL) GROUP BY t."date_key"
