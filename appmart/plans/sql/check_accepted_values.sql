-- Flag values other than true and false.
SELECT 'dim_apps' AS table_name, 'is_paid' AS column_name, lower(CAST("is_paid" AS VARCHAR)) AS value, count(*) AS n FROM ({dim_apps}) AS t WHERE "is_paid" IS NOT NULL AND lower(CAST("is_paid" AS VARCHAR)) NOT IN ('true', 'false') GROUP BY 1, 2, 3
UNION ALL
SELECT 'dim_developers' AS table_name, 'is_current' AS column_name, lower(CAST("is_current" AS VARCHAR)) AS value, count(*) AS n FROM ({dim_developers}) AS t WHERE "is_current" IS NOT NULL AND lower(CAST("is_current" AS VARCHAR)) NOT IN ('true', 'false') GROUP BY 1, 2, 3
