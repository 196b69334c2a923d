-- All 37 declared tests with their failure counts.
WITH u AS ({check_unique}), a AS ({check_accepted_values}), r AS ({check_relationships}),
declared_unique AS (
    SELECT * FROM (VALUES ('raw_apps_catalog', 'appId'), ('dim_apps', 'app_key'), ('dim_apps', 'app_id'),
        ('dim_categories', 'category_key'), ('dim_categories', 'category_name'), ('dim_date', 'date_key'),
        ('fact_reviews', 'review_id')) AS t(table_name, column_name)
), declared_accepted AS (
    SELECT * FROM (VALUES ('dim_apps', 'is_paid'), ('dim_developers', 'is_current')) AS t(table_name, column_name)
), declared_relationships AS (
    SELECT * FROM (VALUES ('dim_apps', 'developer_key'), ('dim_apps', 'category_key'), ('fact_reviews', 'app_key'),
        ('fact_reviews', 'developer_key'), ('fact_reviews', 'date_key')) AS t(table_name, column_name)
), report AS (
    SELECT table_name, 'not_null' AS check_name, column_name, failures FROM ({check_not_null}) AS nn
    UNION ALL
    SELECT d.table_name, 'unique', d.column_name, (SELECT count(*) FROM u WHERE u.table_name = d.table_name AND u.column_name = d.column_name)
    FROM declared_unique AS d
    UNION ALL
    SELECT d.table_name, 'accepted_values', d.column_name, (SELECT count(*) FROM a WHERE a.table_name = d.table_name AND a.column_name = d.column_name)
    FROM declared_accepted AS d
    UNION ALL
    SELECT d.table_name, 'relationships', d.column_name, (SELECT coalesce(sum(n), 0) FROM r WHERE r.table_name = d.table_name AND r.column_name = d.column_name)
    FROM declared_relationships AS d
    UNION ALL
    SELECT 'fact_reviews', 'no_orphan_reviews', NULL, (SELECT count(*) FROM ({check_no_orphans}) AS o)
    UNION ALL
    SELECT 'fact_reviews', 'rating_distribution_sane', NULL, (SELECT count(*) FROM ({check_dominant_rating}) AS x)
    UNION ALL
    SELECT 'fact_reviews', 'no_data_loss', NULL, (SELECT count(*) FROM ({check_no_ghost_rows}) AS g)
)
SELECT table_name, check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM report
