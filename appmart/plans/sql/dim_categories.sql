-- Distinct non-NULL staged category names keyed by their MD5.
SELECT md5(category_name) AS category_key, category_name
FROM (SELECT DISTINCT category_name FROM ({stg_apps}) AS s WHERE category_name IS NOT NULL) AS c
