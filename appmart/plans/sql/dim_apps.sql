-- Staged apps with MD5 keys and the keys of their current developer and their category.
SELECT md5(s.app_id) AS app_key, s.app_id, s.app_name,
       CASE WHEN d.developer_name IS NOT NULL THEN md5(s.developer_name) END AS developer_key,
       CASE WHEN s.category_name IS NOT NULL THEN md5(s.category_name) END AS category_key,
       s.price, s.is_paid, s.installs, s.catalog_rating, s.ratings_count, s._loaded_at AS updated_at
FROM ({stg_apps}) AS s
LEFT JOIN (SELECT developer_name FROM ({snapshot_developers}) AS h WHERE valid_to IS NULL) AS d
       ON s.developer_name = d.developer_name
