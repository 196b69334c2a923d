-- Per current developer: apps, facts and the rounded mean rating of those facts.
WITH cur AS (SELECT developer_key, developer_name FROM ({dim_developers}) AS d WHERE is_current),
apps AS (SELECT developer_key, count(*) AS n FROM ({dim_apps}) AS a GROUP BY developer_key),
facts AS (SELECT developer_key, count(*) AS n, avg(rating) AS m FROM ({fact_reviews_incremental}) AS f GROUP BY developer_key)
SELECT cur.developer_key, cur.developer_name, coalesce(apps.n, 0) AS n_apps, coalesce(facts.n, 0) AS n_reviews,
       round_even(facts.m * 100, 0) / 100 AS avg_rating
FROM cur LEFT JOIN apps ON cur.developer_key = apps.developer_key
         LEFT JOIN facts ON cur.developer_key = facts.developer_key
