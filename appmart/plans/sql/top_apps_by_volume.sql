-- The ten most-reviewed apps (ties by app id) with a 15-character label.
SELECT CAST(row_number() OVER (ORDER BY num_reviews DESC, app_id) AS INTEGER) AS rank, app_id,
       substring(split_part(title, ':', 1), 1, 15) AS label, num_reviews
FROM ({app_kpis}) AS k
ORDER BY num_reviews DESC, app_id
LIMIT 10
