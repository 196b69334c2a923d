-- Distinct app ids among hits ranked 20 or better: number of terms and best rank.
SELECT app_id, count(DISTINCT term) AS n_terms, CAST(min(hit_rank) AS INTEGER) AS best_rank
FROM search_hits
WHERE hit_rank <= 20
GROUP BY app_id
