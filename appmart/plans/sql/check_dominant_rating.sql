-- A rating (NULL included) held by more than 95% of the facts, with its share at 1 decimal.
SELECT rating, n, round(share, 1) AS pct
FROM (
    SELECT rating, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM ({fact_reviews_incremental}) AS t) AS share
    FROM ({fact_reviews_incremental}) AS f GROUP BY rating
) AS s
WHERE share > 95
