-- Clean reviews per observed score.
SELECT score, count(*) AS n FROM ({clean_reviews}) AS c GROUP BY score
