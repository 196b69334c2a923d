-- One row when the fact holds more distinct review ids than staging.
SELECT * FROM (
    SELECT (SELECT count(DISTINCT review_id) FROM ({fact_reviews_incremental}) AS f) AS fact_count,
           (SELECT count(DISTINCT review_id) FROM ({stg_reviews}) AS s) AS staging_count
) AS c WHERE fact_count > staging_count
