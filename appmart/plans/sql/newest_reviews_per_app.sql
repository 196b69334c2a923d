-- Latest fetched copy of each (app, review), then the 50 newest reviews per app.
WITH flat AS ({flatten_review_pages}),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY app_id, reviewId ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM flat WHERE reviewId IS NOT NULL
    ) AS t WHERE rn = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY "at" DESC NULLS LAST, reviewId ASC) AS rank_no
    FROM latest
)
SELECT app_id, reviewId, CAST(rank_no AS INTEGER) AS rank, userName, score, content, thumbsUpCount, "at", fetched_at
FROM ranked WHERE rank_no <= 50
