-- One row per element of every page's review list, with its 1-based position.
SELECT p.page_id, CAST(e.pos AS INTEGER) AS pos, p.app_id, p.fetched_at,
       e.r.reviewId, e.r.userName, e.r.score, e.r.content, e.r.thumbsUpCount, e.r."at", e.r.replyContent, e.r.repliedAt
FROM review_pages AS p,
     (SELECT unnest(p.reviews) AS r, unnest(generate_series(1, len(p.reviews))) AS pos) AS e
