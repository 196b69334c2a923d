-- Review pages with every nested review time rewritten as ISO-8601 text, fraction only when non-zero.
SELECT page_id, app_id, fetched_at,
       list_transform(reviews, lambda r: CASE WHEN r IS NULL THEN NULL ELSE struct_pack(
           reviewId := r.reviewId, userName := r.userName, score := r.score, content := r.content,
           thumbsUpCount := r.thumbsUpCount,
           "at" := strftime(r."at", '%Y-%m-%dT%H:%M:%S')
               || CASE WHEN microsecond(r."at") % 1000000 <> 0
                       THEN '.' || lpad(CAST(microsecond(r."at") % 1000000 AS VARCHAR), 6, '0') ELSE '' END,
           replyContent := r.replyContent,
           repliedAt := strftime(r.repliedAt, '%Y-%m-%dT%H:%M:%S')
               || CASE WHEN microsecond(r.repliedAt) % 1000000 <> 0
                       THEN '.' || lpad(CAST(microsecond(r.repliedAt) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
       ) END) AS reviews
FROM review_pages
