-- Flattened review pages as review file text: numbers as decimal text, times as ISO text.
SELECT page_id, pos, app_id, reviewId, userName, CAST(score AS VARCHAR) AS score, content,
       CAST(thumbsUpCount AS VARCHAR) AS thumbsUpCount,
       strftime("at", '%Y-%m-%dT%H:%M:%S')
           || CASE WHEN microsecond("at") % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond("at") % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS "at",
       replyContent,
       strftime(repliedAt, '%Y-%m-%dT%H:%M:%S')
           || CASE WHEN microsecond(repliedAt) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(repliedAt) % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS repliedAt
FROM ({flatten_review_pages}) AS f
