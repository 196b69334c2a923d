-- Landing table after the review files: every record with its file time, file name and line.
SELECT app_id, reviewId, userName, score, content, thumbsUpCount, "at",
       file_time AS _loaded_at, source_file AS _source_file, line_no AS _line_no
FROM review_records
