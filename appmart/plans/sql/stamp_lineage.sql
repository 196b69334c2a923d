-- Review records stamped with one load time (the latest file time) and their file's base name.
SELECT source_file, line_no, app_id, reviewId, userName, score, content, thumbsUpCount, "at",
       (SELECT max(file_time) FROM review_records) AS _loaded_at,
       regexp_extract(source_file, '[^/]*$') AS _source_file
FROM review_records
