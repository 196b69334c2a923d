-- Metadata fields of every fetched catalogue record, the update stamp NULL when empty or 0.
SELECT source_file, record_no, appId, title, developer, score, ratings, installs, genre, price, description,
       CASE WHEN updated IS NULL OR updated IN ('', '0') THEN NULL ELSE updated END AS updated, version
FROM app_records
WHERE coalesce(appId, title, developer, score, ratings, installs, genre, price, description, updated, version) IS NOT NULL
