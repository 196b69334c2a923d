-- Landing catalogue: metadata of the latest run's fetched records, stamped with the run time.
SELECT appId, title, developer, score, ratings, installs, genre, price, description,
       CASE WHEN updated IS NULL OR updated IN ('', '0') THEN NULL ELSE updated END AS updated, version,
       scraped_at AS _loaded_at, source_file AS _source_file, record_no AS _seq
FROM app_records
WHERE scraped_at = (SELECT max(scraped_at) FROM app_records)
  AND coalesce(appId, title, developer, score, ratings, installs, genre, price, description, updated, version) IS NOT NULL
