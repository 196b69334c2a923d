-- The landing catalogue after loading the latest scrape run.
SELECT * FROM ({landing_catalog}) AS c
