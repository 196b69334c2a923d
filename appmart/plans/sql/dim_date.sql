-- Calendar days 2019-01-01 to 2027-12-31 with their YYYYMMDD key and YYYY-MM month.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date, strftime(d, '%Y-%m') AS year_month
FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2028-01-01', INTERVAL 1 DAY) AS t(d)
