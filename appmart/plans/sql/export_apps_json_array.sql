-- Written and read back, the JSON array files hold exactly the metadata records.
SELECT * FROM ({app_metadata}) AS m
