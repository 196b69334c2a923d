-- Every developer version keyed by the MD5 of its name, open ends closed at 9999-12-31, current flag.
SELECT md5(developer_name) AS developer_key, developer_name, valid_from,
       coalesce(valid_to, TIMESTAMP '9999-12-31 00:00:00') AS valid_to, valid_to IS NULL AS is_current
FROM ({snapshot_developers}) AS h
