-- Price text of every catalogue record: digits and dots as a decimal (else 0.0) and the paid flag.
SELECT source_file, record_no, price_text, price, price > 0 AS is_paid
FROM (
    SELECT source_file, record_no, price AS price_text,
           CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]+(\.[0-9]*)?|\.[0-9]+')
                THEN try_cast(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) ELSE 0.0 END AS price
    FROM app_records
) AS p
