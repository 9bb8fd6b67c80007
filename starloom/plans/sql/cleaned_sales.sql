-- The trimmed raw table with its usable dates parsed.
SELECT
    *,
    CASE WHEN regexp_full_match(sale_date, '\d\d?/\d\d?/\d{4}')
            AND NOT ends_with(sale_date, '0000')
        THEN try_strptime(sale_date, '%m/%d/%Y')::DATE
    END AS sale_date_parsed,
    CASE WHEN regexp_full_match(product_release_date, '\d\d?/\d\d?/\d{4}')
            AND NOT ends_with(product_release_date, '0000')
        THEN try_strptime(product_release_date, '%m/%d/%Y')::DATE
    END AS release_date_parsed,
    CASE WHEN regexp_full_match(product_expiry_date, '\d\d?/\d\d?/\d{4}')
            AND NOT ends_with(product_expiry_date, '0000')
        THEN try_strptime(product_expiry_date, '%m/%d/%Y')::DATE
    END AS expiry_date_parsed
FROM ${trimmed_sales}
