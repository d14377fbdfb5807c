SELECT source_system, vendor_id, vendor_name,
       CASE WHEN regexp_matches(vendor_name, '\x{FFFD}') THEN 'REPLACED'
            WHEN regexp_matches(vendor_name, '[\x{C2}\x{C3}][\x{80}-\x{BF}]') THEN 'DOUBLE_ENCODED'
            WHEN regexp_matches(vendor_name, '[\x{300}-\x{36F}]') THEN 'DECOMPOSED'
            ELSE 'SOUND'
       END AS finding,
       count(*) AS row_count
FROM ${silver_ap_invoices}
WHERE strlen(vendor_name) > length(vendor_name)
GROUP BY ALL
