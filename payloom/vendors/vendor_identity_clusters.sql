WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT source_system, vendor_id, source_system || ':' || vendor_id AS vendor, name_key
    FROM ${silver_with_name_keys}
    WHERE vendor_id IS NOT NULL
),
reach (source_system, vendor_id, other) AS (
    SELECT source_system, vendor_id, vendor FROM uses
    UNION
    SELECT reach.source_system, reach.vendor_id, namesake.vendor
    FROM reach
    JOIN uses ON uses.vendor = reach.other
    JOIN uses AS namesake ON namesake.name_key = uses.name_key AND uses.name_key != ''
)
SELECT source_system, vendor_id, min(other) AS firm_id, count(*) AS firm_size,
       count(DISTINCT split_part(other, ':', 1)) AS source_count
FROM reach
GROUP BY ALL
