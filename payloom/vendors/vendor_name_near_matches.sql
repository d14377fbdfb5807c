WITH name_keys AS MATERIALIZED (
    SELECT DISTINCT name_key FROM ${silver_with_name_keys} WHERE length(name_key) >= 8
),
pairs AS (
    -- DuckDB counts edits in bytes, so a pair's letters beyond ASCII are swapped for unused ASCII signs.
    SELECT a.name_key AS name_key_a, b.name_key AS name_key_b,
           array_to_string(list_distinct(regexp_extract_all(a.name_key || b.name_key, '[^a-z0-9]')), '') AS wide,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ!#%&()*+,-./:;<=>?@[]^_{|}~' AS narrow
    FROM name_keys AS a
    JOIN name_keys AS b ON a.name_key < b.name_key AND abs(length(a.name_key) - length(b.name_key)) <= 2
)
SELECT name_key_a, name_key_b,
       levenshtein(translate(name_key_a, coalesce(wide, ''), narrow),
                   translate(name_key_b, coalesce(wide, ''), narrow))::INT AS edit_distance
FROM pairs
WHERE edit_distance <= 2
