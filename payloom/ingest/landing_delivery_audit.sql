SELECT source_system, delivery, min(arrived_at) AS arrived_at, sum(copies)::BIGINT AS received,
       sum(greatest(copies - 1, 0))::BIGINT AS redelivered,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict = 'malformed') AS malformed,
       count(*) FILTER (verdict = 'invalid') AS invalid
FROM ${judged_deliveries}
GROUP BY source_system, delivery
