-- Last appended retrieval-ledger row per exact (source_name, raw_filename).
SELECT source_name, raw_filename, seq, date_retrieved_utc, run_id, run_type
FROM (
    SELECT *, row_number() OVER (PARTITION BY source_name, raw_filename ORDER BY seq DESC) AS rn
    FROM retrievals
) AS ranked
WHERE rn = 1
