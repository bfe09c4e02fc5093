-- Row count of each throughput delivery against the history record with the greatest
-- seq among records of the same source retrieved strictly earlier.
WITH history AS (
    SELECT seq, json_extract_string(line, '$.source_name') AS source_name,
           TRY_CAST(json_extract_string(line, '$.retrieved_at') AS TIMESTAMPTZ) AS retrieved_at,
           CAST(json_extract_string(line, '$.total_rows') AS BIGINT) AS total_rows
    FROM count_history
    WHERE json_valid(line)
      AND json_type(json_extract(line, '$')) = 'OBJECT'
      AND json_type(json_extract(line, '$.source_name')) = 'VARCHAR'
      AND (json_type(json_extract(line, '$.total_rows')) IN ('UBIGINT', 'BIGINT')
           OR (json_type(json_extract(line, '$.total_rows')) = 'VARCHAR'
               AND regexp_full_match(json_extract_string(line, '$.total_rows'), '[0-9]+')))
),
counts AS (
    SELECT delivery_id, count(*) AS n FROM throughput_raw GROUP BY delivery_id
),
d AS (
    SELECT d.delivery_id, d.source_name, d.retrieved_at,
           CASE WHEN d.byte_size IS NULL OR d.header IS NULL THEN 0 ELSE coalesce(c.n, 0) END AS total_rows
    FROM deliveries AS d LEFT JOIN counts AS c USING (delivery_id)
    WHERE d.file_kind = 'throughput_csv'
),
prior AS (
    SELECT d.delivery_id, h.total_rows AS prior_rows,
           row_number() OVER (PARTITION BY d.delivery_id ORDER BY h.seq DESC) AS rn
    FROM d JOIN history AS h ON h.source_name = d.source_name AND h.retrieved_at < d.retrieved_at
)
SELECT d.delivery_id, d.source_name, CAST(d.total_rows AS BIGINT) AS total_rows, p.prior_rows,
       coalesce(p.prior_rows IS NOT NULL AND d.total_rows < p.prior_rows, false) AS decreased
FROM d LEFT JOIN (SELECT * FROM prior WHERE rn = 1) AS p USING (delivery_id)
