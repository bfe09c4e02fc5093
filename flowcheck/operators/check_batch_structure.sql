-- Structural errors of throughput deliveries: missing or unreadable file, repeated
-- or missing header names (after one leading byte-order mark), no data rows.
WITH counts AS (
    SELECT delivery_id, count(*) AS n FROM throughput_raw GROUP BY delivery_id
),
d AS (
    SELECT d.delivery_id, d.byte_size, d.header, coalesce(s.has_volume_split, false) AS split, coalesce(c.n, 0) AS n,
           list_transform(d.header, lambda x, i: CASE WHEN i = 1 THEN regexp_replace(x, '^' || chr(65279), '') ELSE x END) AS nm
    FROM deliveries AS d
    LEFT JOIN pipeline_sources AS s USING (source_name)
    LEFT JOIN counts AS c USING (delivery_id)
    WHERE d.file_kind = 'throughput_csv'
),
checked AS (
    SELECT *,
           list_sort(list_distinct(list_filter(nm, lambda x: len(list_filter(nm, lambda y: y = x)) > 1))) AS repeated,
           list_sort(list_filter(
               CASE WHEN split THEN ['Date', 'Month', 'Year', 'Company', 'Pipeline', 'Key Point', 'Latitude', 'Longitude',
                                     'Direction Of Flow', 'Trade Type', 'Product', 'Throughput (1000 m3/d)',
                                     'Committed Volumes (1000 m3/d)', 'Uncommitted Volumes (1000 m3/d)',
                                     'Nameplate Capacity (1000 m3/d)', 'Available Capacity (1000 m3/d)', 'Reason For Variance']
                    ELSE ['Date', 'Month', 'Year', 'Company', 'Pipeline', 'Key Point', 'Latitude', 'Longitude',
                          'Direction Of Flow', 'Trade Type', 'Product', 'Throughput (1000 m3/d)',
                          'Nameplate Capacity (1000 m3/d)', 'Available Capacity (1000 m3/d)', 'Reason For Variance'] END,
               lambda r: NOT list_contains(nm, r))) AS missing
    FROM d
)
SELECT delivery_id, 'file_missing' AS rule, CAST(NULL AS VARCHAR) AS detail FROM checked WHERE byte_size IS NULL
UNION ALL
SELECT delivery_id, 'file_unreadable', NULL FROM checked WHERE byte_size IS NOT NULL AND header IS NULL
UNION ALL
SELECT delivery_id, 'duplicate_headers', array_to_string(repeated, ', ')
FROM checked WHERE byte_size IS NOT NULL AND header IS NOT NULL AND len(repeated) > 0
UNION ALL
SELECT delivery_id, 'missing_headers', array_to_string(missing, ', ')
FROM checked WHERE byte_size IS NOT NULL AND header IS NOT NULL AND len(missing) > 0
UNION ALL
SELECT delivery_id, 'empty_file', NULL FROM checked WHERE byte_size IS NOT NULL AND header IS NOT NULL AND n = 0
