-- Landed lines and envelopes that yield no trade, with the reason.
SELECT file_name, line_no, CAST(NULL AS INTEGER) AS envelope_no, landed_at, 'empty' AS reason, CAST(NULL AS VARCHAR) AS raw
FROM trade_records WHERE record IS NULL OR record = ''
UNION ALL
SELECT file_name, line_no, envelope_no, landed_at,
       CASE WHEN j IS NULL OR NOT is_object THEN 'not_json'
            WHEN trade_id IS NULL THEN 'missing_id'
            WHEN trade_time_ms IS NULL THEN 'missing_time'
            ELSE 'missing_price' END AS reason,
       raw
FROM fields
WHERE trade_id IS NULL OR trade_time_ms IS NULL OR price IS NULL
