-- Typed trades from landed records, written for DuckDB as an independent
-- statement of the parsing rules: split back-to-back envelopes, parse each,
-- keep those with a convertible id, a numeric trade time and a price.
envelopes AS (
    SELECT file_name, line_no, landed_at,
           unnest(parts) AS raw,
           unnest(generate_series(1, len(parts))) AS envelope_no,
           len(parts) AS pieces
    FROM (
        SELECT file_name, line_no, landed_at,
               string_split(replace(record, '}{"trade"', '}' || chr(1) || '{"trade"'), chr(1)) AS parts
        FROM trade_records
        WHERE record IS NOT NULL AND record <> ''
    )
),
parsed AS (
    SELECT *, CASE WHEN json_valid(raw) THEN raw::JSON END AS j FROM envelopes
),
fields AS (
    SELECT file_name, line_no, CAST(envelope_no AS INTEGER) AS envelope_no, landed_at, raw, j,
           json_extract_string(j, '$.trade.s') AS symbol,
           TRY_CAST(json_extract_string(j, '$.trade.t') AS BIGINT) AS trade_id,
           CASE WHEN json_type(j, '$.trade.T') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(json_extract_string(j, '$.trade.T') AS BIGINT) END AS trade_time_ms,
           TRY_CAST(json_extract_string(j, '$.trade.E') AS BIGINT) AS event_time_ms,
           json_extract_string(j, '$.trade.e') AS event_type,
           TRY_CAST(json_extract_string(j, '$.trade.p') AS DOUBLE) AS price,
           TRY_CAST(json_extract_string(j, '$.trade.q') AS DOUBLE) AS quantity,
           TRY_CAST(json_extract_string(j, '$.trade.b') AS BIGINT) AS buyer_order_id,
           TRY_CAST(json_extract_string(j, '$.trade.a') AS BIGINT) AS seller_order_id,
           TRY_CAST(json_extract_string(j, '$.trade.m') AS BOOLEAN) AS market_maker,
           coalesce(json_type(j, '$.trade') = 'OBJECT', false) AS is_object
    FROM parsed
),
trades AS (
    SELECT file_name, line_no, envelope_no, landed_at, symbol, trade_id,
           make_timestamp(((trade_time_ms + 500) // 1000) * 1000000) AS trade_time,
           trade_time_ms,
           CAST(make_timestamp(((trade_time_ms + 500) // 1000) * 1000000) AS DATE) AS trade_date,
           make_timestamp(((event_time_ms + 500) // 1000) * 1000000) AS event_time,
           event_type, price, quantity, price * quantity AS dollar,
           buyer_order_id, seller_order_id, market_maker
    FROM fields
    WHERE trade_id IS NOT NULL AND trade_time_ms IS NOT NULL AND price IS NOT NULL
)
