-- One row per envelope of every non-empty landed line.
SELECT file_name, line_no, CAST(envelope_no AS INTEGER) AS envelope_no, CAST(pieces AS INTEGER) AS pieces, landed_at, raw FROM envelopes
