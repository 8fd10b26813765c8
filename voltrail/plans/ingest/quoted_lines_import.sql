WITH
texts AS (
    SELECT file_id, line_text AS text
    FROM quoted_lines
    WHERE NOT regexp_full_match(line_text, '[ \t]*')
),
-- include decoded
SELECT file_id, decodable, device_id, event_time, voltage, current_amps, temperature,
       state_of_charge, power_output, frequency, status, alerts
FROM decoded
