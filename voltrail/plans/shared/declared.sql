-- include decoded_messages
,
-- Each message under the declared schema, in which only an unquoted number is a measure.
floats AS (
    SELECT payload,
           list_transform(
               json_extract(payload, [
                   'voltage', 'current', 'temperature', 'state_of_charge', 'power_output',
                   'frequency'
               ]),
               lambda token: try_cast(token::VARCHAR AS FLOAT)
           ) AS measures
    FROM payloads
),
declared AS (
    SELECT payload ->> 'device_id' AS device_id,
           payload ->> 'timestamp' AS "timestamp",
           measures[1] AS voltage,
           measures[2] AS "current",
           measures[3] AS temperature,
           measures[4] AS state_of_charge,
           measures[5] AS power_output,
           measures[6] AS frequency,
           payload ->> 'status' AS status,
           payload ->> 'alerts' AS alerts
    FROM floats
)
