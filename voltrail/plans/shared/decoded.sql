-- The typed reading in each row of "texts". The payload is null unless the text is a JSON object.
payloads AS (
    SELECT *, if(regexp_matches(text, '^\s*\{') AND json_valid(text), text, NULL) AS payload
    FROM texts
),
numbers AS (
    SELECT *,
           list_transform(
               json_extract_string(payload, [
                   'voltage', 'current', 'temperature', 'state_of_charge', 'power_output',
                   'frequency'
               ]),
               lambda token: CASE
                   WHEN regexp_full_match(token, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                        AND isfinite(try_cast(token AS DOUBLE))
                   THEN try_cast(token AS DOUBLE)
               END
           ) AS measures
    FROM payloads
),
decoded AS (
    SELECT * EXCLUDE (measures),
           payload IS NOT NULL AS decodable,
           payload ->> 'device_id' AS device_id,
           CASE
               WHEN regexp_full_match(
                   payload ->> 'timestamp',
                   '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
               )
               THEN make_timestamp(epoch_us(try_cast(payload ->> 'timestamp' AS TIMESTAMPTZ)))
           END AS event_time,
           measures[1] AS voltage,
           measures[2] AS current_amps,
           measures[3] AS temperature,
           measures[4] AS state_of_charge,
           measures[5] AS power_output,
           measures[6] AS frequency,
           payload ->> 'status' AS status,
           json_extract_string(payload, '$.alerts[*]')
               || if(json_type(payload, '$.alert') = 'VARCHAR', [payload ->> 'alert'], []) AS alerts
    FROM numbers
)
