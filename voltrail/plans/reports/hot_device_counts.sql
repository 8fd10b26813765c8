WITH
-- include decoded_messages
SELECT device_id,
       count(*) FILTER (temperature > 35) AS hot_count,
       count(*) AS message_count,
       max(temperature) AS max_temperature
FROM decoded
WHERE decodable
GROUP BY device_id
HAVING hot_count > 0
