WITH
-- include declared
SELECT * EXCLUDE (alerts)
FROM declared
