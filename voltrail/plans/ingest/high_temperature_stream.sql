WITH
-- include declared
SELECT *
FROM declared
WHERE temperature > 35
