-- Each distinct row once.
SELECT DISTINCT * FROM records
