-- uses: stored
SELECT * FROM stored
WHERE day_bucket IN (SELECT (DATE '2024-02-22' + range::INT)::VARCHAR FROM range(31))
