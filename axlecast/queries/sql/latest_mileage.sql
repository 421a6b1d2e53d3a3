-- Each wagon's newest known reading.
SELECT wagnum, repdate, seq, ost_prob, count(*) OVER (PARTITION BY wagnum) AS reading_count
FROM $known_readings
QUALIFY row_number() OVER (PARTITION BY wagnum ORDER BY repdate DESC, seq DESC) = 1
