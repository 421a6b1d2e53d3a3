-- Each wagon's last-arrived attributes.
SELECT * EXCLUDE (batch), count(*) OVER (PARTITION BY wagnum) AS versions
FROM $param_versions
QUALIFY seq = max(seq) OVER (PARTITION BY wagnum)
