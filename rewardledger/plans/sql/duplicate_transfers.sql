WITH copies AS (SELECT *, count(*) AS copies FROM transfers GROUP BY ALL)
SELECT date, time, tx_hash, source, destination, amount, copies::BIGINT AS copies
FROM copies WHERE copies > 1
