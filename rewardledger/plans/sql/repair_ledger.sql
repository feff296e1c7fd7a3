WITH ids AS (
    SELECT wallet, digital_service_id AS id FROM developer_wallets WHERE wallet IS NOT NULL AND digital_service_id IS NOT NULL
), kept AS (
    SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM transfers)
), found AS (
    SELECT n, min(id) AS id FROM kept JOIN ids ON wallet = source OR wallet = destination GROUP BY n HAVING count(DISTINCT id) = 1
), names AS (
    SELECT digital_service_id AS id, min(digital_service_name) AS name FROM developer_wallets
    WHERE digital_service_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT digital_service_name) = 1
), labelled AS (
    SELECT kept.* REPLACE (coalesce(digital_service_id, id) AS digital_service_id) FROM kept LEFT JOIN found USING (n)
)
SELECT labelled.* EXCLUDE (n) REPLACE (
    CAST(epoch_ms(CAST(floor(epoch_us(time) / 86400000000.0) AS BIGINT) * 86400000) AS DATE) AS date,
    coalesce(digital_service_name, name) AS digital_service_name)
FROM labelled LEFT JOIN names ON names.id = labelled.digital_service_id
