WITH c AS (SELECT *, count(*) AS n FROM transfers GROUP BY ALL)
SELECT date, sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS repeated_rows,
       coalesce(sum(n) FILTER (WHERE digital_service_id IS NULL OR digital_service_name IS NULL), 0)::BIGINT AS null_app_rows,
       coalesce(sum(n) FILTER (WHERE digital_service_id IS NOT NULL AND digital_service_name IS NOT NULL
         AND (digital_service_id IN ('kik', 'kit', 'TIPC', 'other') OR digital_service_name IN ('Kinit', 'other', 'anonymous', 'TestApp'))), 0)::BIGINT AS blocklisted_rows,
       coalesce(sum(n) FILTER (WHERE date <> CAST(timezone('UTC', time) AS DATE)), 0)::BIGINT AS misdated_rows,
       coalesce(sum(n) FILTER (WHERE source = destination), 0)::BIGINT AS self_transfers,
       coalesce(sum(n) FILTER (WHERE tx_type IS NULL OR tx_type NOT IN ('spend', 'earn', 'p2p', 'create', 'other')), 0)::BIGINT AS unknown_type_rows
FROM c GROUP BY date
