SELECT date, digital_service_id, count(*)::BIGINT AS transfers,
       count(DISTINCT user_wallet_id)::BIGINT AS users,
       coalesce(sum(amount) FILTER (WHERE tx_type = 'spend'), 0.0) AS spend_amount,
       coalesce(sum(amount) FILTER (WHERE tx_type = 'earn'), 0.0) AS earn_amount,
       coalesce(sum(amount) FILTER (WHERE tx_type = 'p2p'), 0.0) AS p2p_amount,
       coalesce(sum(amount) FILTER (WHERE tx_type = 'other'), 0.0) AS other_amount,
       count(*) FILTER (WHERE tx_type = 'create')::BIGINT AS creates
FROM transfers WHERE digital_service_id IS NOT NULL GROUP BY ALL
