SELECT date, digital_service_id, digital_service_name,
       CASE WHEN tx_type = 'spend' THEN destination ELSE source END AS wallet,
       CASE WHEN tx_type = 'spend' THEN -amount ELSE amount END AS amount
FROM transfers WHERE tx_type IN ('earn', 'create', 'spend')
