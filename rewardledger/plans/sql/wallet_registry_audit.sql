SELECT wallet, count(*)::BIGINT AS registrations, count(DISTINCT digital_service_id)::BIGINT AS apps,
       coalesce(bool_or(purpose IN ('hold', 'kre')), false) AS tracked,
       coalesce(bool_or(lower(trim(purpose)) IN ('hold', 'kre') AND purpose NOT IN ('hold', 'kre')), false) AS near_tracked,
       bool_or(digital_service_name IS NULL OR digital_service_id IS NULL) AS missing_labels
FROM developer_wallets WHERE wallet IS NOT NULL GROUP BY wallet
