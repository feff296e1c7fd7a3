SELECT DISTINCT wallet FROM developer_wallets WHERE wallet IS NOT NULL AND purpose IN ('hold', 'kre')
