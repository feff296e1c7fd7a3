tracked AS (
  SELECT DISTINCT wallet FROM developer_wallets
  WHERE wallet IS NOT NULL AND purpose IN ('hold', 'kre')
),
legs AS (
  SELECT t.date, t.source AS wallet, t.time, t.tx_hash, -t.amount AS amount
  FROM transfers t JOIN tracked w ON t.source = w.wallet
  UNION ALL
  SELECT t.date, t.destination AS wallet, t.time, t.tx_hash, t.amount
  FROM transfers t JOIN tracked w ON t.destination = w.wallet
),
steps AS (
  SELECT wallet, date, time, tx_hash, sum(amount) AS amount FROM legs GROUP BY ALL
),
running AS (
  SELECT *, sum(amount) OVER (PARTITION BY wallet, date ORDER BY time, tx_hash
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM steps
),
wallet_day AS (
  SELECT wallet, date, min(balance) AS low, sum(amount) AS net FROM running GROUP BY wallet, date
),
roll AS (
  WITH RECURSIVE r(wallet, date, min_balance, end_of_day_balance, digital_service_name, digital_service_id) AS (
    SELECT wallet, date, min_balance, end_of_day_balance, digital_service_name, digital_service_id
    FROM opening_balances WHERE date = DATE '2019-12-31'
    UNION ALL
    SELECT r.wallet, (r.date + INTERVAL 1 DAY)::DATE,
           r.end_of_day_balance + least(0.0, coalesce(c.low, 0.0)),
           r.end_of_day_balance + coalesce(c.net, 0.0),
           r.digital_service_name, r.digital_service_id
    FROM r LEFT JOIN wallet_day c ON c.wallet = r.wallet AND c.date = (r.date + INTERVAL 1 DAY)::DATE
    WHERE r.date < DATE '2020-03-31'
  )
  SELECT * FROM r WHERE date >= DATE '2020-01-01'
),
