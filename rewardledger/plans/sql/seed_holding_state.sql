SELECT * FROM opening_balances
