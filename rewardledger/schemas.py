"""Declared schemas of every input and output table (all columns nullable)."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _F, _L, _TS = T.StringType(), T.DateType(), T.DoubleType(), T.LongType(), T.TimestampType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The ledger: one row per payment operation.
TRANSFERS = _struct(
    ("date", _D), ("source", _S), ("destination", _S), ("amount", _F), ("memo_text", _S),
    ("tx_hash", _S), ("memo_protocol", _S), ("digital_service_id", _S), ("tx_details", _S),
    ("time", _TS), ("digital_service_name", _S), ("business_unit", _S),
    ("app_wallet_sender", _S), ("app_wallet_recipient", _S), ("app_wallet_sender_2", _S),
    ("app_wallet_recipient_2", _S), ("tx_type", _S), ("user_wallet_id", _S),
)

DEVELOPER_WALLETS = _struct(
    ("digital_service_name", _S), ("wallet", _S), ("purpose", _S), ("digital_service_id", _S),
)

# Daily holding state; opening balances share this shape.
HOLDING = _struct(
    ("wallet", _S), ("date", _D), ("min_balance", _F), ("end_of_day_balance", _F),
    ("digital_service_name", _S), ("digital_service_id", _S),
)

TRACK_PROPORTIONS = _struct(
    ("day", _D), ("spend_proportion", _F), ("hold_proportion", _F), ("buy_proportion", _F),
)

CARRYOVER_ADDITIONS = _struct(("date", _D), ("amount", _F))

LEGACY_PAYOUTS = _struct(("digital_service_id", _S), ("amount", _F))

APP_DIRECTORY = _struct(("digital_service_id", _S), ("wallet", _S), ("contact", _S), ("email", _S))

PAYOUTS = _struct(
    ("digital_service_id", _S), ("digital_service_name", _S), ("spend_payout", _F),
    ("hold_payout", _F), ("buy_payout", _F), ("total_payout", _F), ("date", _D),
)

PAYOUT_DEDUCTIONS = _struct(("digital_service_id", _S), ("amount", _F))

SPENDER_BUCKETS = _struct(
    ("das", _L), ("s1_9", _L), ("s10_99", _L), ("s100_999", _L), ("s1000", _L),
    ("max_payout_feb_onwards", _L), ("max_payout_jan", _L), ("digital_service_id", _S),
    ("digital_service_name", _S), ("date", _D),
)

BUY_DEMAND = _struct(
    ("digital_service_id", _S), ("digital_service_name", _S), ("earn_minus_spends", _F),
    ("total_buy_demand_payouts", _F), ("min_balance", _F), ("buy_demand", _F), ("date", _D),
)

# Input tables by name, as stored in a tables folder (``<root>/<name>.parquet``).
INPUT_TABLES = {
    "transfers": TRANSFERS,
    "developer_wallets": DEVELOPER_WALLETS,
    "opening_balances": HOLDING,
    "track_proportions": TRACK_PROPORTIONS,
    "carryover_additions": CARRYOVER_ADDITIONS,
    "legacy_payouts": LEGACY_PAYOUTS,
    "app_directory": APP_DIRECTORY,
    "payout_history": PAYOUTS,
    "payout_deductions": PAYOUT_DEDUCTIONS,
}

# A loaded ledger: its rows, and the totals of each day by app and name.
LEDGER_TABLES = {
    "transfers": TRANSFERS,
    "app_days": _struct(("date", _D), ("digital_service_id", _S), ("digital_service_name", _S), ("net", _F), ("flows", T.BooleanType())),
}

# The five tables a settled day writes, with their schemas.
DAILY_TABLES = {
    "spender_buckets": SPENDER_BUCKETS,
    "holding": HOLDING,
    "buy_demand": BUY_DEMAND,
    "payouts_pre_cap": PAYOUTS,
    "payouts": PAYOUTS,
}
