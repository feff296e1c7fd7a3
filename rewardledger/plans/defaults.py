"""Default run parameters of the packaged jobs.

The packaged ledger covers the first quarter of 2020, and final payouts are
stored for January. These defaults name that layout once; every job also takes
them as arguments.
"""

from __future__ import annotations

import datetime as dt

# First and last booking day of the ledger the jobs run over.
LEDGER_FIRST_DAY = dt.date(2020, 1, 1)
LEDGER_LAST_DAY = dt.date(2020, 3, 31)
# Last day whose final payouts are already stored (the payout history).
SETTLED_THROUGH = dt.date(2020, 1, 31)
# First day without stored payouts: the default day to settle and start of the replay.
FIRST_UNSETTLED_DAY = SETTLED_THROUGH + dt.timedelta(days=1)
# Weekly report run date: the latest Sunday whose report week lies within stored payouts.
WEEKLY_REPORT_DAY = dt.date(2020, 2, 9)
# A settled day used by the default correction rerun.
RERUN_DAY = dt.date(2020, 1, 20)
# Payment batch defaults: the paying account and its current sequence number.
PAYOUT_SOURCE_WALLET = "GPAYOUTSOURCE"
ACCOUNT_SEQUENCE = 7
