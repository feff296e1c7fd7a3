"""Properties of the allocation rules over generated claims (hypothesis)."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from rewardledger import schemas
from rewardledger.operators import allocation
from rewardledger.policy import DEFAULT_POLICY as P

DAY = dt.date(2020, 2, 3)
money = st.floats(min_value=0, max_value=1e9, allow_nan=False, allow_infinity=False)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(claims=st.lists(money, min_size=1, max_size=8), cap=money)
def test_pro_rata_never_exceeds_cap_nor_claim(spark, claims, cap):
    df = spark.createDataFrame([(DAY, f"a{i}", c) for i, c in enumerate(claims)],
                               "date date, digital_service_id string, claim double")
    budgets = spark.createDataFrame([(DAY, cap, cap, cap)], "date date, spend_max_payout double, "
                                                            "hold_max_payout double, buy_max_payout double")
    pays = [r["spend_payout"] for r in allocation.allocate(df, budgets, "spend").collect()]
    assert sum(pays) <= min(cap, sum(claims)) * (1 + 1e-9) + 1e-6
    assert sum(pays) <= sum(claims) * (1 + 1e-9) + 1e-6
    if sum(claims) <= cap:
        assert sorted(pays) == sorted(claims)


@SETTINGS
@given(pays=st.lists(money, min_size=1, max_size=8))
@example(pays=[67108863.0, 1.1])
@example(pays=[1e9, 1e-6])
def test_share_cap_keeps_total_and_ceiling(spark, pays):
    rows = [(f"a{i}", f"a{i}", p, 0.0, 0.0, p, DAY) for i, p in enumerate(pays)]
    out = [r["spend_payout"] for r in
           allocation.cap_dominant_share(spark.createDataFrame(rows, schemas.PAYOUTS), P).collect()]
    total, top = sum(pays), max(pays)
    if total > 0 and top < total:
        assert sum(out) == pytest.approx(total, rel=1e-9, abs=1e-6)
    assert max(out) <= 2 / 3 * total * (1 + 1e-9) + 1e-6
    assert all(o >= -1e-6 for o in out)
