"""Cheap estimates for dashboards over long ranges: mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): sketches are
built per (day, app) with map-side partial aggregation, can be stored, and
are merged for longer ranges with ``hll_union_agg`` instead of rescanning.
Small counts are held exactly by the sketch's list mode, and estimates are
rounded to whole counts. Quantiles use Spark's mergeable approximate
percentile summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.functions.columns import APP_ID
from rewardledger.operators.eligibility import exclude_apps
from rewardledger.operators.spend import SPEND_TYPES
from rewardledger.policy import Policy

# log2 of the sketch size; 2^12 buckets give about 1.6% relative standard error.
SKETCH_LG_K = 12
# Rank accuracy of the approximate quantiles (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_active_spenders(ledger: DataFrame, policy: Policy, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated daily active spenders per app, sketched straight from the ledger rows.

    Sending wallets are neither grouped nor shuffled. A missing wallet counts as one spender.
    """
    spent = exclude_apps(ledger, policy).where(F.col("tx_type").isin(*SPEND_TYPES))
    sketch = F.hll_sketch_agg(F.coalesce("source", F.lit("\0")), lg_k)
    return spent.groupBy("date", APP_ID).agg(F.round(F.hll_sketch_estimate(sketch)).cast("double").alias("das_estimate"))


def approx_app_users(ledger: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users per app over the whole ledger, from daily sketches."""
    daily = (ledger.where(F.col(APP_ID).isNotNull())
             .groupBy("date", APP_ID).agg(F.hll_sketch_agg("user_wallet_id", lg_k).alias("sketch")))
    return daily.groupBy(APP_ID).agg(
        F.round(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).cast("double").alias("users_estimate"))


def approx_spender_quantiles(totals: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of spenders' daily totals per app."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return totals.groupBy(APP_ID).agg(F.count(F.lit(1)).alias("spenders"), q.alias("_q")).select(
        APP_ID, "spenders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
