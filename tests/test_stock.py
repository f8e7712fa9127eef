"""Order proposals and transfers against SQL, and transfers against handing over unit by unit."""

import random

import pytest

from shelfcast.plans import stock as P
from tests.conftest import data_root
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("job,sql", [(P.order_proposal, P.ORDER_PROPOSAL_SQL), (P.stock_transfer_plan, P.STOCK_TRANSFER_PLAN_SQL)], ids=["orders", "transfers"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    base = f"{data_root()}/{folder}"
    assert_same(job(spark, base), base, sql)


def test_transfers_unit_by_unit(spark):
    rng = random.Random(6)
    rows = [(f"p{p}", f"s{s:02}", *rng.choice([(rng.randint(0, 9), 0), (0, rng.randint(0, 9))])) for p in range(25) for s in range(rng.randint(1, 12))]
    want = {}
    for product in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == product]
        units = lambda i: [r[1] for r in sorted(own, key=lambda r: (-r[i], r[1])) for _ in range(r[i])]
        for sender, receiver in zip(units(2), units(3)):
            want[product, sender, receiver] = want.get((product, sender, receiver), 0) + 1
    found = P.plan_transfers(spark.createDataFrame(rows, "product_id string, store_id string, surplus int, need long")).collect()
    assert {tuple(r)[:3]: r.transfer_qty for r in found} == want
