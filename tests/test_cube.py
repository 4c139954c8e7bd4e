"""The sales cube over made-up facts, against plain Python."""

from collections import defaultdict
from decimal import Decimal
from itertools import product

from lakeledger.operators.accounts import CUBE_COLUMNS, star_sales_cube


def made_up_star(spark):
    """Twelve users, one of them absent from the dimension, and facts without a user."""
    facts = [("PEN" if i % 3 else "USD", 1 + i % 2, f"m{i % 4}", f"u{i % 13}" if i % 7 else None, i % 2,
              "aprobado" if i % 5 else "pendiente", Decimal(i), i % 3 % 2) for i in range(90)]
    return facts, (
        spark.createDataFrame(facts, "currency string, date_key int, merchant_id string, user_id string, "
                                     "channel_id int, status string, amount decimal(18,2), reverse_transaction_count int"),
        spark.createDataFrame([(1, 2023), (2, 2024)], "date_key int, year int"),
        spark.createDataFrame([(f"m{i}", "food" if i % 2 else None) for i in range(3)], "merchant_id string, category string"),
        spark.createDataFrame([(f"u{i}", "PE" if i % 2 else "CO") for i in range(12)], "user_id string, country string"),
        spark.createDataFrame([(0, "digital"), (1, "store")], "channel_id int, channel_group string"))


def test_cube_counts_users_of_every_subset_without_shuffling_them_again(spark):
    facts, tables = made_up_star(spark)
    years, groups = {1: 2023, 2: 2024}, {0: "digital", 1: "store"}
    expected = defaultdict(lambda: [0, Decimal(0), 0, set()])
    for (currency, day, merchant, user, channel, status, amount, reversals), kept in product(
            facts, product((False, True), repeat=4)):
        country = None if user in (None, "u12") else "PE" if int(user[1:]) % 2 else "CO"
        values = (years[day], "food" if merchant == "m1" else None, country, groups[channel])
        total = expected[(",".join(c for c, k in zip(CUBE_COLUMNS, kept) if k), currency,
                          *[v if k else None for v, k in zip(values, kept)])]
        total[0] += 1
        total[1] += amount if status == "aprobado" else 0
        total[2] += reversals
        total[3] |= {user} - {None}
    cube = star_sales_cube(*tables)
    rows = [tuple(r) for r in cube.collect()]
    assert {r[:6]: r[6:] for r in rows} == {k: (n, a, r, len(u)) for k, (n, a, r, u) in expected.items()}
    assert len(rows) == len(expected)
    # Users lie together after one shuffle of the facts, so no later one names them with other columns.
    plan = cube._jdf.queryExecution().executedPlan().toString()
    dealt = [line.split("hashpartitioning(")[1] for line in plan.split("\n") if "hashpartitioning(" in line]
    assert not [keys for keys in dealt if "user_id" in keys and not keys.startswith("user_id")]
