import json
import os

from scoreflow.plans.accounts import reconcile_accounts


def test_balances_against_transactions(spark, tmp_dir):
    # Made-up exports: an unknown customer, an account without transactions, transactions without an account, nulls and repeats.
    exports = {
        "customers": [{"id": 1, "name": "Ann"}, {"id": 2, "name": "Bo"}, {"id": 2, "name": "Bo"}],
        "accounts": [{"id": 10, "customer_id": 1, "account_balance": 7.3}, {"id": 11, "customer_id": 9, "account_balance": 5.0},
                     {"id": 12, "customer_id": 2, "account_balance": None}, {"id": 12, "customer_id": 2}],
        "transactions": [{"account_id": 10, "amount": 0.1}, {"account_id": 10, "amount": 0.2}, {"account_id": 10, "amount": None},
                         {"account_id": 12, "amount": 4}, {"account_id": 12, "amount": 4}, {"account_id": 99, "amount": -1.5}],
    }
    for name, rows in exports.items():
        os.makedirs(f"{tmp_dir}/{name}")
        with open(f"{tmp_dir}/{name}/part-0.json", "w", encoding="utf-8") as f:
            f.writelines(json.dumps(row) + "\n" for row in rows)
    got = {r.account_id: tuple(r)[1:] for r in reconcile_accounts(spark, tmp_dir).collect()}
    assert got == {
        10: ("Ann", 7.3, 3, 0.1 + 0.2, 7.0), 11: (None, 5.0, 0, 0.0, 5.0), 12: ("Bo", None, 2, 8.0, None), 99: (None, None, 1, -1.5, None)}
