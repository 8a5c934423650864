"""Validation of request bodies and the idempotent store of request inputs."""

from __future__ import annotations

import datetime as dt

from ledgerlens.operators import lookups

GOOD = ('{"transaction_id": "USER_1", "user_id": 41, "card": 3, "timestamp": "2016-09-12T07:25:00", '
        '"amount": 58.4, "use_chip": "chip", "merchant_name": 5550123, "merchant_city": "Tacoma", '
        '"merchant_state": "WA", "mcc": 5541}')

# Request bodies made up for the test, including deliberately malformed ones.
BODIES = [
    (1, GOOD),
    (2, GOOD.replace('"amount": 58.4', '"amount": "58.4o"')),
    (3, GOOD.replace('"card": 3', '"card": "one"')),
    (4, GOOD.replace("2016-09-12T07:25:00", "2016-09-12 07:25")),
    (5, GOOD[:40]),
    (6, GOOD.replace('"mcc": 5541}', '"mcc": 5541, "errors": null}')),
    (7, GOOD.replace('"mcc": 5541}', '"mcc": 5541, "errors": "Bad PIN,Bad CVV"}')),
    (8, GOOD.replace('"merchant_city": "Tacoma", ', '')),
    (9, GOOD.replace('"Tacoma"', '"S\\u00e3o Paulo"').replace('"amount": 58.4', '"amount": "-12.5"')),
    (10, '[1, 2, 3]'),
    (11, GOOD.replace("USER_1", "DEMO_2")),
    (12, GOOD.replace("2016-09-12T07:25:00", "2016-02-30T07:25:00")),
    (13, GOOD.replace('"USER_1"', "123")),
    (14, GOOD.replace('"chip"', "true")),
    (15, GOOD.replace('"Tacoma"', '["Tacoma"]')),
    (16, GOOD.replace('"WA"', '{"code": "WA"}')),
]


def test_insert_if_absent_is_idempotent(spark):
    existing = spark.createDataFrame([("USER_1", 1.0)], "transaction_id string, amount double")
    batch = spark.createDataFrame([("USER_1", 2.0, 5), ("DEMO_2", 3.0, 9), ("DEMO_2", 4.0, 7)],
                                  "transaction_id string, amount double, msg_offset long")
    once = lookups.insert_if_absent(existing, batch)
    twice = lookups.insert_if_absent(once, batch)
    expected = {("USER_1", 1.0), ("DEMO_2", 4.0)}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in twice.collect()} == expected and twice.count() == 2
