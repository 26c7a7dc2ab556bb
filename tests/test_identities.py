"""Accounts of the same person. Names, e-mails and phone numbers are made up for the tests."""

from __future__ import annotations

import random

from souk.config import fresh_dir
from souk.plans.identities import persons
from souk.sinks.store import WarehouseStore


def found(spark, rows):
    users = spark.createDataFrame(rows, "user_id bigint, name string, email string, phone string")
    return {r.user_id: (r.person_id, r.accounts) for r in persons(users, WarehouseStore(spark, fresh_dir(spark, "test"))).collect()}


def test_contacts_link_accounts_whatever_their_form(spark):
    assert found(spark, [
        (1, "Ann", "ann@example.com", None), (2, None, "\tANN@example.com \n", "12-3"), (3, "Zoé", None, "(09) 1"),
        (4, " ZOÉ", "z@example.com", "09-1"), (5, "Zoé", "other@example.com", "092"), (6, "Ann", " ", "none"),
        (7, "Ann", " ", None), (8, None, None, "12-3")]) == {
        1: (1, 2), 2: (1, 2), 3: (3, 2), 4: (3, 2), 5: (5, 1), 6: (6, 1), 7: (7, 1), 8: (8, 1)}
    assert found(spark, []) == {}


def test_a_long_chain_is_one_person(spark):
    # Neighbours share an e-mail and a name with phone number in turn.
    ids = list(range(1, 301))
    random.Random(5).shuffle(ids)
    chain = [(user, f"n{(i + 1) // 2}", f"m{i // 2}@example.com", f"{(i + 1) // 2}") for i, user in enumerate(ids)]
    assert found(spark, [*chain, (900, "alone", "alone@example.com", "900")]) == {u: (1, 300) for u in ids} | {900: (900, 1)}
