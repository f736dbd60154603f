"""Registrations against a plain replay, one request after another."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from dwellkit.operators import accounts

START = datetime(2025, 9, 1)
REQUESTS = "request_id long, requested_at timestamp, user_id string, api_token string"
USERS = "id long, user_id string, api_token string, created_at timestamp"


def replayed(users, requests):
    ids, tokens = {u[1] for u in users}, {u[2] for u in users} - {None}
    accepted, rejected = Counter(), Counter()
    for row in sorted(requests, key=lambda r: (r[1], r[0], r[2] or "", r[3] or "")):
        _, _, user_id, token = row
        if not (user_id or "").strip():
            rejected[(*row, "blank_user_id", user_id)] += 1
        elif user_id in ids:
            rejected[(*row, "user_id_taken", user_id)] += 1
        elif token in tokens:
            rejected[(*row, "api_token_taken", token)] += 1
        else:
            accepted[row] += 1
            ids.add(user_id)
            tokens |= {token} - {None}
    return accepted, rejected


def settled(spark, users, requests):
    found = accounts.settle_registrations(spark.createDataFrame(users, USERS),
                                          spark.createDataFrame(requests, REQUESTS))
    return tuple(Counter(map(tuple, df.collect())) for df in found)


@pytest.mark.parametrize("seed", [1, 2])
def test_contested_keys_equal_a_replay(spark, seed):
    rng = random.Random(seed)
    users = [(1, "u1", "t1", START), (2, "u2", None, START)]
    requests = [(i, START + timedelta(seconds=rng.randrange(200)),
                 rng.choice([None, " ", *(f"u{rng.randrange(150)}" for _ in range(20))]),
                 rng.choice([None, "hot", *(f"t{rng.randrange(150)}" for _ in range(4))]))
                for i in range(400)]
    requests += rng.sample(requests, 40)  # sent again
    assert settled(spark, users, requests) == replayed(users, requests)


def test_a_long_chain_needs_few_turns(spark, monkeypatch):
    # Each request shares a key with the one before it and another with the one after it.
    chain = [(i, START + timedelta(seconds=i), f"u{i // 2}", f"t{(i + 1) // 2}") for i in range(2000)]
    cuts = []
    monkeypatch.setattr(accounts, "cut_lineage", lambda df: cuts.append(df) or df.checkpoint())
    accepted, rejected = settled(spark, [], chain)
    assert (accepted, rejected) == replayed([], chain)
    assert sum(accepted.values()) == 1000 and len(cuts) <= 5


def test_no_requests(spark):
    assert settled(spark, [(1, "u1", "t1", START)], []) == (Counter(), Counter())
