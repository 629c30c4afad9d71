"""The ordered account log against a plain fold over random logs. All accounts are made up for the test."""

from __future__ import annotations

import random

import pytest

from vitrine.operators import accounts as ac
from vitrine.operators import components

ACCOUNT = "id long, email string, is_active boolean, is_admin boolean"
CHANGE = "change_id long, op string, account_id long, email string, is_active boolean, is_admin boolean, set_fields array<string>"


def norm(email):
    local, at, domain = email.strip().partition("@")
    return local + at + domain.lower()


def valid(email):
    local, _, domain = email.partition("@")
    return email.count("@") == 1 and bool(local) and "." in domain and not any(c.isspace() for c in domain)


def plain_fold(changes, accounts):
    rows = {i: [email, active, admin] for i, email, active, admin in accounts}
    next_id, outcomes = max(rows, default=0) + 1, {}
    held = lambda email, but: any(norm(r[0]) == email for i, r in rows.items() if i != but)
    for change, op, account, email, active, admin, fields in sorted(changes):
        op, given = op.strip().lower(), dict(zip(("email", "is_active", "is_admin"), (email, active, admin)))
        new = norm(email) if email is not None else ""
        if op == "create":
            account = None
            if not valid(new):
                outcome = "invalid_email"
            elif held(new, None):
                outcome = "duplicate"
            else:
                outcome, account, next_id = "inserted", next_id, next_id + 1
                pick = lambda f, default: given[f] if f in fields and given[f] is not None else default
                rows[account] = [new, pick("is_active", True), pick("is_admin", False)]
        elif op in ("update", "delete") and account not in rows:
            outcome = "not_found"
        elif op == "delete":
            outcome = "deleted"
            del rows[account]
        elif op == "update":
            if any(given[f] is None for f in fields):
                outcome = "null_value"
            elif "email" in fields and not valid(new):
                outcome = "invalid_email"
            elif "email" in fields and held(new, account):
                outcome = "duplicate"
            else:
                outcome = "updated"
                for k, f in enumerate(("email", "is_active", "is_admin")):
                    if f in fields:
                        rows[account][k] = new if f == "email" else given[f]
        else:
            outcome = "unknown_op"
        outcomes[change] = (op, account, outcome)
    return outcomes, {(i, *r) for i, r in rows.items()}


def random_log(seed, n):
    rng = random.Random(seed)
    emails = [f"User{k}@{d}" for k in range(12) for d in ("shop.example", "Shop.Example")] + ["bad", "two@@x.y", " User1@shop.example\t", None]
    flag = lambda: rng.choice([True, False, None])
    accounts = [(k, rng.choice(emails[:24]), True, False) for k in range(1, 7)]  # some share an address
    changes = [(k, rng.choice(["create", "create", "\tUPDATE ", "update", "delete", "merge"]), rng.choice([None, *range(1, 16)]),
                rng.choice(emails), flag(), flag(), rng.sample(["email", "is_active", "is_admin"], rng.randrange(4))) for k in range(n)]
    return changes, accounts


def test_groups_of_large_and_small_graphs(spark, monkeypatch):
    rng = random.Random(5)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(None, 3), (7, None)]
    group = {n: n for e in edges if None not in e and e[0] != e[1] for n in e}
    for _ in group:
        for a, b in edges:
            if a in group and b in group:
                group[a] = group[b] = min(group[a], group[b])
    for part_edges in (1_000_000, 10):
        monkeypatch.setattr(components, "PART_EDGES", part_edges)
        found = components.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b")
        assert {r.node: r.component for r in found.collect()} == group


@pytest.mark.parametrize("seed", range(3))
def test_equals_a_plain_fold(spark, seed):
    changes, accounts = random_log(seed, 60)
    outcomes, snapshot = ac.apply_changes(spark.createDataFrame(changes, CHANGE).repartition(5), spark.createDataFrame(accounts, ACCOUNT))
    want_outcomes, want_accounts = plain_fold(changes, accounts)
    assert {r.change_id: (r.op, r.account_id, r.outcome) for r in outcomes.collect()} == want_outcomes
    assert {tuple(r) for r in snapshot.collect()} == want_accounts


def test_empty_log_and_no_accounts(spark):
    outcomes, snapshot = ac.apply_changes(spark.createDataFrame([], CHANGE), spark.createDataFrame([(1, "a@b.c", True, False)], ACCOUNT))
    assert outcomes.count() == 0 and [tuple(r) for r in snapshot.collect()] == [(1, "a@b.c", True, False)]
    one = [(1, "create", None, "a@b.c", None, None, [])]
    _, snapshot = ac.apply_changes(spark.createDataFrame(one, CHANGE), spark.createDataFrame([], ACCOUNT))
    assert [tuple(r) for r in snapshot.collect()] == [(1, "a@b.c", True, False)]


def test_lookup_by_address(spark):
    changes = [(k, "x", None, e, None, None, []) for k, e in enumerate([" Ann@Shop.Example ", "Ann@shop.example", "ann@shop.example", "none", None])]
    accounts = [(5, "Ann@SHOP.example", True, False), (3, "Ann@shop.example", False, True)]
    found = ac.accounts_by_email(spark.createDataFrame(changes, CHANGE), spark.createDataFrame(accounts, ACCOUNT))
    assert {tuple(r) for r in found.collect()} == {
        ("Ann@shop.example", True, 3, False, True), ("ann@shop.example", False, None, None, None), ("none", False, None, None, None)}
