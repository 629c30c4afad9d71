"""Keyed account-table edits: creates by unique email, partial updates,
deletes, and the ordered application of a whole change log.

Plain Parquet tables cannot be updated in place, so every edit produces a new
snapshot written to a new path; the previous snapshot stays as it was.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.components import connected_components
from vitrine.operators.ranking import with_global_rank
from vitrine.session import cut_lineage, ship_package

ACCOUNT_COLUMNS = ["id", "email", "is_active", "is_admin"]
FLAG_DEFAULTS = {"is_active": True, "is_admin": False}
FIELDS = ["email", "is_active", "is_admin"]


def op_of(op: Column) -> Column:
    """The operation without white space around it, in lower case."""
    return F.lower(F.regexp_replace(op, r"(?U)^\s+|\s+$", ""))


def normalise_email(email: Column) -> Column:
    """Trim white space and lower-case from the '@' on; the local part keeps its case."""
    e = F.regexp_replace(email, r"(?U)^\s+|\s+$", "")
    at = F.instr(e, "@")
    return F.when(at > 0, F.concat(F.substring(e, F.lit(1), at - 1), F.lower(F.substring(e, at, F.lit(1 << 30))))).otherwise(e)


def valid_email(email: Column) -> Column:
    """Exactly one '@', a non-empty local part, a domain with a '.' and no white space."""
    parts = F.split(email, "@", -1)
    domain = F.try_element_at(parts, F.lit(2))
    return F.coalesce(
        (F.size(parts) == 2) & (F.length(F.try_element_at(parts, F.lit(1))) > 0) & domain.contains(".")
        & ~domain.rlike(r"(?U)\s"),
        F.lit(False),
    )


def _listed(field: str) -> Column:
    return F.coalesce(F.array_contains(F.col("set_fields"), field), F.lit(False))


def create_accounts(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Outcome of each create against the stored accounts, with new ids in change order."""
    creates = changes.where(op_of(F.col("op")) == "create").select(
        "change_id", normalise_email(F.col("email")).alias("email"),
        *[F.when(_listed(f) & F.col(f).isNotNull(), F.col(f)).otherwise(F.lit(d)).alias(f)
          for f, d in FLAG_DEFAULTS.items()],
    )
    stored = accounts.select(normalise_email(F.col("email")).alias("email")).distinct()
    valid = creates.where(valid_email(F.col("email")))
    candidates = valid.join(stored, "email", "left_anti")
    first = candidates.groupBy("email").agg(F.min("change_id").alias("change_id"))
    base = accounts.agg(F.max("id")).first()[0] or 0
    ranked = with_global_rank(first.select("change_id"), [F.col("change_id")], "_rank")
    ids = ranked.select("change_id", (F.lit(base) + F.col("_rank")).alias("id"))
    out = creates.join(ids, "change_id", "left")
    inserted = F.col("id").isNotNull()
    outcome = (
        F.when(~valid_email(F.col("email")), "invalid_email").when(inserted, "inserted").otherwise("duplicate")
    )
    return out.select(
        "change_id", outcome.alias("outcome"), "id", "email",
        F.when(inserted, F.col("is_active")).alias("is_active"),
        F.when(inserted, F.col("is_admin")).alias("is_admin"),
    )


def update_accounts(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Outcome of each update applied alone to the stored accounts."""
    updates = changes.where(op_of(F.col("op")) == "update").select(
        "change_id", "account_id", "set_fields",
        normalise_email(F.col("email")).alias("new_email"),
        F.col("is_active").alias("new_active"), F.col("is_admin").alias("new_admin"),
        *[_listed(f).alias(f"_set_{f}") for f in FIELDS],
        F.col("email").isNull().alias("_null_email"),
    )
    stored = accounts.select(
        F.col("id").alias("account_id"), F.col("email").alias("old_email"),
        F.col("is_active").alias("old_active"), F.col("is_admin").alias("old_admin"), F.lit(True).alias("_found"),
    )
    owners = accounts.select(normalise_email(F.col("email")).alias("new_email"), F.col("id").alias("_owner"))
    joined = updates.join(stored, "account_id", "left")
    held = (
        joined.where(F.col("_set_email") & F.col("new_email").isNotNull()).select("change_id", "account_id", "new_email")
        .join(owners, "new_email")
        .where(F.col("_owner") != F.col("account_id"))
        .select("change_id").distinct().withColumn("_held", F.lit(True))
    )
    j = joined.join(held, "change_id", "left")
    null_value = (
        (F.col("_set_email") & F.col("_null_email"))
        | (F.col("_set_is_active") & F.col("new_active").isNull())
        | (F.col("_set_is_admin") & F.col("new_admin").isNull())
    )
    outcome = (
        F.when(F.col("_found").isNull(), "not_found")
        .when(null_value, "null_value")
        .when(F.col("_set_email") & ~valid_email(F.col("new_email")), "invalid_email")
        .when(F.coalesce(F.col("_held"), F.lit(False)), "duplicate")
        .otherwise("updated")
    )
    ok = outcome == "updated"
    return j.select(
        "change_id", "account_id", outcome.alias("outcome"),
        F.when(ok, F.when(F.col("_set_email"), F.col("new_email")).otherwise(F.col("old_email"))).alias("email"),
        F.when(ok, F.when(F.col("_set_is_active"), F.col("new_active")).otherwise(F.col("old_active"))).alias("is_active"),
        F.when(ok, F.when(F.col("_set_is_admin"), F.col("new_admin")).otherwise(F.col("old_admin"))).alias("is_admin"),
    )


def delete_accounts(changes: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(outcomes, remaining)``: the first delete per existing id removes it."""
    deletes = changes.where(op_of(F.col("op")) == "delete").select("change_id", "account_id")
    first = deletes.groupBy("account_id").agg(F.min("change_id").alias("change_id")).withColumn("_first", F.lit(True))
    stored = accounts.select(F.col("id").alias("account_id"), "email", "is_active", "is_admin", F.lit(True).alias("_found"))
    j = deletes.join(first, ["account_id", "change_id"], "left").join(stored, "account_id", "left")
    deleted = F.coalesce(F.col("_first") & F.col("_found"), F.lit(False))
    outcomes = j.select(
        "change_id", "account_id", F.when(deleted, "deleted").otherwise("not_found").alias("outcome"),
        *[F.when(deleted, F.col(c)).alias(c) for c in ["email", "is_active", "is_admin"]],
    )
    removed = deletes.select(F.col("account_id").alias("id")).distinct()
    remaining = accounts.join(removed, "id", "left_anti")
    return outcomes, remaining


_EVENTS = ["component", "change_id", "op", "id", "email", "sets_email", "null_value", "is_active", "is_admin"]
_FOLDED = "change_id bigint, outcome string, id bigint, email string, is_active boolean, is_admin boolean"
_FOLDED_ARROW = pa.schema([("change_id", pa.int64()), ("outcome", pa.string()), ("id", pa.int64()), ("email", pa.string()),
                           ("is_active", pa.bool_()), ("is_admin", pa.bool_())])


class _Accounts:
    """The accounts of one group of changes as these are applied: rows by id, and who holds each address."""

    def __init__(self) -> None:
        self.rows: dict[int, tuple] = {}
        self.holders: dict[str, set[int]] = {}
        self.changed: set[int] = set()

    def put(self, account: int, stored_email: str, email: str, is_active: bool, is_admin: bool) -> None:
        self.remove(account)
        self.rows[account] = (stored_email, email, is_active, is_admin)
        self.holders.setdefault(email, set()).add(account)

    def remove(self, account: int) -> None:
        if account in self.rows:
            self.holders[self.rows.pop(account)[1]].discard(account)

    def held_by_another(self, email: str, account: int | None) -> bool:
        return bool(self.holders.get(email, set()) - {account})

    def apply(self, op: str, account: int, email: str | None, sets_email: bool, null_value: bool,
              is_active: bool | None, is_admin: bool | None) -> str:
        """The outcome of one change; an address that a change sets and that isn't valid comes as null."""
        if op == "create":
            if self.held_by_another(email, None):
                return "duplicate"
            self.put(account, email, email, is_active, is_admin)
            self.changed.add(account)
            return "inserted"
        if account not in self.rows:
            return "not_found"
        if op == "delete":
            self.remove(account)
            self.changed.add(account)
            return "deleted"
        if null_value:
            return "null_value"
        if sets_email and email is None:
            return "invalid_email"
        if sets_email and self.held_by_another(email, account):
            return "duplicate"
        stored, key, active, admin = self.rows[account]
        self.put(account, *((email, email) if sets_email else (stored, key)),
                 active if is_active is None else is_active, admin if is_admin is None else is_admin)
        self.changed.add(account)
        return "updated"

    def results(self) -> list[tuple]:
        """The accounts that changed; deleted ones without an address."""
        found = []
        for account in sorted(self.changed):
            email, _, active, admin = self.rows.get(account, (None, None, None, None))
            found.append((None, "account" if email is not None else "removed", account, email, active, admin))
        return found


def _apply_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the changes of every group in order. Rows come sorted, a group's stored accounts first; only these are held."""
    component, state = None, _Accounts()
    for batch in batches:
        out = []
        for row in zip(*(batch.column(c).to_pylist() for c in [*_EVENTS, "stored_email"])):
            group, change_id, op, account, email, sets_email, null_value, is_active, is_admin, stored_email = row
            if group != component:
                out += state.results()
                component, state = group, _Accounts()
            if op == "account":
                state.put(account, stored_email, email, is_active, is_admin)
            else:
                outcome = state.apply(op, account, email, sets_email, null_value, is_active, is_admin)
                out.append((change_id, outcome, None if op == "create" and outcome != "inserted" else account, None, None, None))
        yield _folded(out)
    yield _folded(state.results())


def _folded(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(_FOLDED_ARROW.names, row)) for row in rows], _FOLDED_ARROW)


def _typed_changes(changes: DataFrame) -> DataFrame:
    """Changes with what can be told from each alone; ``email`` is null unless it is valid and the change sets it."""
    op, email = op_of(F.col("op")), normalise_email(F.col("email"))
    sets_email = _listed("email")
    given = {f: F.when(_listed(f), F.col(f)) for f in FLAG_DEFAULTS}
    creates = op == "create"
    return changes.select(
        "change_id", op.alias("op"), F.col("account_id").alias("id"),
        F.when(valid_email(email) & (creates | sets_email), email).alias("email"), sets_email.alias("sets_email"),
        F.greatest(*[_listed(f) & F.col(f).isNull() for f in FIELDS]).alias("null_value"),
        *[F.when(creates, F.coalesce(given[f], F.lit(d))).otherwise(given[f]).alias(f) for f, d in FLAG_DEFAULTS.items()])


def apply_changes(changes: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(outcomes, snapshot)`` after applying the change log in change_id order.

    Each change sees the effect of the earlier ones. Only changes that share accounts or addresses can affect
    one another, so every such group is applied by itself, in order, while its accounts alone are held.
    Groups also depend on which creates succeed, since these number the new accounts and later changes may name
    them. So this is first assumed from the stored accounts, then taken from the outcomes, until both agree. As a
    change depends on earlier ones only, every repetition settles at least one more create for good; logs in which
    few addresses pass from one account to another take two or three.
    """
    ship_package(changes.sparkSession)
    log = cut_lineage(_typed_changes(changes))
    base = accounts.agg(F.max("id")).first()[0] or 0
    keyed = accounts.select("id", F.col("email").alias("stored_email"), normalise_email(F.col("email")).alias("email"), *FLAG_DEFAULTS)
    named = log.where("op in ('update', 'delete')").select("id").distinct()
    mentioned = log.where("email is not null").select("email").distinct()
    met = cut_lineage(keyed.join(named, "id", "left_semi").union(
        keyed.join(mentioned, "email", "left_semi").select(keyed.columns)).distinct())

    creates = log.where("op = 'create' and email is not null")
    inserted = creates.join(met.select("email").distinct(), "email", "left_anti").groupBy("email").agg(
        F.min("change_id").alias("change_id")).select("change_id")
    mark = lambda ids: tuple(ids.agg(F.count(F.lit(1)), F.sum(F.xxhash64("change_id").cast("decimal(38,0)"))).first())
    assumed, found = mark(inserted), None
    while assumed != found:
        assumed = found or assumed
        numbered = with_global_rank(inserted, [F.col("change_id")], "_rank").select("change_id", (F.col("_rank") + base).alias("new_id"))
        # A create that is not expected to succeed gets an id that no change can name.
        new_id = F.coalesce("new_id", -F.col("change_id") - (1 << 40))
        alive = log.where("op in ('update', 'delete') and id is not null").union(
            creates.join(numbered, "change_id", "left").withColumn("id", new_id).select(log.columns))
        events = alive.withColumn("stored_email", F.lit(None).cast("string")).unionByName(
            met.withColumns({"op": F.lit("account"), "change_id": F.lit(None).cast("bigint"),
                             "sets_email": F.lit(False), "null_value": F.lit(False)}))
        # Even numbers stand for accounts, odd ones for addresses. Two addresses with one number only join their groups.
        account = F.shiftleft("id", 1)
        address = F.when(F.col("email").isNotNull(), F.xxhash64("email").bitwiseOR(F.lit(1)))
        groups = connected_components(events.select(account.alias("a"), address.alias("b")), "a", "b")
        grouped = events.withColumn("node", account).join(cut_lineage(groups), "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
        folded = cut_lineage(
            grouped.select(*_EVENTS, "stored_email").repartition("component")
            .sortWithinPartitions("component", F.asc_nulls_first("change_id"), "id").mapInArrow(_apply_in_order, _FOLDED))
        inserted = folded.where("outcome = 'inserted'").select("change_id")
        found = mark(inserted)

    reached = folded.where("change_id is not null").select("change_id", F.col("outcome").alias("reached"), F.col("id").alias("reached_id"))
    alone = F.when(F.col("op") == "create", "invalid_email").when(F.col("op").isin("update", "delete"), "not_found").otherwise("unknown_op")
    outcomes = log.join(reached, "change_id", "left").select(
        "change_id", "op", F.when(F.col("op") == "create", F.col("reached_id")).otherwise(F.col("id")).alias("account_id"),
        F.coalesce("reached", alone).alias("outcome"))
    changed = folded.where("change_id is null")
    snapshot = accounts.join(changed.select("id"), "id", "left_anti").select(*ACCOUNT_COLUMNS).unionByName(
        changed.where("outcome = 'account'").select(*ACCOUNT_COLUMNS))
    return outcomes, snapshot


def accounts_by_email(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """The account behind every address that the changes mention, the one with the smallest id if several share it."""
    wanted = changes.where(F.col("email").isNotNull()).select(normalise_email(F.col("email")).alias("email")).distinct()
    holder = accounts.groupBy(normalise_email(F.col("email")).alias("email")).agg(
        F.min(F.struct("id", *FLAG_DEFAULTS)).alias("account"))
    return wanted.join(holder, "email", "left").select(
        "email", F.col("account").isNotNull().alias("found"), F.col("account.id").alias("account_id"),
        "account.is_active", "account.is_admin")
