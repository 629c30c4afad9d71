"""Account jobs: lookups and edits of the keyed accounts table.

Edits never modify a stored snapshot: each job writes a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import accounts as ac
from vitrine.operators.ranking import page
from vitrine.session import new_output_path
from vitrine.sources.tables import SCHEMAS, Tables


def create_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of each requested account creation against the stored accounts."""
    t = Tables(spark, tables_dir)
    return ac.create_accounts(t.account_changes, t.accounts)


def update_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of each partial update applied alone to the stored accounts."""
    t = Tables(spark, tables_dir)
    return ac.update_accounts(t.account_changes, t.accounts)


def delete_accounts(spark: SparkSession, tables_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Outcome of each delete; the remaining accounts are written as a new snapshot."""
    t = Tables(spark, tables_dir)
    outcomes, remaining = ac.delete_accounts(t.account_changes, t.accounts)
    remaining.write.mode("overwrite").parquet(snapshot_path or new_output_path(spark, "accounts-snapshot"))
    return outcomes


def _write_changed_accounts(spark: SparkSession, tables_dir: str) -> str:
    """Apply the whole change log in order; the new snapshot and, beside it, the outcome of every change. Returns their folder."""
    t = Tables(spark, tables_dir)
    outcomes, snapshot = ac.apply_changes(t.account_changes, t.accounts)
    path = new_output_path(spark, "accounts")
    outcomes.write.parquet(path + "/outcomes")
    snapshot.write.parquet(path + "/snapshot")
    return path


def apply_account_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accounts after the whole change log, written as a new snapshot; the stored one is left as it was."""
    return spark.read.schema(SCHEMAS["accounts"]).parquet(_write_changed_accounts(spark, tables_dir) + "/snapshot")


def account_change_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of every change in the log, as written beside the new snapshot."""
    return spark.read.parquet(_write_changed_accounts(spark, tables_dir) + "/outcomes")


def accounts_by_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account behind every e-mail address in the change log; addresses without an account are reported."""
    t = Tables(spark, tables_dir)
    return ac.accounts_by_email(t.account_changes, t.accounts)


def page_accounts(spark: SparkSession, tables_dir: str, skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of the stored accounts in id order."""
    return page(Tables(spark, tables_dir).accounts, skip, limit).select("position", *ac.ACCOUNT_COLUMNS)


CREATE_ACCOUNTS_SQL = r"""
WITH c0 AS (
  SELECT change_id, trim(email) AS t, is_active, is_admin, set_fields
  FROM account_changes WHERE lower(trim(op)) = 'create'),
c1 AS (
  SELECT change_id, CASE WHEN strpos(t, '@') > 0 THEN substr(t, 1, strpos(t, '@') - 1) || lower(substr(t, strpos(t, '@')))
                         ELSE t END AS email, is_active, is_admin, set_fields FROM c0),
c AS (
  SELECT change_id, email,
    coalesce(len(string_split(email, '@')) = 2 AND length(string_split(email, '@')[1]) > 0
             AND strpos(string_split(email, '@')[2], '.') > 0
             AND NOT regexp_matches(string_split(email, '@')[2], '\s'), false) AS ok,
    CASE WHEN list_contains(set_fields, 'is_active') AND is_active IS NOT NULL THEN is_active ELSE true END AS a,
    CASE WHEN list_contains(set_fields, 'is_admin') AND is_admin IS NOT NULL THEN is_admin ELSE false END AS d
  FROM c1),
stored AS (
  SELECT CASE WHEN strpos(trim(email), '@') > 0
              THEN substr(trim(email), 1, strpos(trim(email), '@') - 1) || lower(substr(trim(email), strpos(trim(email), '@')))
              ELSE trim(email) END AS email FROM accounts),
cand AS (SELECT email, min(change_id) AS change_id FROM c
         WHERE ok AND email NOT IN (SELECT email FROM stored) GROUP BY email),
ids AS (SELECT change_id, (SELECT max(id) FROM accounts) + row_number() OVER (ORDER BY change_id) AS id FROM cand)
SELECT c.change_id,
       CASE WHEN NOT c.ok THEN 'invalid_email' WHEN ids.id IS NOT NULL THEN 'inserted' ELSE 'duplicate' END AS outcome,
       ids.id, c.email, CASE WHEN ids.id IS NOT NULL THEN a END AS is_active, CASE WHEN ids.id IS NOT NULL THEN d END AS is_admin
FROM c LEFT JOIN ids USING (change_id)
"""

DELETE_ACCOUNTS_SQL = """
WITH d AS (SELECT change_id, account_id FROM account_changes WHERE lower(trim(op)) = 'delete'),
f AS (SELECT account_id, min(change_id) AS change_id FROM d GROUP BY 1)
SELECT d.change_id, d.account_id,
       CASE WHEN f.change_id IS NOT NULL AND a.id IS NOT NULL THEN 'deleted' ELSE 'not_found' END AS outcome,
       CASE WHEN f.change_id IS NOT NULL AND a.id IS NOT NULL THEN a.email END AS email,
       CASE WHEN f.change_id IS NOT NULL AND a.id IS NOT NULL THEN a.is_active END AS is_active,
       CASE WHEN f.change_id IS NOT NULL AND a.id IS NOT NULL THEN a.is_admin END AS is_admin
FROM d LEFT JOIN f ON f.change_id = d.change_id LEFT JOIN accounts a ON a.id = d.account_id
"""

UPDATE_ACCOUNTS_SQL = r"""
WITH u AS (
  SELECT change_id, account_id, set_fields, email IS NULL AS null_email, is_active AS a, is_admin AS d,
         CASE WHEN strpos(trim(email), '@') > 0
              THEN substr(trim(email), 1, strpos(trim(email), '@') - 1) || lower(substr(trim(email), strpos(trim(email), '@')))
              ELSE trim(email) END AS e,
         coalesce(list_contains(set_fields, 'email'), false) AS se,
         coalesce(list_contains(set_fields, 'is_active'), false) AS sa,
         coalesce(list_contains(set_fields, 'is_admin'), false) AS sd
  FROM account_changes WHERE lower(trim(op)) = 'update'),
owners AS (
  SELECT id, CASE WHEN strpos(trim(email), '@') > 0
                  THEN substr(trim(email), 1, strpos(trim(email), '@') - 1) || lower(substr(trim(email), strpos(trim(email), '@')))
                  ELSE trim(email) END AS e FROM accounts),
o AS (
  SELECT u.*, acc.id IS NOT NULL AS found, acc.email AS old_email, acc.is_active AS old_a, acc.is_admin AS old_d,
    coalesce(len(string_split(u.e, '@')) = 2 AND length(string_split(u.e, '@')[1]) > 0
             AND strpos(string_split(u.e, '@')[2], '.') > 0
             AND NOT regexp_matches(string_split(u.e, '@')[2], '\s'), false) AS ok,
    EXISTS (SELECT 1 FROM owners w WHERE w.e = u.e AND w.id <> u.account_id) AS held
  FROM u LEFT JOIN accounts acc ON acc.id = u.account_id),
r AS (
  SELECT *, CASE WHEN NOT found THEN 'not_found'
                 WHEN (se AND null_email) OR (sa AND a IS NULL) OR (sd AND d IS NULL) THEN 'null_value'
                 WHEN se AND NOT ok THEN 'invalid_email'
                 WHEN se AND held THEN 'duplicate' ELSE 'updated' END AS outcome FROM o)
SELECT change_id, account_id, outcome,
       CASE WHEN outcome = 'updated' THEN CASE WHEN se THEN e ELSE old_email END END AS email,
       CASE WHEN outcome = 'updated' THEN CASE WHEN sa THEN a ELSE old_a END END AS is_active,
       CASE WHEN outcome = 'updated' THEN CASE WHEN sd THEN d ELSE old_d END END AS is_admin
FROM r
"""
