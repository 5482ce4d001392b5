"""Checks on borrowers: linked accounts, credit lines, identity scans and employers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.credit import MONEY, REPORT_DATE, is_overdue, unpaid_amount, zero_money
from ..functions.dates import NO_EXPIRY_MARKER, ZERO_DATE_PREFIX, parse_iso_date
from ..functions.text import trim_ws, without_spaces
from ..operators.components import connected_components
from ..operators.versions import latest_by_key
from ..sources.files import read_table
from ..sources.shared import stored

# ------------------------------------------------------------------ linked accounts
#: MD5 digest of an empty text: the value was missing when the digest was taken.
EMPTY_DIGEST = "d41d8cd98f00b204e9800998ecf8427e"

LINKED_BORROWERS_SQL = r"""
WITH RECURSIVE v AS (
  SELECT u.user_id, k.kind, lower(regexp_replace(k.digest, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g')) AS digest
  FROM user_det u LEFT JOIN user_md5 m ON m.user_id = u.user_id,
       unnest([{'kind': 1, 'digest': u.id_card_md5}, {'kind': 2, 'digest': m.mobile_md5},
               {'kind': 3, 'digest': m.device_md5}]) x(k)),
s AS (SELECT user_id, min(user_id) OVER (PARTITION BY kind, digest) AS least FROM v
      WHERE digest IS NOT NULL AND digest NOT IN ('', 'd41d8cd98f00b204e9800998ecf8427e')),
e AS (SELECT user_id AS a, least AS b FROM s UNION SELECT least, user_id FROM s),
r AS (SELECT user_id AS a, user_id AS b FROM user_det UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b)
SELECT a AS user_id, min(b) AS group_id, count(*) AS group_size FROM r GROUP BY a
"""


def borrower_groups(users: DataFrame, digests: DataFrame) -> DataFrame:
    """``group_id`` and ``group_size`` of every borrower: who is tied to whom by shared contact data.

    Borrowers with the same identity document, mobile or device are linked, and so is everyone they are linked
    to.  ``users`` and ``digests`` hold one row per ``user_id``.  Letter case and surrounding white space of a
    digest don't matter; NULL, empty text and the digest of an empty text link nobody.

    Each borrower is tied only to the least one with the same value.  So a device that many use gives one link
    per user, not one per pair, and values that only one borrower has are gone before any join.
    """
    contact = digests.select("user_id", "mobile_md5", "device_md5")
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), F.lower(trim_ws(column)).alias("digest"))
                      for kind, column in enumerate(("id_card_md5", "mobile_md5", "device_md5"))))
    values = (users.select("user_id", "id_card_md5").join(contact, "user_id", "left")
              .select("user_id", F.explode(kinds).alias("value")).select("user_id", "value.*")
              .where(~F.col("digest").isin("", EMPTY_DIGEST)))
    shared = values.groupBy("kind", "digest").agg(F.min("user_id").alias("least"), F.max("user_id").alias("most")).where(
        "least < most")
    links = values.join(shared, ["kind", "digest"]).select("user_id", "least")
    groups = connected_components(links).toDF("user_id", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return users.select("user_id").join(groups.join(sizes, "group_id"), "user_id", "left").select(
        "user_id", F.coalesce("group_id", "user_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"))


def linked_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    return borrower_groups(read_table(spark, folder, "user_det"), read_table(spark, folder, "user_md5"))


# ------------------------------------------------------------------ credit lines
CREDIT_LINES_SQL = """
WITH q AS (SELECT * FROM user_quota QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, id DESC) = 1),
o AS (SELECT user_id, sum(due_principal - repaid_principal) AS owed FROM repay_plan_item GROUP BY user_id)
SELECT coalesce(q.user_id, o.user_id) AS user_id, q.id AS quota_id, q.total_quota, q.used_quota,
       CAST(coalesce(o.owed, 0) AS DECIMAL(22,2)) AS outstanding,
       CAST(q.total_quota - coalesce(o.owed, 0) AS DECIMAL(22,2)) AS available,
       q.used_quota = coalesce(o.owed, 0) AS booked_right, coalesce(o.owed, 0) > q.total_quota AS overdrawn
FROM q FULL JOIN o ON o.user_id = q.user_id
"""


def credit_line_check(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Each borrower's current credit line against the principal that they owe.

    Borrowers with only a line or only a debt are kept; without a line there is nothing to compare, which gives
    NULL.  The newest line per borrower and one sum per borrower meet, never single instalments.
    """
    current = latest_by_key(lines, ["user_id"], ["updated_at", "id"]).select(
        "user_id", F.col("id").alias("quota_id"), "total_quota", "used_quota")
    owed = items.groupBy("user_id").agg(F.sum(F.col("due_principal") - F.col("repaid_principal")).cast(MONEY).alias("owed"))
    outstanding = F.coalesce("owed", zero_money())
    return current.join(owed, "user_id", "full_outer").select(
        "user_id", "quota_id", "total_quota", "used_quota", outstanding.alias("outstanding"),
        (F.col("total_quota") - outstanding).cast(MONEY).alias("available"),
        (F.col("used_quota") == outstanding).alias("booked_right"), (outstanding > F.col("total_quota")).alias("overdrawn"))


def credit_line_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return credit_line_check(read_table(spark, folder, "user_quota"), read_table(spark, folder, "repay_plan_item"))


# ------------------------------------------------------------------ identity scans
IDENTITY_SCANS_SQL = r"""
WITH s AS (SELECT * FROM user_ocrlog WHERE ocr_status = 1 AND user_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) = 1),
x AS (SELECT u.user_id, s.id AS scan_id, s.id_expire_date AS scanned,
             regexp_replace(u.real_name, '[\s\x0b\x{85}\p{Z}]', '', 'g')
               = regexp_replace(s.ocr_name, '[\s\x0b\x{85}\p{Z}]', '', 'g') AS name_matches,
             nullif(nullif(u.id_expire_date, ''), '0000-00-00') = nullif(nullif(s.id_expire_date, ''), '0000-00-00')
               AS expiry_matches
      FROM user_det u LEFT JOIN s ON s.user_id = u.user_id)
SELECT user_id, scan_id, name_matches, expiry_matches,
       CASE WHEN scanned = '长期' THEN false
            WHEN regexp_full_match(scanned, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(scanned AS DATE) < DATE '2024-09-30' END AS expired
FROM x
"""


def identity_scans(users: DataFrame, scans: DataFrame, as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """Every borrower's recorded name and document expiry against their newest readable document scan.

    A comparison is NULL where either side has nothing to compare.  ``expired`` looks at the scanned document: NULL
    when its date is missing or no valid day, false when it never expires.
    """
    newest = latest_by_key(scans.where((F.col("ocr_status") == 1) & F.col("user_id").isNotNull()), ["user_id"],
                           ["created_at", "id"]).select("user_id", F.col("id").alias("scan_id"), "ocr_name",
                                                        F.col("id_expire_date").alias("scanned_expiry"))

    def given(column: str):
        return F.when(~F.col(column).isin("", ZERO_DATE_PREFIX), F.col(column))

    expired = F.when(F.col("scanned_expiry") == NO_EXPIRY_MARKER, F.lit(False)).otherwise(
        parse_iso_date("scanned_expiry") < F.lit(as_of))
    return users.select("user_id", "real_name", "id_expire_date").join(newest, "user_id", "left").select(
        "user_id", "scan_id", (without_spaces("real_name") == without_spaces("ocr_name")).alias("name_matches"),
        (given("id_expire_date") == given("scanned_expiry")).alias("expiry_matches"), expired.alias("expired"))


def identity_scan_check(spark: SparkSession, folder: str) -> DataFrame:
    return identity_scans(read_table(spark, folder, "user_det"), read_table(spark, folder, "user_ocrlog"))


# ------------------------------------------------------------------ employers
EMPLOYER_EXPOSURE_SQL = r"""
WITH n AS (SELECT drawal_id, created_at, id,
                  upper(replace(replace(regexp_replace(company_name, '[\s\x0b\x{85}\p{Z}]', '', 'g'), '（', '('), '）', ')'))
                    AS employer FROM drawal_companys),
e AS (SELECT d.apply_id, n.employer FROM drawal_apply d JOIN n ON n.drawal_id = d.id
      WHERE d.drawal_status = 1 AND n.employer <> ''
      QUALIFY row_number() OVER (PARTITION BY d.apply_id ORDER BY n.created_at DESC, n.id DESC) = 1),
i AS (SELECT loan_id, sum(due_principal - repaid_principal) AS owed,
             sum(CASE WHEN due_date < DATE '2024-09-30'
                       AND repaid_principal + repaid_interest < due_principal + due_interest
                      THEN due_principal + due_interest - repaid_principal - repaid_interest END) AS overdue
      FROM repay_plan_item GROUP BY loan_id),
g AS (SELECT e.employer, count(*) AS n_loans, count(DISTINCT l.user_id) AS n_borrowers,
             coalesce(sum(i.owed), 0) AS owed, coalesce(sum(i.overdue), 0) AS overdue
      FROM loan_credit l LEFT JOIN e ON e.apply_id = l.apply_id LEFT JOIN i ON i.loan_id = l.id GROUP BY e.employer)
SELECT employer, n_loans, n_borrowers, CAST(owed AS DECIMAL(22,2)) AS outstanding_principal,
       CAST(overdue AS DECIMAL(22,2)) AS overdue_amount,
       CAST(owed AS DOUBLE) / nullif(CAST(sum(owed) OVER () AS DOUBLE), 0) AS share
FROM g
"""


def debt_by_employer(loans: DataFrame, payouts: DataFrame, employers: DataFrame, items: DataFrame,
                     as_of: _dt.date = REPORT_DATE) -> DataFrame:
    """Loans, borrowers, outstanding principal and overdue amount per employer, and its share of all principal.

    An employer is the newest name given with a paid-out request of the loan.  Spellings that differ in white space,
    letter case or full-width brackets are one employer.  Loans without a name form one group, by far the largest,
    so borrowers are summed up one by one first and employers from them.
    """
    name = F.upper(F.translate(without_spaces("company_name"), "（）", "()"))
    named = employers.select("drawal_id", "created_at", "id", name.alias("employer")).where("employer != ''")
    paid_out = payouts.where("drawal_status = 1").select(F.col("id").alias("drawal_id"), "apply_id")
    employer = named.join(paid_out, "drawal_id").groupBy("apply_id").agg(
        F.max(F.struct("created_at", "id", "employer")).alias("newest")).select("apply_id", "newest.employer")
    debt = items.groupBy("loan_id").agg(
        F.sum(F.col("due_principal") - F.col("repaid_principal")).alias("owed"),
        F.sum(F.when(is_overdue(as_of), unpaid_amount())).alias("overdue")).withColumnRenamed("loan_id", "id")
    borrowers = (loans.select("id", "apply_id", "user_id").join(employer, "apply_id", "left").join(debt, "id", "left")
                 .groupBy("employer", "user_id").agg(F.count("*").alias("n_loans"), F.sum("owed").alias("owed"),
                                                     F.sum("overdue").alias("overdue")))
    found = stored(borrowers.groupBy("employer").agg(
        F.sum("n_loans").alias("n_loans"), F.count("*").alias("n_borrowers"),
        F.coalesce(F.sum("owed").cast(MONEY), zero_money()).alias("outstanding_principal"),
        F.coalesce(F.sum("overdue").cast(MONEY), zero_money()).alias("overdue_amount")), "employers")
    total = found.agg(F.sum("outstanding_principal").cast("double")).first()[0]
    share = F.col("outstanding_principal").cast("double") / F.lit(total or None).cast("double")
    return found.withColumn("share", share)


def employer_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return debt_by_employer(read_table(spark, folder, "loan_credit"), read_table(spark, folder, "drawal_apply"),
                            read_table(spark, folder, "drawal_companys"), read_table(spark, folder, "repay_plan_item"))
