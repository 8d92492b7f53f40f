"""Reviews of records: receipt numbering, use of accounts, and who entered what."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulaspark.functions.text import empty_to_null
from aulaspark.sources.tables import School

#: Receipt numbers are searched for gaps in runs of so many, so that a year of any size is spread over many tasks.
RUN = 10_000
AMOUNT = "decimal(18,2)"


def _gaps(lines: DataFrame) -> DataFrame:
    """The longest unbroken runs of numbers that no line of a school year has, between its lowest and highest."""
    number = F.col("receipt_no")
    numbers = lines.select("period_id", "receipt_no").distinct().withColumn("run", F.floor(number / RUN))
    runs = numbers.groupBy("period_id", "run").agg(F.min("receipt_no").alias("lowest"))
    following = runs.select("period_id", "run", F.lead("lowest").over(
        Window.partitionBy("period_id").orderBy("run")).alias("next_run"))
    in_run = Window.partitionBy("period_id", "run").orderBy("receipt_no")
    after = F.coalesce(F.lead("receipt_no").over(in_run), F.col("next_run"))
    return numbers.join(following, ["period_id", "run"]).withColumn("after", after).where(
        F.col("after") > number + 1).select(
        "period_id", F.lit("gap").alias("finding"), (number + 1).alias("first_no"), (F.col("after") - 1).alias("last_no"),
        F.lit(0).cast("bigint").alias("lines"), F.lit(0).cast(AMOUNT).alias("amount"),
        F.array().cast("array<bigint>").alias("student_ids"))


def receipt_audit(school: School) -> DataFrame:
    """Findings in the cash desks' receipt lists, per school year.

    ``gap``: numbers that no line has. ``repeat``: a number that several lines have. ``not_enrolled``: a number given to
    students who are not enrolled that year. The last two carry the lines concerned, their sum and their students.
    """
    lines = school.cash_receipts.distinct()
    enrolled = school.enrollments.select("period_id", "student_id").distinct().withColumn("enrolled", F.lit(True))

    def finding(name: str, concerned: Column) -> Column:
        return F.struct(
            F.lit(name).alias("finding"), F.count(F.when(concerned, 1)).alias("lines"),
            F.sum(F.when(concerned, F.col("amount"))).cast(AMOUNT).alias("amount"),
            F.sort_array(F.collect_set(F.when(concerned, F.col("student_id")))).alias("student_ids")).alias(name)

    found = (
        lines.join(enrolled, ["period_id", "student_id"], "left").groupBy("period_id", "receipt_no")
        .agg(finding("repeat", F.lit(True)), finding("not_enrolled", F.col("enrolled").isNull()))
        .select("period_id", "receipt_no", F.inline(F.array("repeat", "not_enrolled")))
        .where(F.col("lines") >= F.when(F.col("finding") == "repeat", 2).otherwise(1))
    )
    return _gaps(lines).unionByName(found.select(
        "period_id", "finding", F.col("receipt_no").alias("first_no"), F.col("receipt_no").alias("last_no"), "lines",
        "amount", "student_ids"))


def reconcile_receipts(school: School) -> DataFrame:
    """Receipts that the cash desks' lists and the recorded payments don't agree on, with both amounts.

    ``not_recorded`` has lines but no payment, ``not_listed`` a payment but no line; the rest ``differs``: in student, amount
    or day, or by having several lines.
    """
    keys = ["period_id", "receipt_no"]
    receipt = F.struct("student_id", "amount", "paid_on")
    listed = school.cash_receipts.dropDuplicates(["line_id"]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(AMOUNT).alias("listed"), F.min(receipt).alias("line"))
    recorded = school.distinct_payments.select(*keys, F.col("amount").cast(AMOUNT).alias("recorded"), receipt.alias("payment"))
    agree = (F.col("lines") == 1) & F.col("line").eqNullSafe(F.col("payment"))
    nothing = F.lit(0).cast(AMOUNT)
    amounts = [F.coalesce(c, nothing).alias(c) for c in ("listed", "recorded")]
    finding = F.when(F.col("payment").isNull(), "not_recorded").when(F.col("lines").isNull(), "not_listed").otherwise("differs")
    return listed.join(recorded, keys, "full").where(~F.coalesce(agree, F.lit(False))).select(
        *keys, finding.alias("finding"), F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), *amounts,
        (amounts[0] - amounts[1]).cast(AMOUNT).alias("difference"))


def sign_in_alerts(school: School) -> DataFrame:
    """Sign-ins from a device that the person had never used before, other than their very first.

    ``new_ip`` tells whether the address was new as well, ``previous_at`` when they had signed in before. First uses are
    aggregates, combined before they are shuffled. The sign-in before is looked for within the day, and else is the last one
    of an earlier day, so an account that many people share is spread over as many tasks as it has days.
    """
    logins = school.logins.select("person_id", "login_id", "logged_at", "device", "ip", F.to_date("logged_at").alias("day"))
    devices = logins.where("device <> ''").groupBy("person_id", "device").agg(
        F.min(F.struct("logged_at", "login_id", "ip", "day")).alias("first")).select("person_id", "device", "first.*")
    addresses = logins.where("ip <> ''").groupBy("person_id", "ip").agg(
        F.min(F.struct("logged_at", "login_id")).alias("first")).select("person_id", "ip", F.col("first.login_id").alias("ip_from"))

    day = ["person_id", "day"]
    each = logins.select(*day, "login_id", "logged_at").repartition(*day).dropDuplicates([*day, "login_id"])
    last = logins.groupBy(*day).agg(F.max("logged_at").alias("last_at")).select(*day, F.max("last_at").over(
        Window.partitionBy("person_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("day_before"))
    before = each.withColumn("before", F.lag("logged_at").over(Window.partitionBy(*day).orderBy("logged_at", "login_id")))
    found = devices.join(before.drop("logged_at"), [*day, "login_id"]).join(last, day).withColumn(
        "previous_at", F.coalesce("before", "day_before")).where("previous_at is not null")
    return found.join(addresses, ["person_id", "ip"], "left").select(
        "login_id", "person_id", "logged_at", "previous_at", "device", empty_to_null("ip").alias("ip"),
        F.coalesce(F.col("ip_from") == F.col("login_id"), F.lit(False)).alias("new_ip"))


def account_usage(school: School) -> DataFrame:
    """Every person's sign-ins: how many, from how many devices, the first and the last, and where the last came from.

    People who never signed in stay, with counts of 0. Everything is combined before it is shuffled by person, so a
    shared account with a large part of all sign-ins is no heavier than others.
    """
    last = F.max_by(F.struct("device", "ip", "place"), F.struct("logged_at", "login_id"))
    usage = school.distinct_logins.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("sign_ins"), F.count_distinct(empty_to_null("device")).alias("devices"),
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"), last.alias("last"))
    none = F.lit(0).cast("bigint")
    return school.people.select("person_id", "username", "role", "has_password").join(
        usage, "person_id", "left").select(
        "person_id", "username", "role", "has_password", F.coalesce("sign_ins", none).alias("sign_ins"),
        F.coalesce("devices", none).alias("devices"), "first_at", "last_at",
        *(empty_to_null(F.col(f"last.{c}")).alias(f"last_{c}") for c in ("device", "ip", "place")))


def record_creators(school: School) -> DataFrame:
    """Who entered each school year, subject, class and person, and when. Records of unknown creators stay."""
    def records(source: str, key: str, code: str) -> DataFrame:
        return school.table(source).select(
            F.lit(source).alias("source"), F.col(key).alias("record_id"), F.col(code).alias("code"), "created_at",
            "created_by")

    everything = reduce(DataFrame.unionByName, [
        records("periods", "period_id", "code"), records("subjects", "subject_id", "code"),
        records("classes", "class_id", "code"), records("people", "person_id", "username")])
    # Few people enter records: once only they are left, adaptive execution can send them to every task.
    creators = school.people.select(
        F.col("person_id").alias("created_by"), F.col("username").alias("creator_username"),
        F.col("given_names").alias("creator_names")).join(
        everything.select("created_by").distinct(), "created_by", "left_semi")
    return everything.join(creators, "created_by", "left").select(
        "source", "record_id", "code", "created_at", "created_by", "creator_username", "creator_names")
