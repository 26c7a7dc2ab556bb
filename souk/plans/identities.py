"""User accounts that belong to the same person."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from souk.config import fresh_dir
from souk.plans.customers import WHITE_SPACE
from souk.sinks.store import WarehouseStore
from souk.sources.tables import source_table


@pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Unicode form NFC, in which an accented letter is written in one way only."""
    return texts.str.normalize("NFC")


def clean(text: str) -> Column:
    """Lower case without white space around it; NULL where nothing is left."""
    return F.nullif(composed(F.lower(F.btrim(text, F.lit(WHITE_SPACE)))), F.lit(""))


def shared_contacts(users: DataFrame) -> DataFrame:
    """(user_id, kind, first): the accounts that share an e-mail, or both name and phone number.

    ``first`` is the smallest account with the same contact and stands for it.
    """
    cleaned = users.select("user_id", clean("email").alias("email"), clean("name").alias("name"),
                           F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit("")).alias("digits"))
    by_email = cleaned.where("email is not null").select("user_id", F.lit("email").alias("kind"), F.col("email").alias("contact"))
    by_name = cleaned.where("name is not null and digits is not null").select(
        "user_id", F.lit("name").alias("kind"), F.concat_ws(" ", "digits", "name").alias("contact"))
    contacts = by_email.unionByName(by_name)
    shared = contacts.groupBy("kind", "contact").agg(
        F.min("user_id").alias("first"), F.max("user_id").alias("last")).where("first < last").drop("last")
    return contacts.join(shared, ["kind", "contact"]).select("user_id", "kind", "first")


def persons(users: DataFrame, store: WarehouseStore) -> DataFrame:
    """(user_id, person_id, accounts) for every account.

    A person is named by the smallest of its accounts. Each pass gives an account, and
    the one it was named by, the smallest name among those it shares a contact with, and then
    the name which that account has itself. So groups merge whole and long chains shrink
    by jumps. Names only get smaller; when their sum stays the same, all accounts of a
    person agree. Each pass is stored, and only the sum reaches the driver.
    """
    store.write_table("shared_contacts", shared_contacts(users))
    links = store.table("shared_contacts")
    store.write_table("persons", links.groupBy("user_id").agg(F.min("first").alias("person_id")))
    before = None
    while True:
        named = store.table("persons")
        total = named.agg(F.sum(F.col("person_id").cast("decimal(38,0)"))).first()[0]
        if total == before:
            break
        before = total
        linked = links.join(named, "user_id")
        smallest = linked.groupBy("kind", "first").agg(F.min("person_id").alias("nearest"))
        offers = linked.join(smallest, ["kind", "first"]).select(
            F.explode(F.array("user_id", "person_id")).alias("user_id"), "nearest")
        store.write_table("nearest", offers.groupBy("user_id").agg(F.min("nearest").alias("person_id")))
        nearest = store.table("nearest")
        onward = nearest.select(F.col("user_id").alias("person_id"), F.col("person_id").alias("onward"))
        store.write_table("persons", nearest.join(onward, "person_id").select("user_id", F.col("onward").alias("person_id")))
    sizes = named.groupBy("person_id").agg(F.count("*").alias("accounts"))
    return users.select("user_id").join(named.join(sizes, "person_id"), "user_id", "left").select(
        "user_id", F.coalesce("person_id", "user_id").alias("person_id"), F.coalesce("accounts", F.lit(1)).alias("accounts"))


def customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind every user account, so that repeat customers don't count as new ones."""
    return persons(source_table(spark, folder, "users"), WarehouseStore(spark, fresh_dir(spark, "identities")))


CUSTOMER_IDENTITIES_SQL = f"""
WITH RECURSIVE cleaned AS (
    SELECT user_id, nullif(nfc_normalize(lower(trim(email, '{WHITE_SPACE}'))), '') AS email,
           nullif(nfc_normalize(lower(trim(name, '{WHITE_SPACE}'))), '') AS name,
           nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS digits
    FROM src_users
), links AS (
    SELECT a.user_id, b.user_id AS other FROM cleaned AS a JOIN cleaned AS b ON a.email = b.email
    UNION SELECT a.user_id, b.user_id FROM cleaned AS a JOIN cleaned AS b ON a.name = b.name AND a.digits = b.digits
), reached AS (
    SELECT user_id, user_id AS other FROM cleaned
    UNION SELECT r.user_id, l.other FROM reached AS r JOIN links AS l ON l.user_id = r.other
)
SELECT user_id, min(other) AS person_id, count(*) AS accounts FROM reached GROUP BY user_id
"""
