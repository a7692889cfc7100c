"""Identity resolution: group a person's accounts by shared emails and phone numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)

from tillhouse.relational.components import connected_components
from tillhouse.relational.skew import salted_join

# A token (email or phone) shared by more accounts than this is ignored as a placeholder value.
MAX_ACCOUNTS_PER_TOKEN = 10
MIN_PHONE_DIGITS = 7

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def resolve_identities(
    customers: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_TOKEN
) -> DataFrame:
    """Assign each account a `person_id`, the smallest id in its connected component.

    `accounts` is the number of accounts in that component.
    """
    members = connected_components(build_account_edges(customers, max_accounts))
    persons = members.groupBy("component").agg(
        F.min("node").alias("person_id"), count("*").alias("accounts")
    )
    linked = salted_join(members, persons, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    return customers.join(linked, "customer_id", "left").select(
        "customer_id",
        coalesce("person_id", "customer_id").alias("person_id"),
        coalesce("accounts", lit(1)).alias("accounts"),
    )


def build_account_edges(customers: DataFrame, max_accounts: int) -> DataFrame:
    """Build (`node`, `neighbour`) edges from accounts sharing a token to the smallest such id."""
    email = translate(trim("email"), _UPPER_CASE, _UPPER_CASE.lower())
    phone = regexp_replace("phone", "[^0-9]", "")
    contacts = array(
        when(email.contains("@"), email), when(length(phone) >= MIN_PHONE_DIGITS, phone)
    )
    tokens = customers.select(
        col("customer_id").alias("node"), explode(contacts).alias("token")
    )
    valid_tokens = tokens.dropna()
    shared_tokens = (
        valid_tokens.groupBy("token")
        .agg(count("*").alias("holders"), F.min("node").alias("neighbour"))
        .where(col("holders").between(2, max_accounts))
    )
    return salted_join(valid_tokens, shared_tokens, ["token"]).select(
        "node", "neighbour"
    )
