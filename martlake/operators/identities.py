"""People who are registered under several customer ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.operators.components import connected_components
from martlake.sinks.staged import materialise

# Names of one person differ by at most this many characters inserted, deleted or replaced.
NAME_EDITS = 2
PHONE_DIGITS = 9


def _plain(text: str) -> Column:
    """Lower case, trimmed, with single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def contacts(customers: DataFrame) -> DataFrame:
    """One row per customer and way to reach them: email address, or the last digits of the phone number."""
    digits = F.regexp_replace("phone", r"\D", "")
    ways = F.array(
        F.concat(F.lit("@"), F.nullif(_plain("email"), F.lit(""))),
        F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))),
    )
    rows = customers.select("id", _plain("name").alias("name"), F.explode(F.array_compact(ways)).alias("contact"))
    return rows.filter("name IS NOT NULL")


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of ids in ``names`` (contact, name, id) that share a contact and have names within two edits.

    Two edits leave one of three parts of the shorter name whole, at most two
    places away from where it was.  Names meet only in such a part, so the names
    at a busy contact, such as a firm's phone, are not all compared.
    """
    part_start, part_length = "(i * n div 3)", "((i + 1) * n div 3 - i * n div 3)"
    own = f"transform(sequence(0, 2), i -> struct(n, i, substring(name, int({part_start}) + 1, int({part_length})) AS part))"
    places = f"sequence(greatest(int({part_start}) - {NAME_EDITS}, 0), least(int({part_start}) + {NAME_EDITS}, length(name) - int({part_length})))"
    looked_up = (
        f"array_distinct(flatten(transform(sequence(greatest(length(name) - {NAME_EDITS}, 0), length(name)), n -> flatten(transform(sequence(0, 2), i -> "
        f"transform({places}, at -> struct(n, i, substring(name, at + 1, int({part_length})) AS part)))))))"
    )
    sized = names.withColumn("n", F.length("name"))
    shorter = sized.select("contact", F.col("name").alias("a_name"), F.col("id").alias("a"), F.explode(F.expr(own)).alias("key"))
    longer = names.select("contact", F.col("name").alias("b_name"), F.col("id").alias("b"), F.explode(F.expr(looked_up)).alias("key"))
    keys = ["contact", "n", "i", "part"]
    met = shorter.select("*", "key.*").join(longer.select("*", "key.*"), keys)
    return met.filter((F.col("a_name") != F.col("b_name")) & (F.levenshtein("a_name", "b_name", NAME_EDITS) >= 0)).select("a", "b")


def people(customers: DataFrame) -> DataFrame:
    """Each customer id with the person it belongs to: the lowest id among the person's records, and their number.

    Two records are linked if they share an email address or phone number and
    their names differ by at most two edits; linked records are one person,
    also through others.  Records without a name or a contact stand alone.
    """
    reached = materialise(contacts(customers), "contacts")
    names = reached.groupBy("contact", "name").agg(F.min("id").alias("first"))
    same_name = reached.join(names, ["contact", "name"]).filter("id <> first").select("id", "first")
    shared = names.groupBy("contact").agg(F.count("*").alias("names")).filter("names > 1").select("contact")
    similar = similar_names(names.join(shared, "contact").select("contact", "name", F.col("first").alias("id")))
    groups = connected_components(same_name.union(similar))
    persons = customers.select(F.col("id").alias("customer_id")).join(groups, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("person_id")
    )
    return persons.join(persons.groupBy("person_id").agg(F.count("*").alias("records")), "person_id").select("customer_id", "person_id", "records")
