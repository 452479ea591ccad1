"""Records of one person that are stored under several customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.operators.graph import connected_components


def name_links(names: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between ``names`` (``node``, ``born``, ``name``; distinct by date and name) one character apart.

    A name is compared through its cuts: what is left when one character is taken out.  Names that leave the same cut at the
    same position differ in that character only; a name that equals another's cut lacks one character.
    So each name meets only names it matches, however many share a date.
    """
    position = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("position")
    cuts = names.where(F.length("name") > 0).select("node", "born", "name", position).select(
        "node", "born", "position", F.concat(
            F.expr("substring(name, 1, position - 1)"), F.expr("substring(name, position + 1)")).alias("cut"))
    # Names that share a cut and its position differ in one character, so there are no more of them than characters.
    replaced = (cuts.groupBy("born", "position", "cut").agg(F.min("node").alias("a"), F.collect_list("node").alias("nodes"))
                .where(F.size("nodes") > 1).select("a", F.explode("nodes").alias("b")).where("a != b"))
    shorter = names.select("born", F.col("name").alias("cut"), F.col("node").alias("a"))
    dropped = cuts.select("born", "cut", F.col("node").alias("b")).distinct().join(shorter, ["born", "cut"]).select("a", "b")
    return replaced.unionAll(dropped)


def customer_matches(records: DataFrame) -> DataFrame:
    """Give every person one id, although their names are spelt differently under several customer ids.

    Two records match if they have the same ``date_of_birth`` and their full names are equal or differ by one
    inserted, deleted or replaced character; matches of matches are the same person.  ``records`` has one row per
    ``customer_id``.  Without a date or one of the names a record matches nothing.

    Returns ``customer_id``, ``person_id`` (the person's smallest customer id) and ``record_count`` (the person's records).
    """
    full = F.concat("first_name", F.lit(" "), "last_name")
    people = records.select("customer_id", F.col("date_of_birth").alias("born"), full.alias("name"))
    known = people.where(F.col("born").isNotNull() & F.col("name").isNotNull())
    names = known.groupBy("born", "name").agg(F.min("customer_id").alias("node"))
    person = names.join(connected_components(name_links(names)), "node", "left").select(
        "born", "name", F.coalesce("component", "node").alias("person"))
    found = people.join(person, ["born", "name"], "left").select(
        "customer_id", F.coalesce("person", "customer_id").alias("person_id"))
    return found.join(found.groupBy("person_id").agg(F.count(F.lit(1)).alias("record_count")), "person_id").select(
        "customer_id", "person_id", "record_count")
