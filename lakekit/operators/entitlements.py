"""Entitlements from event logs: grants, ownership and shares.

The current state of anything edited by events is the latest event per
identity, taken with ``max_by(..., seq)`` in a hash aggregate whose partial step
runs map-side, so a hot catalog or share never concentrates its rows in one task.

Semantics:
* a revoke cancels only the identical grant (``ALL_PRIVILEGES`` and ``SELECT``
  are separate privileges);
* privileges granted or owned on an object hold on it and every object below it
  (catalog > schema > object); ownership acts as ``ALL_PRIVILEGES``;
* a group's privileges hold for the group and each member; groups do not nest;
* a share member is in when its latest event is ``ADD``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL_PRIVILEGES = "ALL_PRIVILEGES"

# The members of a set of groups are dealt over so many tasks.
TEAM_PARTS = 16

# Pairs of recipient and table that one task compares at most, on average.
PAIRS_PER_TASK = 1_000_000


def _latest_flag(events: DataFrame, keys: list[str], flag) -> DataFrame:
    """Per key tuple: whether the latest event (greatest ``seq``) satisfies ``flag``, and that seq.

    The flag travels as an integer so the aggregate keeps fixed-width buffers
    and runs as a hash aggregate with a map-side partial step.
    """
    return events.groupBy(*keys).agg(
        F.max_by(flag.cast("int"), F.col("seq")).alias("_in"),
        F.max("seq").alias("_seq"),
    )


def grant_state(events: DataFrame) -> DataFrame:
    """Current grants: one row per (securable_type, full_name, principal, privilege) granted.

    Privileges are read trimmed and upper-cased; ``granted_seq`` is the seq of the
    deciding GRANT.  Ownership events are not grants and are ignored here.
    """
    g = events.where(F.col("action").isin("GRANT", "REVOKE")).withColumn(
        "privilege", F.upper(F.trim(F.col("privilege")))
    )
    last = _latest_flag(g, ["securable_type", "full_name", "principal", "privilege"], F.col("action") == "GRANT")
    return last.where(F.col("_in") == 1).select(
        "securable_type", "full_name", "principal", "privilege", F.col("_seq").alias("granted_seq")
    )


def current_owners(events: DataFrame) -> DataFrame:
    """The owner of each object: the principal of its latest SET_OWNER event."""
    o = events.where(F.col("action") == "SET_OWNER")
    return o.groupBy("full_name").agg(F.max_by("principal", "seq").alias("owner"))


def ancestors_and_self(name) -> F.Column:
    """``a.b.c`` -> ``[a, a.b, a.b.c]``: the object and every object above it."""
    parts = F.split(name, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), ".")
    )


def _effective_parts(events: DataFrame, principal_groups: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Effective privileges in a short form, from which no row has to be removed after fanning out.

    Returns ``own``, ``shared`` and ``teams``.  ``own`` (``principal, full_name, privilege``) has what principals hold
    by their own grants and ownership only.  ``shared`` (``full_name, privilege, groups``) has the groups that
    hold a privilege on an object, and ``teams`` (``groups, principal``) the members of each such set of groups.
    """
    holdings = grant_state(events).select("principal", F.col("full_name").alias("holder"), "privilege").unionByName(
        current_owners(events).select(
            F.col("owner").alias("principal"), F.col("full_name").alias("holder"), F.lit(ALL_PRIVILEGES).alias("privilege")
        )
    ).where(F.col("principal").isNotNull()).distinct()
    members = principal_groups.select("group_name", "member").dropna().distinct()
    objects = events.select("full_name").distinct()
    # Each object paired with itself and its ancestors: a holding on any of them applies.
    covers = objects.select("full_name", F.explode(ancestors_and_self(F.col("full_name"))).alias("holder"))

    of_groups = holdings.join(members.select(F.col("group_name").alias("principal")).distinct(), "principal", "left_semi")
    shared = covers.join(of_groups, "holder").groupBy("full_name", "privilege").agg(
        F.sort_array(F.collect_set("principal")).alias("groups"))
    teams = (
        shared.select("groups").distinct()
        .select("groups", F.explode("groups").alias("group_name"))
        .join(members, "group_name")
        .select("groups", F.col("member").alias("principal"))
        .distinct()
    )

    # A holding below another one of the same principal and privilege adds no object.
    h, above = holdings.alias("h"), holdings.alias("above")
    places = h.select("h.*", F.explode(ancestors_and_self(F.col("h.holder"))).alias("place")).where("place <> holder").alias("p")
    same = (F.col("p.principal") == F.col("above.principal")) & F.col("p.privilege").eqNullSafe(F.col("above.privilege"))
    lower = places.join(above, same & (F.col("p.place") == F.col("above.holder")), "left_semi").alias("lower")
    highest = h.join(lower, (F.col("h.principal") == F.col("lower.principal")) & (F.col("h.holder") == F.col("lower.holder"))
                     & F.col("h.privilege").eqNullSafe(F.col("lower.privilege")), "left_anti")
    member_of = members.groupBy(F.col("member").alias("principal")).agg(F.collect_set("group_name").alias("member_of"))
    highest = highest.join(member_of, "principal", "left").alias("h")
    reached = highest.select("holder", "privilege").distinct().join(covers, "holder").alias("r")
    reached = reached.join(shared.alias("s"), (F.col("r.full_name") == F.col("s.full_name"))
                           & F.col("r.privilege").eqNullSafe(F.col("s.privilege")), "left").select("r.*", "s.groups").alias("r")
    own = highest.join(reached, (F.col("h.holder") == F.col("r.holder")) & F.col("h.privilege").eqNullSafe(F.col("r.privilege")))
    own = own.where(~F.coalesce(F.arrays_overlap("h.member_of", "r.groups"), F.lit(False)))
    return own.select("h.principal", "r.full_name", "h.privilege"), shared, teams


def effective_privileges(events: DataFrame, principal_groups: DataFrame) -> DataFrame:
    """Who holds which privilege on which object, after inheritance, groups and ownership.

    Objects are the names appearing in the event log.  One row per distinct
    ``(principal, full_name, privilege)``; ``ALL_PRIVILEGES`` is not expanded.  The
    result grows with members times objects, so its rows are made last and never shuffled.
    """
    own, shared, teams = _effective_parts(events, principal_groups)
    partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Large teams are split, so that one set of groups does not fill one task.
    shared = shared.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(TEAM_PARTS - 1))))
    teams = teams.withColumn("part", F.pmod(F.xxhash64("principal"), F.lit(TEAM_PARTS)).cast("int"))
    through_groups = shared.repartition(partitions, "groups", "part").join(
        teams.repartition(partitions, "groups", "part").hint("shuffle_hash"), ["groups", "part"])
    return own.unionByName(through_groups.select("principal", "full_name", "privilege"))


def redundant_grants(events: DataFrame, principal_groups: DataFrame) -> DataFrame:
    """Grants that can all be revoked together without anyone losing a privilege on any object.

    A grant is redundant if its principal, or a group that the principal is a member of, holds the same privilege on
    the same object or one above it through another grant or through ownership.  Covering grants are always further
    up (a group, or an object above), so of the grants that cover each other's holders one always stays.  A grant to a
    group is never covered by another group: its members would lose the privilege.

    Returns distinct ``(full_name, principal, privilege)``; grants without a privilege are left out.
    """
    name = ["full_name", "principal", "privilege"]
    grants = grant_state(events).where(F.col("privilege").isNotNull()).select(*name).distinct()
    owned = current_owners(events).select("full_name", F.col("owner").alias("principal"), F.lit(ALL_PRIVILEGES).alias("privilege"))
    held = grants.withColumn("owned", F.lit(False)).unionByName(owned.withColumn("owned", F.lit(True))).select(
        F.col("full_name").alias("place"), F.col("principal").alias("holder"), F.col("privilege").alias("held"), "owned")
    members = principal_groups.select("member", "group_name").distinct()
    groups = members.select(F.col("group_name").alias("member")).distinct()
    members = members.join(groups, "member", "left_anti")
    holders = grants.withColumn("holder", F.col("principal")).unionByName(
        grants.join(members, F.col("principal") == F.col("member")).select(*name, F.col("group_name").alias("holder")))
    covers = holders.select("*", F.explode(ancestors_and_self(F.col("full_name"))).alias("place"))
    itself = (covers["place"] == covers["full_name"]) & (covers["holder"] == covers["principal"])
    covered = (covers["place"] == held["place"]) & (covers["holder"] == held["holder"]) & (covers["privilege"] == held["held"])
    return covers.join(held, covered & (held["owned"] | ~itself), "left_semi").select(*name).distinct()


def share_membership(events: DataFrame) -> DataFrame:
    """Current members of each share: one row per (share_name, kind, member) in, with its deciding seq."""
    last = _latest_flag(events, ["share_name", "kind", "member"], F.upper(F.col("action")) == "ADD")
    return last.where(F.col("_in") == 1).select("share_name", "kind", "member", F.col("_seq").alias("last_seq"))


def share_entitlements(events: DataFrame) -> DataFrame:
    """Which recipient reads which table through which share (both currently in the share)."""
    m = share_membership(events)
    recipients = m.where(F.col("kind") == "RECIPIENT").select("share_name", F.col("member").alias("recipient"))
    tables = m.where(F.col("kind") == "TABLE").select("share_name", F.col("member").alias("table_name"))
    return recipients.join(tables, "share_name").select("recipient", "share_name", "table_name")


def access_review(events: DataFrame, principal_groups: DataFrame) -> DataFrame:
    """Per principal and privilege: how many objects it holds that privilege on.

    Counts the rows of ``effective_privileges`` without making them: objects held by the same groups
    are counted once for all of their members.
    """
    own, shared, teams = _effective_parts(events, principal_groups)
    counted = shared.groupBy("groups", "privilege").agg(F.count(F.lit(1)).alias("objects"))
    through_groups = counted.join(teams, "groups").select("principal", "privilege", "objects")
    counts = own.groupBy("principal", "privilege").agg(F.count(F.lit(1)).alias("objects")).unionByName(through_groups)
    return counts.groupBy("principal", "privilege").agg(F.sum("objects").alias("object_count"))


def permissions_on(grants: DataFrame, securable_type: str, full_name: str) -> DataFrame:
    """Current grants on one object: ``principal, privilege, granted_seq`` from ``grant_state`` output."""
    return grants.where(
        (F.col("securable_type") == securable_type) & (F.col("full_name") == full_name)
    ).select("principal", "privilege", "granted_seq")


def share_audit(events: DataFrame, first_seq: int, last_seq: int) -> DataFrame:
    """Tables that a recipient can read at one of two points of the share log but not at the other.

    ``gained`` is readable at ``last_seq`` only, ``lost`` at ``first_seq`` only.  A
    table that stays readable through another share is neither.  Both states come
    from one aggregate over the events.  Pairs are counted first, so that tasks
    keep their size however many there are.
    """
    added = (F.upper("action") == "ADD").cast("int")

    def state(seq: int) -> F.Column:
        return F.coalesce(F.max_by(added, F.when(F.col("seq") <= seq, F.col("seq"))), F.lit(0))

    members = (
        events.where(F.col("seq") <= last_seq)
        .groupBy("share_name", "kind", "member")
        .agg(state(first_seq).alias("before"), state(last_seq).alias("after"))
        .where((F.col("before") == 1) | (F.col("after") == 1))
    )

    def of_kind(kind: str, name: str) -> DataFrame:
        return members.where(F.col("kind") == kind).select("share_name", F.col("member").alias(name), "before", "after")

    sizes = members.groupBy("share_name").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in ["RECIPIENT", "TABLE"]])
    pairs = sizes.agg(F.sum(F.col("RECIPIENT").cast("double") * F.col("TABLE"))).first()[0] or 0
    recipients, tables = of_kind("RECIPIENT", "recipient").alias("r"), of_kind("TABLE", "table_name").alias("t")
    # A share holds a pair once, so pairs are dealt out before they are aggregated, not held by the task that joins a share.
    readable = (
        recipients.join(tables, "share_name")
        .select("recipient", "table_name", *[(F.col(f"r.{c}") * F.col(f"t.{c}")).alias(c) for c in ["before", "after"]])
        .where("before + after > 0")
        .repartition(int(pairs // PAIRS_PER_TASK) + 1, "recipient", "table_name")
        .groupBy("recipient", "table_name")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
    )
    return readable.where(F.col("before") != F.col("after")).select(
        "recipient", "table_name", F.when(F.col("after") == 1, "gained").otherwise("lost").alias("change")
    )


def shared_tables(events: DataFrame, tables: DataFrame) -> DataFrame:
    """Recipients who can read any of ``tables`` (``table_name`` in lower case, ``depth``), and through how many shares.

    Other tables leave before recipients are joined, so only wanted pairs are made.
    """
    members = share_membership(events)
    recipients = members.where(F.col("kind") == "RECIPIENT").select("share_name", F.col("member").alias("recipient"))
    wanted = (
        members.where(F.col("kind") == "TABLE")
        .select("share_name", F.lower(F.trim("member")).alias("table_name"))
        .distinct()
        .join(tables, "table_name")
    )
    return wanted.join(recipients, "share_name").groupBy("recipient", "table_name", "depth").agg(
        F.count(F.lit(1)).alias("share_count")
    )
