import random
from collections import Counter

import pytest

from lakekit.operators import entitlements, security
from lakekit.plans import governance_jobs as g
from tests.compare import assert_same_rows

CASES = [
    (g.row_filter_job, g.ROW_FILTER_SQL),
    (g.row_filter_by_region_job, g.ROW_FILTER_BY_REGION_SQL),
    (g.row_filter_by_mapping_job, g.ROW_FILTER_BY_MAPPING_SQL),
    (g.mask_columns_job, g.MASK_COLUMNS_SQL),
    (g.mask_presets_job, g.MASK_PRESETS_SQL),
    (g.secure_profile_view_job, g.SECURE_PROFILE_VIEW_SQL),
    (g.grant_state_job, g.GRANT_STATE_SQL),
    (g.effective_privileges_job, g.EFFECTIVE_PRIVILEGES_SQL),
    (g.share_entitlements_job, g.SHARE_ENTITLEMENTS_SQL),
    (g.share_contents_job, g.SHARE_CONTENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_governance_jobs_match_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), tables, sql)


def test_row_filter_by_user_matches_sql(spark, tables):
    profiles = spark.read.parquet(f"{tables}/account_profiles.parquet")
    user = profiles.orderBy("customer_id").first().owner_email
    assert_same_rows(g.row_filter_by_user_job(spark, tables, user), tables, g.ROW_FILTER_BY_USER_SQL)


def _profiles(spark):
    # Made-up profiles for the test; card numbers are not real.
    rows = [
        (1, "u1@emea.x", "EU", "a@x.com", "555", "1111-2222-3333-4444"),
        (2, "U1@EMEA.X", "eu", None, None, "12"),
        (3, "u2@apac.x", "APAC", "b@x.com", "556", None),
        (4, "u3@amer.x", None, "c@x.com", "557", ""),
    ]
    return spark.createDataFrame(rows, "customer_id long, owner_email string, region string, email string, phone string, credit_card string")


def test_masks_keep_position_and_hide_raw_values(spark):
    df = _profiles(spark)
    out = security.mask_columns(df, {"email": "CASE WHEN email IS NOT NULL THEN 'redacted' END", "credit_card": "right(credit_card, 4)"})
    assert out.columns == df.columns
    rows = {r.customer_id: r for r in out.collect()}
    assert rows[1].credit_card == "4444" and rows[2].credit_card == "12" and rows[3].credit_card is None
    assert rows[2].email is None and rows[1].email == "redacted"
    with pytest.raises(ValueError):
        security.mask_columns(df, {"nope": "1"})


def test_mask_presets_by_group(spark):
    out = security.mask_for_viewers(_profiles(spark), {"both": ["pii_readers", "pci_readers"], "none": []})
    rows = {(r.viewer, r.customer_id): r for r in out.collect()}
    assert rows[("none", 2)].email == "*** MASKED ***" and rows[("none", 1)].phone is None
    assert rows[("none", 1)].credit_card == "****-****-****-4444"
    assert rows[("none", 3)].credit_card is None
    assert rows[("both", 1)].credit_card == "1111-2222-3333-4444" and rows[("both", 1)].email == "a@x.com"


def test_region_rules_and_user_filter(spark):
    df = _profiles(spark)
    out = security.row_filter_by_region(df, ["x@emea.y", "y@apac.y", "z@else.y"])
    assert sorted((r.viewer, r.customer_id) for r in out.collect()) == [("x@emea.y", 1), ("y@apac.y", 3)]
    assert [r.customer_id for r in security.row_filter_by_user(df, "u1@emea.x").collect()] == [1]


def test_mapping_unmapped_user_sees_nothing(spark):
    df = _profiles(spark)
    access = spark.createDataFrame([("g1", "EU"), ("u1", "EU"), ("u1", "EU"), ("u2", "APAC")], "principal string, region string")
    groups = spark.createDataFrame([("u1", "g1"), ("u3", "g1")], "member string, group_name string")
    viewers = spark.createDataFrame([("u1",), ("u3",), ("nobody",)], "viewer string")
    out = security.row_filter_by_mapping(df, viewers, access, groups)
    assert sorted((r.viewer, r.customer_id) for r in out.collect()) == [("u1", 1), ("u3", 1)]


def test_revoke_cancels_only_identical_grant_and_inheritance(spark):
    ev = spark.createDataFrame(
        [
            (1, "GRANT", "CATALOG", "c", "alice", "ALL_PRIVILEGES"),
            (2, "GRANT", "TABLE", "c.s.t", "alice", " select"),
            (3, "REVOKE", "TABLE", "c.s.t", "alice", "SELECT"),
            (4, "REVOKE", "TABLE", "c.s.t", "bob", "MODIFY"),
            (5, "SET_OWNER", "SCHEMA", "c.s", "team", None),
            (6, "GRANT", "SCHEMA", "c.s", "team", "USE SCHEMA"),
        ],
        "seq long, action string, securable_type string, full_name string, principal string, privilege string",
    )
    state = {(r.full_name, r.principal, r.privilege) for r in entitlements.grant_state(ev).collect()}
    assert state == {("c", "alice", "ALL_PRIVILEGES"), ("c.s", "team", "USE SCHEMA")}
    groups = spark.createDataFrame([("carol", "team")], "member string, group_name string")
    eff = {tuple(r) for r in entitlements.effective_privileges(ev, groups).collect()}
    assert ("carol", "c.s.t", "ALL_PRIVILEGES") in eff and ("team", "c.s.t", "USE SCHEMA") in eff
    assert ("alice", "c.s.t", "ALL_PRIVILEGES") in eff and ("team", "c", "ALL_PRIVILEGES") not in eff


def test_access_review_matches_sql(spark, tables):
    assert_same_rows(g.access_review_job(spark, tables), tables, g.ACCESS_REVIEW_SQL)


def test_permissions_on_one_object(spark, tables):
    grants = g.grant_state_job(spark, tables)
    one = grants.select("securable_type", "full_name").first()
    listed = entitlements.permissions_on(grants, one.securable_type, one.full_name)
    assert listed.count() == grants.where(
        (grants.securable_type == one.securable_type) & (grants.full_name == one.full_name)
    ).count() > 0


@pytest.mark.parametrize("table", ["tables", "odd_tables"])
def test_redundant_grants_match_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    assert_same_rows(g.redundant_grants_job(spark, folder), folder, g.REDUNDANT_GRANTS_SQL)


def _effective(grants, owners, members, objects):
    """Every (principal, object, privilege) that holds, by trying each holding on each object."""
    holdings = set(grants) | {(o, p, "ALL_PRIVILEGES") for o, p in owners.items()}
    return {(who, obj, privilege) for place, holder, privilege in holdings for obj in objects
            if obj == place or obj.startswith(place + ".") for who in [holder, *(m for m, group in members if group == holder)]}


def test_redundant_grants_are_exactly_those_nobody_needs(spark):
    draw = random.Random(5)
    objects = ["a", "a.b", "a.b.c", "a.b.d", "a.e", "ab", "ab.c"]
    members = [("u1", "g1"), ("u2", "g1"), ("u2", "g2"), ("u2", "g2")]
    events, grants, owners = [], set(), {}
    for seq in range(60):
        obj, who = draw.choice(objects), draw.choice(["u1", "u2", "u3", "g1", "g2"])
        if draw.random() < 0.1:
            events.append((seq, "SET_OWNER", "TABLE", obj, who, None))
            owners[obj] = who
        else:
            privilege = draw.choice(["SELECT", "select", "ALL_PRIVILEGES"])
            events.append((seq, "GRANT", draw.choice(["TABLE", "VIEW"]), obj, who, privilege))
            grants.add((obj, who, privilege.upper()))
    log = spark.createDataFrame(events, "seq long, action string, securable_type string, full_name string, principal string, privilege string")
    groups = spark.createDataFrame(members, "member string, group_name string")
    found = {tuple(r) for r in entitlements.redundant_grants(log, groups).collect()}
    everything = _effective(grants, owners, members, objects)
    assert found and found < grants
    assert _effective(grants - found, owners, members, objects) == everything
    assert all(_effective(grants - found - {g}, owners, members, objects) != everything for g in grants - found)


def _random_grants(spark):
    """Events on nested objects with ownership, groups, a group in a group and NULL privileges; also what they should give."""
    draw = random.Random(11)
    objects = ["a", "a.b", "a.b.c", "a.b.d", "a.e", "ab", "ab.c"]
    members = [("u1", "g1"), ("u2", "g1"), ("u2", "g2"), ("u2", "g2"), ("g2", "g1"), ("u4", "g2")]
    events, grants, owners = [], set(), {}
    for seq in range(25):
        obj, who = draw.choice(objects), draw.choice(["u1", "u2", "u3", "g1", "g2"])
        if draw.random() < 0.2:
            events.append((seq, "SET_OWNER", "TABLE", obj, who, None))
            owners[obj] = who
        else:
            privilege = draw.choice(["SELECT", "MODIFY", None])
            events.append((seq, "GRANT", "TABLE", obj, who, privilege))
            grants.add((obj, who, privilege))
    log = spark.createDataFrame(events, "seq long, action string, securable_type string, full_name string, principal string, privilege string")
    groups = spark.createDataFrame(members, "member string, group_name string")
    return log, groups, _effective(grants, owners, members, {e[3] for e in events})


def test_effective_privileges_are_distinct_without_a_shuffle_of_the_result(spark):
    log, groups, expected = _random_grants(spark)
    found = entitlements.effective_privileges(log, groups)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == {(who, obj, privilege) for who, obj, privilege in expected}
    assert found._jdf.queryExecution().optimizedPlan().nodeName() == "Union"


def test_access_review_counts_objects_from_the_events(spark):
    log, groups, expected = _random_grants(spark)
    counts = Counter((who, privilege) for who, _, privilege in expected)
    found = [tuple(r) for r in entitlements.access_review(log, groups).collect()]
    assert len(found) == len(counts) and {(who, privilege): n for who, privilege, n in found} == counts


def test_share_audit_deals_pairs_over_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(entitlements, "PAIRS_PER_TASK", 10)
    members = [("RECIPIENT", f"r{i}") for i in range(10)] + [("TABLE", f"t{i}") for i in range(10)]
    rows = [(seq, "ADD", "s", kind, member) for seq, (kind, member) in enumerate(members, 1)]
    events = spark.createDataFrame(rows, "seq long, action string, share_name string, kind string, member string")
    changes = entitlements.share_audit(events, 0, 20)
    assert changes.rdd.getNumPartitions() == 11
    assert {tuple(r) for r in changes.collect()} == {(f"r{i}", f"t{j}", "gained") for i in range(10) for j in range(10)}
