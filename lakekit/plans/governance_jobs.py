"""Security and entitlement jobs: secure views over account profiles, and audits of
grants, ownership and shares from their event logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.defaults import REPORT_AS_OF
from lakekit.operators import entitlements, lineage, refine, security
from lakekit.operators.anonymity import anonymous_groups
from lakekit.sources.tables import read_table

PROFILES = "account_profiles"

# The raw customer data whose spread the sharing report follows.
PERSONAL_DATA_TABLE = "main.bronze.raw_customers"

# Standard audit viewers: three directory users chosen by name pattern and one
# user who is in no directory group.
AUDIT_VIEWERS = ["u00000%", "u00001%", "u00002%", "nobody@hq.corp.example"]

# Viewers of the region rule report, one per domain rule and one for the default.
REGION_VIEWERS = ["a@emea.corp.example", "b@apac.corp.example", "c@amer.corp.example"]

# Viewers of the mask preset report and the reader groups each belongs to.
MASK_VIEWERS = {"both": ["pii_readers", "pci_readers"], "pii": ["pii_readers"], "none": []}

# Column masks of the redacted profile view.
REDACTION_MASKS = {
    "email": "CASE WHEN email IS NOT NULL THEN 'redacted' END",
    "credit_card": "right(credit_card, 4)",
}


def resolve_viewers(spark: SparkSession, principal_groups: DataFrame, viewers: list[str]) -> DataFrame:
    """Viewers as a one-column DataFrame ``viewer``.

    An entry containing ``%`` is a LIKE pattern matched against the members of
    the principal directory; any other entry is taken as a user name as given.
    """
    patterns = [v for v in viewers if "%" in v]
    names = [v for v in viewers if "%" not in v]
    parts = []
    if patterns:
        cond = reduce(lambda a, b: a | b, [F.col("member").like(p) for p in patterns])
        parts.append(principal_groups.where(cond).select(F.col("member").alias("viewer")))
    if names:
        parts.append(spark.createDataFrame([(n,) for n in names], "viewer string"))
    return reduce(DataFrame.unionByName, parts).distinct()


def row_filter_job(spark: SparkSession, tables_dir: str, predicate: str = "region = 'EU'",
                   view_name: str = "account_profiles_filtered") -> DataFrame:
    return security.row_filter(read_table(spark, tables_dir, PROFILES), predicate, view_name)


def row_filter_by_user_job(spark: SparkSession, tables_dir: str, user: str | None = None) -> DataFrame:
    """Rows owned by ``user`` (default: the session's ``current_user()``)."""
    return security.row_filter_by_user(read_table(spark, tables_dir, PROFILES), user)


def row_filter_by_region_job(spark: SparkSession, tables_dir: str, viewers=None, default_region: str = "US") -> DataFrame:
    return security.row_filter_by_region(
        read_table(spark, tables_dir, PROFILES), list(viewers or REGION_VIEWERS), default_region=default_region
    )


def row_filter_by_mapping_job(spark: SparkSession, tables_dir: str, viewers=None) -> DataFrame:
    groups = read_table(spark, tables_dir, "principal_groups")
    who = resolve_viewers(spark, groups, list(viewers or AUDIT_VIEWERS))
    return security.row_filter_by_mapping(
        read_table(spark, tables_dir, PROFILES), who, read_table(spark, tables_dir, "region_access"), groups
    )


def mask_columns_job(spark: SparkSession, tables_dir: str, masks=None,
                     view_name: str = "account_profiles_redacted") -> DataFrame:
    return security.mask_columns(read_table(spark, tables_dir, PROFILES), masks or REDACTION_MASKS, view_name)


def mask_presets_job(spark: SparkSession, tables_dir: str, viewer_groups=None) -> DataFrame:
    return security.mask_for_viewers(read_table(spark, tables_dir, PROFILES), viewer_groups or MASK_VIEWERS)


def secure_profile_view_job(spark: SparkSession, tables_dir: str, viewers=None) -> DataFrame:
    groups = read_table(spark, tables_dir, "principal_groups")
    who = resolve_viewers(spark, groups, list(viewers or AUDIT_VIEWERS))
    return security.secure_view(
        read_table(spark, tables_dir, PROFILES), who, read_table(spark, tables_dir, "region_access"), groups
    )


def anonymous_profiles_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Customer counts for outside recipients, in groups of at least ``k`` people by birth date and postcode."""
    return anonymous_groups(refine.silver_latest(read_table(spark, tables_dir, "bronze_customers"), REPORT_AS_OF), k)


def grant_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entitlements.grant_state(read_table(spark, tables_dir, "grant_events"))


def effective_privileges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entitlements.effective_privileges(
        read_table(spark, tables_dir, "grant_events"), read_table(spark, tables_dir, "principal_groups")
    )


def redundant_grants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants to revoke in a clean-up: inheritance, groups or ownership give the same privilege."""
    return entitlements.redundant_grants(
        read_table(spark, tables_dir, "grant_events"), read_table(spark, tables_dir, "principal_groups")
    )


def access_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per principal and privilege, the number of objects it reaches after inheritance and groups."""
    return entitlements.access_review(
        read_table(spark, tables_dir, "grant_events"), read_table(spark, tables_dir, "principal_groups")
    )


def share_entitlements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entitlements.share_entitlements(read_table(spark, tables_dir, "share_events"))


def share_contents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entitlements.share_membership(read_table(spark, tables_dir, "share_events"))


def share_audit_job(spark: SparkSession, tables_dir: str, first_seq: int | None = None,
                    last_seq: int | None = None) -> DataFrame:
    """Tables that recipients gained or lost between two events, by default over the later half of the share log."""
    events = read_table(spark, tables_dir, "share_events")
    if first_seq is None or last_seq is None:
        seqs = events.agg(F.min("seq").alias("least"), F.max("seq").alias("greatest")).first()
        least, greatest = seqs.least or 0, seqs.greatest or 0
        first_seq = (least + greatest) // 2 if first_seq is None else first_seq
        last_seq = greatest if last_seq is None else last_seq
    return entitlements.share_audit(events, first_seq, last_seq)


def shared_personal_data_job(spark: SparkSession, tables_dir: str, start: str = PERSONAL_DATA_TABLE) -> DataFrame:
    """Outside recipients who can read ``start`` or a table derived from it through any chain of flows."""
    edges = lineage.lineage_edges(read_table(spark, tables_dir, "lineage_flows"))
    starts = spark.createDataFrame([(start,)], "start_table string")
    derived = lineage.lineage_closure(edges, starts, "downstream").select(F.col("related_table").alias("table_name"), "depth")
    itself = starts.select(lineage.normalise_name("start_table").alias("table_name"), F.lit(0).alias("depth"))
    return entitlements.shared_tables(read_table(spark, tables_dir, "share_events"), itself.unionByName(derived))


# --- reference SQL (DuckDB) --------------------------------------------------

_PROFILE_COLUMNS = "p.customer_id, p.owner_email, p.region, p.email, p.phone, p.credit_card"

ROW_FILTER_SQL = "SELECT * FROM account_profiles WHERE region = 'EU'"

ROW_FILTER_BY_USER_SQL = """
SELECT * FROM account_profiles
WHERE owner_email = (SELECT owner_email FROM account_profiles ORDER BY customer_id LIMIT 1)
"""

ROW_FILTER_BY_REGION_SQL = f"""
WITH v(viewer) AS (VALUES ('a@emea.corp.example'), ('b@apac.corp.example'), ('c@amer.corp.example')),
vr AS (
    SELECT viewer, CASE WHEN viewer LIKE '%@emea%' THEN 'EU'
                        WHEN viewer LIKE '%@apac%' THEN 'APAC' ELSE 'US' END AS region
    FROM v
)
SELECT vr.viewer, {_PROFILE_COLUMNS}
FROM vr JOIN account_profiles p ON p.region = vr.region
"""

_AUDIT_VIEWERS_CTE = """
v AS (
    SELECT DISTINCT member AS viewer FROM principal_groups
    WHERE member LIKE 'u00000%' OR member LIKE 'u00001%' OR member LIKE 'u00002%'
    UNION SELECT 'nobody@hq.corp.example'
),
vr AS (
    SELECT v.viewer, ra.region FROM v JOIN region_access ra ON ra.principal = v.viewer
    UNION
    SELECT v.viewer, ra.region FROM v JOIN principal_groups g ON g.member = v.viewer
                                     JOIN region_access ra ON ra.principal = g.group_name
)"""

ROW_FILTER_BY_MAPPING_SQL = f"""
WITH {_AUDIT_VIEWERS_CTE}
SELECT vr.viewer, {_PROFILE_COLUMNS}
FROM vr JOIN account_profiles p ON p.region = vr.region
"""

MASK_COLUMNS_SQL = """
SELECT customer_id, owner_email, region,
       CASE WHEN email IS NOT NULL THEN 'redacted' END AS email,
       phone, right(credit_card, 4) AS credit_card
FROM account_profiles
"""

_MASKED_SELECT = """
SELECT viewer, p.customer_id, p.owner_email, p.region,
       CASE WHEN pii THEN p.email ELSE '*** MASKED ***' END AS email,
       CASE WHEN pii THEN p.phone END AS phone,
       CASE WHEN pci THEN p.credit_card ELSE '****-****-****-' || right(p.credit_card, 4) END AS credit_card"""

MASK_PRESETS_SQL = f"""
WITH v(viewer, pii, pci) AS (VALUES ('both', true, true), ('pii', true, false), ('none', false, false))
{_MASKED_SELECT}
FROM v, account_profiles p
"""

SECURE_PROFILE_VIEW_SQL = f"""
WITH {_AUDIT_VIEWERS_CTE},
flags AS (
    SELECT v.viewer,
           coalesce(bool_or(g.group_name = 'pii_readers'), false) AS pii,
           coalesce(bool_or(g.group_name = 'pci_readers'), false) AS pci
    FROM v LEFT JOIN principal_groups g ON g.member = v.viewer
    GROUP BY v.viewer
),
allowed AS (SELECT vr.viewer, vr.region, f.pii, f.pci FROM vr JOIN flags f USING (viewer))
{_MASKED_SELECT}
FROM allowed JOIN account_profiles p ON p.region = allowed.region
"""

_GRANT_STATE_CTE = """
g AS (
    SELECT securable_type, full_name, principal, upper(trim(privilege)) AS privilege, action, seq
    FROM grant_events WHERE action IN ('GRANT', 'REVOKE')
),
gs AS (
    SELECT securable_type, full_name, principal, privilege, max(seq) AS granted_seq
    FROM g GROUP BY ALL HAVING arg_max(action, seq) = 'GRANT'
)"""

GRANT_STATE_SQL = f"""
WITH {_GRANT_STATE_CTE}
SELECT securable_type, full_name, principal, privilege, granted_seq FROM gs
"""

EFFECTIVE_PRIVILEGES_SQL = f"""
WITH {_GRANT_STATE_CTE},
own AS (SELECT full_name, arg_max(principal, seq) AS owner FROM grant_events WHERE action = 'SET_OWNER' GROUP BY full_name),
hold AS (
    SELECT principal, full_name AS holder, privilege FROM gs
    UNION ALL SELECT owner, full_name, 'ALL_PRIVILEGES' FROM own
),
obj AS (SELECT DISTINCT full_name FROM grant_events),
cov AS (
    SELECT full_name, full_name AS holder FROM obj
    UNION ALL SELECT full_name, split_part(full_name, '.', 1) FROM obj WHERE full_name LIKE '%.%'
    UNION ALL SELECT full_name, split_part(full_name, '.', 1) || '.' || split_part(full_name, '.', 2)
              FROM obj WHERE full_name LIKE '%.%.%'
),
on_obj AS (SELECT h.principal, c.full_name, h.privilege FROM cov c JOIN hold h ON h.holder = c.holder)
SELECT DISTINCT principal, full_name, privilege FROM (
    SELECT * FROM on_obj
    UNION ALL
    SELECT m.member, o.full_name, o.privilege FROM on_obj o JOIN principal_groups m ON m.group_name = o.principal
)
"""

# A grant is covered when its holders keep every effective privilege without it.
REDUNDANT_GRANTS_SQL = f"""
WITH {_GRANT_STATE_CTE},
own AS (SELECT full_name, arg_max(principal, seq) AS owner FROM grant_events WHERE action = 'SET_OWNER' GROUP BY full_name),
gr AS (SELECT DISTINCT full_name, principal, privilege FROM gs WHERE privilege IS NOT NULL),
hold AS (
    SELECT full_name, principal, privilege, 'grant' AS how FROM gr
    UNION ALL SELECT full_name, owner, 'ALL_PRIVILEGES', 'owner' FROM own
),
through AS (
    SELECT full_name, principal, privilege, how, principal AS person FROM hold
    UNION SELECT h.full_name, h.principal, h.privilege, h.how, m.member
    FROM hold h JOIN principal_groups m ON m.group_name = h.principal
)
SELECT full_name, principal, privilege FROM gr g
WHERE EXISTS (
    SELECT 1 FROM through t
    WHERE t.person = g.principal AND t.privilege = g.privilege
      AND (t.full_name = g.full_name OR starts_with(g.full_name, t.full_name || '.'))
      AND (t.how = 'owner' OR t.full_name <> g.full_name OR t.principal <> g.principal)
)
"""

_SHARE_CTE = """
m AS (
    SELECT share_name, kind, member, max(seq) AS last_seq
    FROM share_events GROUP BY ALL HAVING upper(arg_max(action, seq)) = 'ADD'
)"""

SHARE_CONTENTS_SQL = f"WITH {_SHARE_CTE} SELECT share_name, kind, member, last_seq FROM m"

SHARE_ENTITLEMENTS_SQL = f"""
WITH {_SHARE_CTE}
SELECT r.member AS recipient, r.share_name, t.member AS table_name
FROM m r JOIN m t ON r.share_name = t.share_name AND r.kind = 'RECIPIENT' AND t.kind = 'TABLE'
"""

ACCESS_REVIEW_SQL = f"""
SELECT principal, privilege, count(*) AS object_count
FROM ({EFFECTIVE_PRIVILEGES_SQL})
GROUP BY principal, privilege
"""

SHARE_AUDIT_SQL = """
WITH span AS (SELECT (min(seq) + max(seq)) // 2 AS a, max(seq) AS b FROM share_events),
points(point, s) AS (SELECT 'a', a FROM span UNION ALL SELECT 'b', b FROM span),
m AS (
    SELECT point, share_name, kind, member FROM share_events, points WHERE seq <= s
    GROUP BY ALL HAVING upper(arg_max(action, seq)) = 'ADD'
),
readable AS (
    SELECT DISTINCT point, r.member AS recipient, t.member AS table_name
    FROM m r JOIN m t USING (point, share_name) WHERE r.kind = 'RECIPIENT' AND t.kind = 'TABLE'
)
SELECT recipient, table_name, CASE WHEN max(point) = 'b' THEN 'gained' ELSE 'lost' END AS change
FROM readable GROUP BY recipient, table_name HAVING count(*) = 1
"""

SHARED_PERSONAL_DATA_SQL = f"""
WITH RECURSIVE {_SHARE_CTE},
e AS (
    SELECT DISTINCT lower(trim(s, ' ')) AS source_table, lower(trim(target, ' ')) AS target_table
    FROM lineage_flows, unnest(sources) AS u(s) WHERE s IS NOT NULL
),
walk(node, depth) USING KEY (node) AS (
    SELECT '{PERSONAL_DATA_TABLE}', 0
    UNION
    SELECT e.target_table, w.depth + 1 FROM walk w JOIN e ON e.source_table = w.node
    WHERE NOT EXISTS (SELECT 1 FROM recurring.walk r WHERE r.node = e.target_table)
)
SELECT r.member AS recipient, w.node AS table_name, w.depth, count(DISTINCT r.share_name) AS share_count
FROM m r JOIN m t ON r.share_name = t.share_name AND r.kind = 'RECIPIENT' AND t.kind = 'TABLE'
         JOIN walk w ON w.node = lower(trim(t.member, ' '))
GROUP BY ALL
"""
