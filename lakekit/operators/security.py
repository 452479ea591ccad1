"""Row filters and column masks for secured tables.

Filters and masks are plain projections and predicates, so they compose with
any plan and keep Parquet pushdown.  Per-viewer results for a list of viewers
are produced in one scan: each row is expanded with ``explode`` over the
viewers allowed to see it, with no join and no shuffle.  These operators shape
what a reader is shown; they do not stop someone who can read the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.operators.joins import broadcast_if_small

# Domain rules that map a user name to one region; the first match wins.
REGION_RULES = [("%@emea%", "EU"), ("%@apac%", "APAC")]
DEFAULT_REGION = "US"

PII_GROUP = "pii_readers"
PCI_GROUP = "pci_readers"
EMAIL_MASK = "*** MASKED ***"
CARD_MASK_PREFIX = "****-****-****-"


def row_filter(df: DataFrame, predicate: str | Column, view_name: str | None = None) -> DataFrame:
    """Keep rows for which ``predicate`` is true (NULL counts as false).

    With ``view_name`` the filtered rows are also registered as a temporary view,
    the secure view readers query instead of the base table.
    """
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    out = df.where(cond)
    if view_name:
        out.createOrReplaceTempView(view_name)
        out = df.sparkSession.table(view_name)
    return out


def row_filter_by_user(df: DataFrame, user: str | None = None, owner_column: str = "owner_email") -> DataFrame:
    """Rows whose owner column equals ``user`` exactly; ``user`` defaults to ``current_user()``."""
    who = F.lit(user) if user is not None else F.current_user()
    return df.where(F.col(owner_column) == who)


def region_of(user: Column, default: str = DEFAULT_REGION, rules=REGION_RULES) -> Column:
    """The region a user name maps to by its domain (``REGION_RULES``, else ``default``)."""
    out = F.lit(default)
    for pattern, region in reversed(rules):
        out = F.when(user.like(pattern), F.lit(region)).otherwise(out)
    return out


def _viewer_array(viewers: list[str], default: str) -> Column:
    return F.array(
        *[F.struct(F.lit(v).alias("viewer"), region_of(F.lit(v), default).alias("region")) for v in viewers]
    )


def row_filter_by_region(
    df: DataFrame, viewers: list[str], region_column: str = "region", default_region: str = DEFAULT_REGION
) -> DataFrame:
    """Per viewer, the rows of the one region the viewer's name maps to.

    Output: ``viewer`` followed by the input columns.  A NULL region never
    matches.  One scan: each row expands into the viewers that may see it.
    """
    allowed = F.filter(_viewer_array(viewers, default_region), lambda v: v["region"] == F.col(region_column))
    expanded = df.select(F.explode(allowed).alias("_viewer"), *df.columns)
    return expanded.select(F.col("_viewer.viewer").alias("viewer"), *df.columns)


def viewer_regions(viewers: DataFrame, region_access: DataFrame, principal_groups: DataFrame) -> DataFrame:
    """Distinct ``(viewer, region)`` pairs granted to a viewer directly or through a group.

    ``viewers`` has a ``viewer`` column.  Groups do not nest.
    """
    v = viewers.select("viewer").distinct()
    direct = v.join(region_access, v["viewer"] == region_access["principal"]).select("viewer", "region")
    memberships = principal_groups.select(F.col("member").alias("viewer"), "group_name").distinct()
    via_group = (
        v.join(memberships, "viewer")
        .join(region_access, F.col("group_name") == region_access["principal"])
        .select("viewer", "region")
    )
    return direct.unionByName(via_group).distinct()


def viewer_groups(viewers: DataFrame, principal_groups: DataFrame) -> DataFrame:
    """Each viewer's set of groups (empty for a viewer in none)."""
    v = viewers.select("viewer").distinct()
    g = principal_groups.select(F.col("member").alias("viewer"), "group_name")
    return (
        v.join(g, "viewer", "left")
        .groupBy("viewer")
        .agg(F.array_sort(F.collect_set("group_name")).alias("groups"))
    )


def row_filter_by_mapping(
    df: DataFrame,
    viewers: DataFrame,
    region_access: DataFrame,
    principal_groups: DataFrame,
    region_column: str = "region",
) -> DataFrame:
    """Per viewer, the rows whose region is one the mapping tables allow; unmapped viewers see nothing.

    The viewer-region pairs are broadcast only after a size check; the secured
    table is never shuffled when they are small.
    """
    pairs = broadcast_if_small(viewer_regions(viewers, region_access, principal_groups))
    joined = df.join(pairs, df[region_column] == pairs["region"])
    return joined.select("viewer", *[df[c] for c in df.columns])


def mask_columns(df: DataFrame, masks: dict, view_name: str | None = None) -> DataFrame:
    """Replace columns with mask expressions, in place: same position, same type.

    ``masks`` maps a column name to a SQL expression string or a ``Column``.
    The raw column does not survive in the output.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    unknown = set(masks) - set(types)
    if unknown:
        raise ValueError(f"cannot mask unknown columns: {sorted(unknown)}")
    exprs = {}
    for name, m in masks.items():
        e = F.expr(m) if isinstance(m, str) else m
        exprs[name] = e.cast(types[name])
    out = df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])
    if view_name:
        out.createOrReplaceTempView(view_name)
        out = df.sparkSession.table(view_name)
    return out


def preset_masks(groups: Column) -> dict:
    """The standard masks for a viewer with ``groups`` (an array column of group names).

    Outside ``pii_readers`` the e-mail becomes ``*** MASKED ***`` (even when
    NULL) and the phone NULL; outside ``pci_readers`` a card number keeps only
    its last four characters behind ``****-****-****-``.
    """
    pii = F.array_contains(groups, PII_GROUP)
    pci = F.array_contains(groups, PCI_GROUP)
    return {
        "email": F.when(pii, F.col("email")).otherwise(F.lit(EMAIL_MASK)),
        "phone": F.when(pii, F.col("phone")).otherwise(F.lit(None).cast(T.StringType())),
        "credit_card": F.when(pci, F.col("credit_card")).otherwise(
            F.concat(F.lit(CARD_MASK_PREFIX), F.right(F.col("credit_card"), F.lit(4)))
        ),
    }


def mask_for_viewers(df: DataFrame, viewer_groups: dict[str, list[str]]) -> DataFrame:
    """One masked copy of every row per viewer, given each viewer's groups.

    Output: ``viewer`` and the input columns.  One scan; rows expand per viewer.
    """
    viewers = F.array(
        *[
            F.struct(F.lit(v).alias("viewer"), F.array(*[F.lit(g) for g in gs]).cast("array<string>").alias("groups"))
            for v, gs in viewer_groups.items()
        ]
    )
    expanded = df.select(F.inline(viewers), *df.columns)
    return apply_preset_masks(expanded, F.col("groups")).select("viewer", *df.columns)


def apply_preset_masks(df: DataFrame, groups: Column) -> DataFrame:
    """Apply ``preset_masks`` to whichever of e-mail, phone and card columns exist."""
    masks = {k: v for k, v in preset_masks(groups).items() if k in df.columns}
    return mask_columns(df, masks)


def secure_view(
    df: DataFrame,
    viewers: DataFrame,
    region_access: DataFrame,
    principal_groups: DataFrame,
    region_column: str = "region",
) -> DataFrame:
    """Per viewer: the rows their regions allow, masked by their group memberships."""
    pairs = viewer_regions(viewers, region_access, principal_groups)
    groups = viewer_groups(viewers, principal_groups)
    access = broadcast_if_small(pairs.join(groups, "viewer"))
    joined = df.join(access, df[region_column] == access["region"]).select(
        "viewer", "groups", *[df[c] for c in df.columns]
    )
    return apply_preset_masks(joined, F.col("groups")).select("viewer", *df.columns)
