"""Data-quality checks compiled into single aggregates.

Each check is one lazy DataFrame over one scan of its input: the rules of a
score, or every column of a report, become columns of one ``agg`` and are then
turned into rows with ``inline``.  Nothing is collected to build the answer,
so a check over a large table costs one pass (plus the shuffle of an exact
distinct count when keys are checked for duplicates).

Rules are dicts ``{"name": ..., "type": ..., ...parameters}`` with the types
``null_check`` (``column``, ``max_null_percentage`` default 10.0),
``duplicate_check`` (``columns``, ``max_duplicates`` default 0) and
``range_check`` (``column``, ``min_value``, ``max_value``).  Any other type
counts as a failed rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_NULL_PERCENTAGE = 10.0
DEFAULT_MAX_DUPLICATES = 0
# A column is called out in a report when more than this share of it is NULL.
REPORT_NULL_THRESHOLD = 50.0


def _pct(nulls: Column, total: Column) -> Column:
    return F.when(total == 0, F.lit(0.0)).otherwise(nulls / total * F.lit(100.0))


def _null_count(column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def _duplicate_count(keys: list[str]) -> Column:
    """Rows minus distinct key tuples; wrapping keys in a struct makes NULL equal NULL."""
    if not keys:
        return F.lit(0).cast("bigint")
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(k) for k in keys]))


def null_percentage(df: DataFrame, column: str) -> DataFrame:
    """One row: the percentage (0-100) of rows whose ``column`` is NULL; 0.0 when empty."""
    return df.agg(_pct(_null_count(column), F.count(F.lit(1))).alias("null_percentage"))


def duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: surplus rows over distinct key tuples (three equal keys count 2)."""
    return df.agg(_duplicate_count(keys).alias("duplicates"))


def value_range(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    """One row: min, max and mean of non-NULL values and the counts outside the bounds.

    Values equal to a bound pass and NULLs never violate.  Spark orders NaN above
    every number, so NaN only violates the upper bound.  A bound that is not
    given yields NULL in its violation column.
    """
    c = F.col(column)
    lo = F.count_if(c < F.lit(min_value)) if min_value is not None else F.lit(None).cast("bigint")
    hi = F.count_if(c > F.lit(max_value)) if max_value is not None else F.lit(None).cast("bigint")
    r = df.agg(
        F.min(c).cast("double").alias("min_value"),
        F.max(c).cast("double").alias("max_value"),
        F.avg(c).alias("avg_value"),
        lo.alias("min_violations"),
        hi.alias("max_violations"),
    )
    return r.select(
        "min_value",
        "max_value",
        "avg_value",
        (F.coalesce("min_violations", F.lit(0)) + F.coalesce("max_violations", F.lit(0))).alias("violations"),
        "min_violations",
        "max_violations",
    )


def _rule_passed(rule: dict) -> Column:
    kind = rule.get("type")
    if kind == "null_check":
        limit = float(rule.get("max_null_percentage", DEFAULT_MAX_NULL_PERCENTAGE))
        return _pct(_null_count(rule["column"]), F.count(F.lit(1))) <= F.lit(limit)
    if kind == "duplicate_check":
        keys = rule.get("columns") or rule.get("key_columns") or []
        limit = int(rule.get("max_duplicates", DEFAULT_MAX_DUPLICATES))
        return _duplicate_count(list(keys)) <= F.lit(limit)
    if kind == "range_check":
        c = F.col(rule["column"])
        bad = F.lit(0).cast("bigint")
        if rule.get("min_value") is not None:
            bad = bad + F.count_if(c < F.lit(rule["min_value"]))
        if rule.get("max_value") is not None:
            bad = bad + F.count_if(c > F.lit(rule["max_value"]))
        return bad == 0
    return F.lit(False)


def quality_score(df: DataFrame, rules: list[dict]) -> DataFrame:
    """One row per rule (``rule_name, rule_type, passed``) plus the shared ``score``.

    The score is passed rules / all rules, unweighted; no rules gives an empty
    result (and a score of 0.0 by definition).  All rules are evaluated in one
    aggregate.
    """
    if not rules:
        return df.sparkSession.createDataFrame([], "rule_name string, rule_type string, passed boolean, score double")
    agg = df.agg(*[_rule_passed(r).alias(f"_p{i}") for i, r in enumerate(rules)])
    results = F.array(
        *[
            F.struct(
                F.lit(r.get("name", f"rule_{i}")).alias("rule_name"),
                F.lit(r.get("type")).cast("string").alias("rule_type"),
                F.coalesce(F.col(f"_p{i}"), F.lit(False)).alias("passed"),
            )
            for i, r in enumerate(rules)
        ]
    )
    passed = F.size(F.filter(results, lambda x: x["passed"]))
    return agg.select(F.inline(results), (passed / F.lit(float(len(rules)))).alias("score"))


def check_bronze(df: DataFrame) -> DataFrame:
    """Bronze layer: did any rows arrive.  One row: record_count, has_data, score."""
    n = F.count(F.lit(1))
    return df.agg(n.alias("record_count")).select(
        "record_count",
        (F.col("record_count") > 0).alias("has_data"),
        F.when(F.col("record_count") > 0, 1.0).otherwise(0.0).alias("score"),
    )


def check_silver(df: DataFrame, keys: list[str]) -> DataFrame:
    """Silver layer: keys non-NULL and unique.

    k keys give k zero-tolerance null rules plus one duplicate rule; the score is
    the passing fraction, so empty input scores 1.0.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("record_count"),
        _duplicate_count(keys).alias("duplicates"),
        *[(_null_count(k) == 0).alias(f"_k{i}") for i, k in enumerate(keys)],
    )
    key_ok = [F.col(f"_k{i}") for i in range(len(keys))]
    no_nulls = F.lit(True)
    passed = (F.col("duplicates") == 0).cast("int")
    for k in key_ok:
        no_nulls = no_nulls & k
        passed = passed + k.cast("int")
    return agg.select(
        "record_count",
        "duplicates",
        (F.col("duplicates") == 0).alias("no_duplicates"),
        no_nulls.alias("no_null_keys"),
        (passed / F.lit(float(len(keys) + 1))).alias("score"),
    )


def check_gold(df: DataFrame) -> DataFrame:
    """Gold layer: flag negative revenue or order counts (a missing column counts 0).

    Score 0.8 when any is found, else 1.0; empty input scores 1.0.
    """

    def negatives(column: str) -> Column:
        if column in df.columns:
            return F.count_if(F.col(column) < 0)
        return F.lit(0).cast("bigint")

    agg = df.agg(
        F.count(F.lit(1)).alias("record_count"),
        negatives("total_revenue").alias("negative_revenue"),
        negatives("total_orders").alias("negative_orders"),
    )
    flagged = (F.col("negative_revenue") > 0) | (F.col("negative_orders") > 0)
    return agg.select(
        "record_count",
        "negative_revenue",
        "negative_orders",
        (F.col("record_count") > 0).alias("has_aggregations"),
        F.when(flagged, 0.8).otherwise(1.0).alias("score"),
    )


def quality_report(df: DataFrame, layer: str, keys: list[str] | None = None) -> DataFrame:
    """NULL profile of every column with the duplicate count and recommendations.

    One row per column in schema order.  The whole report is one aggregate over
    one scan, whatever the number of columns.
    """
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_total"),
        _duplicate_count(list(keys or [])).alias("_dups"),
        *[_null_count(c).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    total = F.col("_total")
    profile = F.array(
        *[
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(c).alias("column_name"),
                _pct(F.col(f"_n{i}"), total).alias("null_percentage"),
                (F.col(f"_n{i}") > 0).alias("has_nulls"),
            )
            for i, c in enumerate(cols)
        ]
    )
    high = F.transform(
        F.filter(F.col("_profile"), lambda x: x["null_percentage"] > REPORT_NULL_THRESHOLD),
        lambda x: x["column_name"],
    )
    recommendations = F.array_compact(
        F.array(
            F.when(
                F.col("_dups") > 0,
                F.format_string("Found %d duplicate records. Consider deduplication.", F.col("_dups")),
            ),
            F.when(F.size(high) > 0, F.concat(F.lit("Columns with >50% nulls: "), F.array_join(high, ", "))),
        )
    )
    return (
        agg.select("_total", "_dups", profile.alias("_profile"))
        .select(
            F.lit(layer).alias("layer"),
            F.col("_total").alias("total_records"),
            F.lit(len(cols)).alias("total_columns"),
            F.col("_dups").alias("duplicates"),
            recommendations.alias("recommendations"),
            F.inline("_profile"),
        )
        .select(
            "layer",
            "total_records",
            "total_columns",
            "duplicates",
            "column_name",
            "null_percentage",
            "has_nulls",
            "recommendations",
        )
    )


LAYER_CHECKS = ("bronze", "silver", "gold")


def check_layer(df: DataFrame, layer: str, keys: list[str] | None = None) -> DataFrame:
    """Run the check of ``layer`` (case-insensitive): one row ``layer, record_count, score``.

    An unknown layer name raises ``ValueError``.
    """
    name = layer.lower()
    if name == "bronze":
        r = check_bronze(df)
    elif name == "silver":
        r = check_silver(df, list(keys or ["customer_id"]))
    elif name == "gold":
        r = check_gold(df)
    else:
        raise ValueError(f"unknown layer {layer!r}; expected one of {', '.join(LAYER_CHECKS)}")
    return r.select(F.lit(name).alias("layer"), "record_count", "score")


def quarantine_summary(bad_lines: DataFrame, batch_column: str = "batch_id") -> DataFrame:
    """Per ingestion batch and failure kind: quarantined lines and the files they came from.

    ``bad_lines`` has ``raw_line``, ``file_path`` and ``batch_column``.  A line
    that does not parse as a JSON object is ``not_json_object``; one that parses
    but holds a value that does not fit the schema is ``type_misfit``.
    """
    parsed = F.from_json(F.col("raw_line"), "map<string,string>")
    kind = F.when(parsed.isNull(), "not_json_object").otherwise("type_misfit")
    return bad_lines.groupBy(F.col(batch_column).alias("batch_id"), kind.alias("failure_kind")).agg(
        F.count(F.lit(1)).alias("bad_lines"),
        F.count_distinct("file_path").alias("files"),
    )
