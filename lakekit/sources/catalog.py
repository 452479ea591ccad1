"""Managed and external tables in the Spark catalog, and folders of unstructured files.

Names are ``database.table`` in the session catalog.  Managed tables own their
storage (dropping deletes the data); external tables only point at a folder
(dropping keeps the files).  Columns are declared as ``(name, type)`` pairs in
order; a missing type means STRING.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def declared_schema(columns) -> T.StructType:
    """Schema from ordered ``(name, type)`` pairs, ``name`` strings, dicts with ``name``/``type``/``comment``, or a schema."""
    if isinstance(columns, T.StructType):
        return columns
    fields = []
    for c in columns:
        if isinstance(c, str):
            name, typ, comment = c, None, None
        elif isinstance(c, dict):
            name, typ, comment = c["name"], c.get("type"), c.get("comment")
        else:
            name, typ = c[0], (c[1] if len(c) > 1 else None)
            comment = c[2] if len(c) > 2 else None
        dtype = T.DataType.fromDDL(typ) if typ else T.StringType()
        meta = {"comment": comment} if comment else {}
        fields.append(T.StructField(name, dtype, True, meta))
    return T.StructType(fields)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database (schema) if it does not exist, optionally at a chosen location."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def scratch_database(spark: SparkSession, prefix: str = "lakekit") -> str:
    """Create a new, uniquely named database stored under the session's shared folder."""
    import uuid

    from lakekit.session import scratch_dir

    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    create_database(spark, name, scratch_dir(spark, name))
    return name


def load_managed_table(spark: SparkSession, name: str, rows: DataFrame, columns) -> DataFrame:
    """Load ``rows`` into a new managed table with exactly the declared columns, in order.

    Each column is taken from ``rows`` by name and cast to its declared type.
    """
    schema = declared_schema(columns)
    out = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields])
    out.write.format("parquet").saveAsTable(name)
    return spark.table(name)


def create_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    columns,
    file_format: str = "parquet",
    partition_columns=(),
    options: dict | None = None,
) -> DataFrame:
    """Declare an external table over files in place; only the declared columns are exposed.

    With ``partition_columns`` the folder holds ``col=value`` directories; the
    partitions present are registered so queries prune them.  CSV and JSON files
    take reader ``options`` (for example ``header``).
    """
    schema = declared_schema(columns)
    spark.catalog.createTable(name, path=location, source=file_format, schema=schema, **(options or {}))
    if partition_columns:
        refresh_external_table(spark, name)
    return spark.table(name)


def create_partitioned_table(spark: SparkSession, name: str, location: str, columns, partition_columns,
                             file_format: str = "parquet") -> DataFrame:
    """Declare an external table partitioned by ``partition_columns`` and register its partitions."""
    schema = declared_schema(columns)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{p}`" for p in partition_columns)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING {file_format} PARTITIONED BY ({parts}) LOCATION '{location}'")
    return refresh_external_table(spark, name)


def refresh_external_table(spark: SparkSession, name: str) -> DataFrame:
    """Pick up files and partitions landed since the table was declared."""
    if spark.catalog.getTable(name) is not None and _is_partitioned(spark, name):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def copy_to_managed(spark: SparkSession, name: str, suffix: str = "_managed") -> DataFrame:
    """Copy every row of table ``name`` into a new managed table ``name + suffix``; the source stays."""
    target = f"{name}{suffix}"
    spark.table(name).write.format("parquet").saveAsTable(target)
    return spark.table(target)


def volume_scan(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """One row per file under ``root`` (recursively): path, size, extension and SHA-256.

    Hidden files (names starting with '_' or '.') and zero-byte files are not
    listed.  Contents are hashed on the executors; only the digest leaves them.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return files.where(F.col("length") > 0).select(
        F.col("path"),
        F.col("length").alias("size"),
        F.when(name.contains("."), F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))).alias("extension"),
        F.sha2(F.col("content"), 256).alias("sha256"),
    )
