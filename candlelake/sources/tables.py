"""Reading the landing tables from a folder of Parquet files.

A source folder holds one ``<name>.parquet`` per table. Raw candle tables are
read with their declared schema, so a drifted file fails loudly instead of
silently changing the staging types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlelake.sources.venues import PAIR_MAP_SCHEMA, PAIR_MAP_EDITS_SCHEMA, PAYLOAD_SCHEMA, VENUES

RAW_TABLES = tuple(spec.raw_table for spec in VENUES.values())


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _declared_schema(name: str):
    for spec in VENUES.values():
        if spec.raw_table == name:
            return spec.raw_schema
    return {
        "venue_pair_map": PAIR_MAP_SCHEMA,
        "pair_map_edits": PAIR_MAP_EDITS_SCHEMA,
        "venue_payloads": PAYLOAD_SCHEMA,
    }.get(name)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of the folder; known tables are read with their declared schema."""
    path, schema = table_path(source_dir, name), _declared_schema(name)
    if schema is None:
        return spark.read.parquet(path)
    # with a declared schema alone, a renamed column would silently read as NULL
    missing = set(schema.fieldNames()) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{name} lacks the columns {sorted(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The three raw venue tables keyed by venue name."""
    return {venue: read_table(spark, source_dir, spec.raw_table) for venue, spec in VENUES.items()}


def register_views(spark: SparkSession, source_dir: str, names) -> None:
    """Publish the named tables of a folder as temporary views under their names."""
    for name in names:
        read_table(spark, source_dir, name).createOrReplaceTempView(name)


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` from the root of its file system, without the file system's name."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(where).toUri().getPath()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored under ``path``, in whatever file system it names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def folder_tables(spark: SparkSession, source_dir: str) -> list[str]:
    """Names of all tables in the folder, single files and folders of part files alike."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    found = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(where)
    names = (status.getPath().getName() for status in found)
    return sorted(name.removesuffix(".parquet") for name in names if name.endswith(".parquet"))
