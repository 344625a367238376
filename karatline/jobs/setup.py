"""The setup job: create the price and analysis tables in the catalog, and load them."""

from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karatline.operators.frames import create_literal_df
from karatline.session import run_concurrently, new_scratch_dir
from karatline.sources import files, schemas
from karatline.sources.dataset import Dataset
from karatline.sources.tables import DatePartitionedTable, analysis_table, price_table


@dataclass(frozen=True)
class CatalogTable:
    name: str
    storage: DatePartitionedTable
    layer: str
    description: str


def catalog_tables(target: Dataset) -> list[CatalogTable]:
    """Return both table definitions, with locations that keep `target` readable as a dataset."""
    return [
        CatalogTable(
            "raw_prices",
            price_table(target.path("raw_prices"), schemas.RAW_PRICES),
            "raw",
            "Spot prices as they were loaded, one row per message.",
        ),
        CatalogTable(
            "enriched_analysis",
            analysis_table(target.path("enriched_analysis"), schemas.ENRICHED_ANALYSIS),
            "enriched",
            "The answers of the analysis runs, one row per question.",
        ),
    ]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _recreate_table(table: CatalogTable, database: str, df: DataFrame) -> None:
    df.sparkSession.sql(f"DROP TABLE IF EXISTS `{database}`.{table.name}")
    table.storage.replace_all(df)
    _register_table(df.sparkSession, table, database)


def _register_table(spark: SparkSession, table: CatalogTable, database: str) -> None:
    qualified_name = f"`{database}`.{table.name}"
    storage = table.storage
    spark.sql(f"""
        CREATE TABLE {qualified_name} (
            {storage.schema.toDDL()},
            {storage.date_column} DATE COMMENT 'UTC date of {storage.time_column}'
        )
        USING parquet
        PARTITIONED BY ({storage.date_column})
        LOCATION {_quote_sql_string(files.qualify_path(spark, storage.path))}
        COMMENT {_quote_sql_string(table.description)}
        TBLPROPERTIES ('layer' = '{table.layer}', 'clustered_by' = '{storage.cluster_column}')
        """)
    storage.register_as(spark, qualified_name)


def _create_database(target: Dataset, database: str) -> None:
    location = _quote_sql_string(files.qualify_path(target.spark, target.folder))
    target.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {location}")


def register_existing_tables(target: Dataset, database: str) -> None:
    """Register previously created tables that are missing from the catalog, e.g. when there is no metastore."""
    _create_database(target, database)
    for table in catalog_tables(target):
        if not target.spark.catalog.tableExists(f"`{database}`.{table.name}"):
            _register_table(target.spark, table, database)


def recreate_tables(
    target: Dataset, database: str, sources: Dataset | None = None
) -> None:
    """Drop both tables from `database`, recreate them in `target`, and load `sources` if given."""
    spark = target.spark
    tables = catalog_tables(target)
    # A missing source fails here, before anything is dropped.
    source_dfs = {
        table.name: (
            sources[table.name]
            if sources
            else create_literal_df(spark, table.storage.schema)
        )
        for table in tables
    }
    _create_database(target, database)
    run_concurrently(
        spark,
        lambda table: _recreate_table(table, database, source_dfs[table.name]),
        tables,
    )


def describe_partitions(target: Dataset, database: str) -> DataFrame:
    """Return per-partition statistics for both catalog tables, along with each table's `layer` property."""
    spark = target.spark

    def get_partition_stats(table: CatalogTable) -> DataFrame:
        qualified_name = f"`{database}`.{table.name}"
        storage = table.storage
        layer = (
            spark.sql(f"SHOW TBLPROPERTIES {qualified_name} ('layer')").first().value
        )
        return (
            spark.table(qualified_name)
            .groupBy(
                F.lit(table.name).alias("table_name"),
                F.col(storage.date_column).alias("partition_date"),
            )
            .agg(
                F.lit(layer).alias("layer"),
                F.count("*").alias("row_count"),
                F.count_distinct(storage.cluster_column).alias("cluster_keys"),
                F.min(storage.time_column).alias("first_time"),
                F.max(storage.time_column).alias("last_time"),
            )
        )

    return reduce(
        DataFrame.unionByName, map(get_partition_stats, catalog_tables(target))
    )


def allocate_database(spark: SparkSession) -> tuple[Dataset, str]:
    """Return a dataset in a new scratch directory and a unique database name for working tables."""
    return Dataset(spark, new_scratch_dir(spark, "tables")), f"karatline_{uuid4().hex}"


def query_recreate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create and load both tables in a new database and return their partition statistics."""
    target, database = allocate_database(spark)
    recreate_tables(target, database, Dataset(spark, folder))
    return describe_partitions(target, database)
