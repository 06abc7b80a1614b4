"""Build tenant registry DataFrames and register lake tables for SQL access."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.config import Tenant
from fleetpulse.operators.governance import filter_by_grants
from fleetpulse.schemas import TENANT_GRANTS, TENANTS, to_ddl
from fleetpulse.session import create_literal_df
from fleetpulse.sources.lake import Lake


def build_tenants_df(spark: SparkSession, tenants: Sequence[Tenant]) -> DataFrame:
    """Return one row per registered tenant, with its freshness SLA and retention period."""
    return create_literal_df(spark, TENANTS, map(vars, tenants))


def build_grants_df(spark: SparkSession, tenants: Sequence[Tenant]) -> DataFrame:
    """Return one row per (reader group, tenant) read grant."""
    grants = (
        {"reader_group": group, "tenant_id": tenant.tenant_id}
        for tenant in tenants
        for group in tenant.reader_groups
    )
    return create_literal_df(spark, TENANT_GRANTS, grants)


def register_views(
    lake: Lake, tenants: Sequence[Tenant] = (), reader_group: str | None = None
) -> None:
    """Register the ledger and every existing table as temp views named after their `Lake` attributes.

    If `reader_group` is set, views are filtered to the tenants granted to that group, and views of
    tables without a `tenant_id` column are empty. This scopes reports but is not a security
    boundary: anyone with storage access can still read the files directly.
    """
    table_dfs = {name: table.read() for name, table in lake.tables().items()}
    grants_df = build_grants_df(lake.spark, tenants)
    for name, df in (table_dfs | {"ledger": lake.ledger.read()}).items():
        if reader_group is not None:
            has_tenant_id = "tenant_id" in df.columns
            df = (
                filter_by_grants(df, grants_df, reader_group)
                if has_tenant_id
                else df.limit(0)
            )
        df.createOrReplaceTempView(name)


def register_tables(lake: Lake, prefix: str = "") -> list[str]:
    """Register existing tables in the session catalog for BI tools and return their names.

    Each table is named after its directory, e.g. `gold.tenant_sla_hourly`, with `prefix` prepended
    to the schema name. Rerun to pick up newly added partitions and columns.
    """
    spark, table_names = lake.spark, []
    for table in lake.tables().values():
        *_, layer, table_dir = table.path.split("/")
        name = f"{prefix}{layer}.{table_dir}"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {prefix}{layer}")
        table.register(name)
        catalog_cols = spark.table(name).columns
        if new_cols := {
            column: dtype
            for column, dtype in table.file_schema.items()
            if column not in catalog_cols
        }:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({to_ddl(new_cols)})")
        if table.partition_by:
            spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
        spark.catalog.refreshTable(name)
        table_names.append(name)
    return table_names
