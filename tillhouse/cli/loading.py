"""Commands that build and maintain the warehouse."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cli.commands import (
    ROOT_ARG,
    SOURCE_ARG,
    STANDARD_SCALE_OPTIONS,
    TABLE_ARG,
    CommandGroup,
    argument,
)
from tillhouse.errors import SourceError
from tillhouse.operators import sampling
from tillhouse.operators.conform import type_violations
from tillhouse.operators.dimension_exports import latest_dimension
from tillhouse.plans import (
    appends,
    layouts,
    loads,
    maintenance,
    merges,
    monthly_revenue,
    recovery,
)
from tillhouse.plans.named_tables import NamedTable
from tillhouse.schemas import DIMENSION_IDS, WIDE_SCHEMA
from tillhouse.sources import generator
from tillhouse.sources.csv_exports import parse_folder
from tillhouse.sources.inputs import (
    open_dataset,
    open_dimensions,
    open_increment,
    open_source,
    read_validated_input,
)
from tillhouse.sources.table import Table

command = CommandGroup()

_REPORTED_SCALE_ARG = argument(
    "--scale",
    "size in GB for the report; otherwise taken from the row count",
    type=float,
)
_CATALOG_NAME_ARG = argument(
    "--name", "also register the table in Spark's catalog as DATABASE.TABLE"
)


@command(
    ROOT_ARG,
    argument(
        "--scale",
        "size in GB of five million sales",
        default=1,
        **STANDARD_SCALE_OPTIONS,
    ),
    argument("--sales", "any number of sales, in place of a scale", type=int),
    argument("--seed", "seed of all values", type=int, default=generator.DEFAULT_SEED),
)
def generate(spark: SparkSession, args: Namespace) -> str:
    """Generate a synthetic CSV dataset, unless a complete one already exists."""
    sale_count = (
        generator.get_sale_count(args.scale) if args.sales is None else args.sales
    )
    return generator.ensure_dataset(spark, args.root, sale_count, args.seed)


@command(
    TABLE_ARG,
    argument("--monthly", "partition by month, not only by year", action="store_true"),
    _CATALOG_NAME_ARG,
)
def create_table(spark: SparkSession, args: Namespace) -> None:
    """Create an empty wide table, dropping any existing one."""
    Table(
        spark,
        args.table,
        loads.MONTHLY_STORAGE if args.monthly else loads.YEARLY_STORAGE,
        args.name,
    ).create(WIDE_SCHEMA)


@command(
    argument("name", "the table's name in Spark's catalog, as DATABASE.TABLE"),
    argument(
        "step",
        "what to do",
        choices=("create", "load", "widen", "append", "merge", "truncate"),
    ),
    argument(
        "--source", "folder of input tables or CSV files, to load, append or merge"
    ),
    argument("--path", "where to create the table; otherwise in Spark's warehouse"),
)
def named_table(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Modify a wide table by its catalog name and show a profile of the resulting table."""
    table = NamedTable(spark, args.name)
    if args.step in ("load", "append", "merge"):
        if not args.source:
            raise SourceError(f"To {args.step} needs a --source.")
        getattr(table, args.step)(
            (open_source if args.step == "load" else open_increment)(spark, args.source)
        )
    elif args.step == "create":
        table.create(args.path)
    else:
        getattr(table, args.step)()
    return table.profile() if spark.catalog.tableExists(args.name) else None


@command(TABLE_ARG)
def truncate(spark: SparkSession, args: Namespace) -> None:
    """Truncate a table if it exists, preserving its definition."""
    Table(spark, args.table).truncate()


@command(
    SOURCE_ARG,
    argument("target", "path of the table of conforming and offending sales"),
    argument(
        "--strict", "fail before writing if any sale offends", action="store_true"
    ),
)
def conform(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the sales that conform to the warehouse schema and list the type violations of rejected rows."""
    table = loads.store_conforming(
        open_dataset(spark, args.source, "sales"), args.target, args.strict
    )
    return type_violations(table.rejected())


@command(SOURCE_ARG, TABLE_ARG, _REPORTED_SCALE_ARG, _CATALOG_NAME_ARG)
def load(spark: SparkSession, args: Namespace) -> loads.LoadReport:
    """Overwrite the wide table with all valid sales that match their dimensions."""
    return loads.full_load(
        open_source(spark, args.source), args.table, args.scale, name=args.name
    )


@command(SOURCE_ARG, TABLE_ARG, _REPORTED_SCALE_ARG, _CATALOG_NAME_ARG)
def rebuild(spark: SparkSession, args: Namespace) -> loads.LoadReport:
    """Recreate the wide table partitioned by month, keeping sales with unmatched dimension keys."""
    return loads.rebuild_wide_table(
        open_source(spark, args.source), args.table, args.scale, args.name
    )


@command(
    SOURCE_ARG,
    TABLE_ARG,
    argument("--findings", "folder for the quarantine and the repeated ids"),
    _REPORTED_SCALE_ARG,
)
def load_exports(spark: SparkSession, args: Namespace) -> loads.LoadReport:
    """Load the wide table from CSV exports that may contain malformed records."""
    return loads.load_export_folder(
        spark, args.source, args.table, args.findings, args.scale
    )


@command(
    SOURCE_ARG,
    argument("folder", "folder of the layout's tables"),
    argument("layout", "how to store the sales", choices=layouts.LAYOUTS),
)
def store_layout(spark: SparkSession, args: Namespace) -> loads.LoadReport:
    """Store the source in the star, snowflake or normalized layout."""
    return layouts.store_layout(
        open_source(spark, args.source), args.folder, args.layout
    )


@command(
    SOURCE_ARG,
    argument("target", "folder that holds a folder for each layout"),
    argument("--layout", "the layout to load", choices=layouts.LAYOUTS, default="star"),
    argument(
        "--type",
        "replace its sales, or append the source's updates",
        choices=layouts.LOAD_TYPES,
        default="full",
    ),
    _REPORTED_SCALE_ARG,
)
def load_layout(
    spark: SparkSession, args: Namespace
) -> loads.LoadReport | appends.IncrementalReport:
    """Run a full or incremental load of one warehouse layout and report its metrics."""
    source = (open_source if args.type == "full" else open_increment)(
        spark, args.source
    )
    return layouts.load_layout(source, args.target, args.scale, args.type, args.layout)


@command(
    argument(
        "exports", "folder with the later customers.csv, products.csv and dates.csv"
    ),
    TABLE_ARG,
    argument("stored", "folder of the stored dimensions"),
    argument(
        "--dimensions",
        "folder from which to take the stored dimensions first, where they are absent",
    ),
)
def recover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recover unmatched sales using late-arriving dimension exports."""
    if args.dimensions:
        recovery.store_dimensions(
            spark, open_dimensions(spark, args.dimensions), args.stored
        )
    exports = parse_folder(spark, args.exports, list(DIMENSION_IDS))
    return (
        recovery.recover_sales(Table(spark, args.table), args.stored, exports)
        .groupBy("recovered")
        .count()
    )


@command(SOURCE_ARG, TABLE_ARG, argument("year", "the year to replace", type=int))
def reload_year(spark: SparkSession, args: Namespace) -> str:
    """Overwrite one year of the wide table with deduplicated sales."""
    return f"{loads.reload_year(open_source(spark, args.source), args.table, args.year)} rows loaded"


@command(
    SOURCE_ARG,
    TABLE_ARG,
    argument(
        "--fraction",
        "share of the source",
        type=float,
        default=sampling.SAMPLE_FRACTION,
    ),
    argument("--seed", "seed of the sample", type=int, default=sampling.SAMPLE_SEED),
    argument(
        "--stamp", "update_ts in epoch seconds; otherwise the current time", type=float
    ),
)
def append_sample(spark: SparkSession, args: Namespace) -> appends.IncrementalReport:
    """Append a sample of the source to the wide table with a load timestamp."""
    return appends.append_sample(
        open_source(spark, args.source),
        args.table,
        args.fraction,
        args.seed,
        args.stamp,
    )


@command(SOURCE_ARG, TABLE_ARG)
def append_batches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append unprocessed sale_updates batches to the wide table."""
    updates = read_validated_input(spark, args.source, "sale_updates")
    return appends.append_batches(
        updates, open_dimensions(spark, args.source), args.table
    )


@command(SOURCE_ARG, TABLE_ARG)
def merge(spark: SparkSession, args: Namespace) -> appends.IncrementalReport:
    """Upsert sale_updates into the wide table, keeping the latest version of each sale."""
    updates = read_validated_input(spark, args.source, "sale_updates")
    return merges.merge_updates(
        updates, open_dimensions(spark, args.source), args.table
    )


@command(
    argument("exports", "folder with the newer customers.csv"),
    TABLE_ARG,
    argument("customers", "path of the stored customer dimension"),
    argument(
        "--dimensions",
        "folder from which to take the stored dimension first, if it is absent",
    ),
)
def refresh_customers(spark: SparkSession, args: Namespace) -> str:
    """Apply newer customer exports to the stored dimension and the wide table."""
    customers_table = Table(spark, args.customers)
    if args.dimensions and not customers_table.exists():
        customers_table.recreate(open_dataset(spark, args.dimensions, "customers"))
    latest_customers = latest_dimension(
        parse_folder(spark, args.exports, ["customers"]), "customers"
    )
    return f"{maintenance.refresh_customers(Table(spark, args.table), customers_table, latest_customers).count()} customers changed"


@command(SOURCE_ARG, argument("target", "path of the table of monthly totals"))
def refresh_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the stored monthly totals from the sale_updates batches."""
    updates = read_validated_input(spark, args.source, "sale_updates")
    totals_table = monthly_revenue.refresh_monthly_revenue(
        open_source(spark, args.source), updates, args.target
    )
    return totals_table.read().orderBy("batch_no", "year", "month", ascending=False)


@command(
    TABLE_ARG,
    argument(
        "--file-bytes",
        "target size of a file",
        type=int,
        default=maintenance.TARGET_FILE_BYTES,
    ),
)
def compact(spark: SparkSession, args: Namespace) -> str:
    """Compact fragmented partitions into fewer, sorted files."""
    return f"{maintenance.compact(Table(spark, args.table), args.file_bytes)} partitions compacted"


@command(
    TABLE_ARG,
    argument(
        "--keep", "number of latest versions to keep readable", type=int, default=2
    ),
)
def unused_folders(spark: SparkSession, args: Namespace) -> str:
    """List the table directories that no recent version references. Nothing is deleted."""
    return "\n".join(maintenance.unused_folders(Table(spark, args.table), args.keep))
