"""Parse raw CSV exports, quarantine malformed records, and load the valid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.dimension_exports import (
    dimension_lines,
    latest_dimension,
    find_duplicate_ids,
)
from tillhouse.plans import loads, maintenance, recovery
from tillhouse.queries.common import IS_VALID_SQL, WIDE_COLUMNS_SQL, loaded_table
from tillhouse.schemas import CUSTOMERS_SCHEMA, DIMENSION_IDS
from tillhouse.sizes import broadcast_if_small
from tillhouse.sources.csv_exports import get_accepted_lines, parse_file_contents
from tillhouse.sources.inputs import open_source, read_dimensions, read_input
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.table import Table

_FIELD = '("([^"]|"")*"|[^",]*)'

EXPORT_LINES_CTE = rf"""
raw_lines AS (
    SELECT dataset, file_id, unnest(lines) AS raw_line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT dataset, file_id, regexp_split_to_array(coalesce(body, ''), '\r?\n') AS lines FROM csv_files)
),
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line, '{_FIELD}(,{_FIELD})*') THEN [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(raw_line || ',', '{_FIELD},', 1)] END AS fields
    FROM raw_lines
),
named_headers AS (
    SELECT file_id,
           [CASE name WHEN 'full_name' THEN 'customer_name' WHEN 'city' THEN 'customer_city'
                      WHEN 'category' THEN 'product_category' ELSE name END FOR name IN fields] AS names,
           CASE dataset
               WHEN 'sales' THEN ['sale_id', 'customer_id', 'product_id', 'date_id', 'quantity', 'amount']
               WHEN 'customers' THEN ['customer_id', 'customer_name', 'customer_city']
               WHEN 'products' THEN ['product_id', 'product_category']
               WHEN 'dates' THEN ['date_id', 'year', 'month'] END AS wanted
    FROM split_lines WHERE line_no = 1
),
headers AS (
    FROM named_headers WHERE list_sort([name FOR name IN names IF list_contains(wanted, name)]) = list_sort(wanted)
),
records AS (
    SELECT dataset, file_id, line_no, raw_line, coalesce(len(fields) = len(names), false) AS is_shaped,
           [nullif(fields[list_position(names, name)], '') FOR name IN wanted] AS v,
           [if(regexp_full_match(text, '[0-9]{{1,18}}'), try_cast(text AS BIGINT), NULL) FOR text IN v] AS i
    FROM split_lines JOIN headers USING (file_id) WHERE line_no > 1 AND raw_line <> ''
),
judged_sales AS (
    SELECT *, CASE WHEN NOT is_shaped THEN 'bad_shape' WHEN list_count(v) < 6 THEN 'missing_value'
                   WHEN list_count(i[:5]) < 5 OR i[5] > 65535
                     OR NOT regexp_full_match(v[6], '-?[0-9]{{1,10}}([.][0-9]{{1,2}})?') THEN 'bad_number' END AS reason
    FROM records WHERE dataset = 'sales'
),
sale_lines AS (
    SELECT file_id, line_no, i[1] AS sale_id, i[2] AS customer_id, i[3] AS product_id, i[4] AS date_id,
           try_cast(i[5] AS INT) AS quantity, try_cast(v[6] AS DECIMAL(12, 2)) AS amount
    FROM judged_sales WHERE reason IS NULL
),
dimension_lines AS (
    SELECT dataset, file_id, line_no, i[1] AS dimension_id,
           if(dataset = 'customers', v[2], NULL) AS customer_name,
           if(dataset = 'customers', v[3], NULL) AS customer_city,
           if(dataset = 'products', v[2], NULL) AS product_category,
           if(dataset = 'dates', try_cast(i[2] AS INT), NULL) AS year,
           if(dataset = 'dates', try_cast(i[3] AS INT), NULL) AS month
    FROM records
    WHERE dataset <> 'sales' AND is_shaped AND i[1] IS NOT NULL
      AND (dataset <> 'dates' OR (i[2] <= 65535 AND i[3] <= 255))
),
last_lines AS (
    FROM dimension_lines
    QUALIFY row_number() OVER (PARTITION BY dataset, dimension_id ORDER BY file_id DESC, line_no DESC) = 1
)"""


def _with_int_line_no(lines: DataFrame) -> DataFrame:
    """Cast line_no to int. Each file body is a single column value, so its line numbers cannot overflow."""
    return lines.withColumn("line_no", col("line_no").cast("int"))


def scan_fact_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accepted sales export lines as typed rows, with their source file id and line number."""
    parsed = parse_file_contents(read_input(spark, folder, "csv_files"), ["sales"])
    return _with_int_line_no(get_accepted_lines(parsed, "sales"))


SCAN_FACT_CSV_SQL = f"WITH {EXPORT_LINES_CTE} SELECT * FROM sale_lines"


def quarantine_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected sales files and lines to a quarantine table and return them with their rejection reasons."""
    parsed = parse_file_contents(read_input(spark, folder, "csv_files"), ["sales"])
    quarantine = loads.quarantine_lines(
        parsed, f"{create_scratch_folder(spark)}/quarantine"
    )
    return _with_int_line_no(quarantine.read().drop("dataset"))


QUARANTINE_SALES_CSV_SQL = f"""
WITH {EXPORT_LINES_CTE}
SELECT file_id, line_no, reason, raw_line FROM judged_sales WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, 1, 'bad_header', NULL FROM csv_files ANTI JOIN headers USING (file_id) WHERE dataset = 'sales'
"""


def scan_dimension_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accepted customer, product and date export lines, supporting current and legacy headers."""
    parsed = parse_file_contents(
        read_input(spark, folder, "csv_files"), list(DIMENSION_IDS)
    )
    return _with_int_line_no(dimension_lines(parsed))


SCAN_DIMENSION_CSV_SQL = f"WITH {EXPORT_LINES_CTE} SELECT * FROM dimension_lines"


def dimension_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the dimension exports, which would fan out sales rows in a join."""
    return find_duplicate_ids(
        parse_file_contents(read_input(spark, folder, "csv_files"), list(DIMENSION_IDS))
    )


DIMENSION_KEY_CHECK_SQL = f"""
WITH {EXPORT_LINES_CTE}
SELECT dataset, dimension_id, count(*) AS line_count, count(DISTINCT file_id) AS file_count,
       count(DISTINCT (customer_name, customer_city, product_category, year, month)) AS versions
FROM dimension_lines GROUP BY dataset, dimension_id HAVING count(*) > 1
"""


def full_load_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the wide table from the raw exports of all four datasets and return its rows."""
    workdir = create_scratch_folder(spark)
    loads.load_exports(
        parse_file_contents(read_input(spark, folder, "csv_files")),
        f"{workdir}/sales",
        f"{workdir}/findings",
    )
    return Table(spark, f"{workdir}/sales").read()


FULL_LOAD_FROM_CSV_SQL = f"""
WITH {EXPORT_LINES_CTE}
SELECT {WIDE_COLUMNS_SQL} FROM sale_lines
JOIN (SELECT dimension_id AS customer_id, customer_name, customer_city FROM last_lines WHERE dataset = 'customers')
    USING (customer_id)
JOIN (SELECT dimension_id AS product_id, product_category FROM last_lines WHERE dataset = 'products')
    USING (product_id)
JOIN (SELECT dimension_id AS date_id, year, month FROM last_lines WHERE dataset = 'dates') USING (date_id)
"""


def refresh_wide_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Apply newer customer exports to the wide table and return each valid sale's customer with a change flag."""
    workdir = create_scratch_folder(spark)
    source = open_source(spark, folder)
    wide_table = Table(spark, f"{workdir}/sales")
    customers = Table(spark, f"{workdir}/customers")
    loads.rebuild_wide_table(source, wide_table.path)
    customers.recreate(source.dimensions.customers)

    updates = latest_dimension(
        parse_file_contents(read_input(spark, folder, "csv_files"), ["customers"]),
        "customers",
    )
    changed = maintenance.refresh_customers(wide_table, customers, updates).withColumn(
        "changed", lit(True)
    )
    flagged = (
        wide_table.read()
        .join(broadcast_if_small(changed), "customer_id", "left")
        .fillna({"changed": False})
    )
    return flagged.select("sale_id", *CUSTOMERS_SCHEMA.names, "changed")


REFRESH_WIDE_CUSTOMERS_SQL = f"""
WITH {EXPORT_LINES_CTE}
SELECT sale_id, customer_id,
       if(dimension_id IS NULL, held.customer_name, newer.customer_name) AS customer_name,
       if(dimension_id IS NULL, held.customer_city, newer.customer_city) AS customer_city,
       dimension_id IS NOT NULL AND (held.customer_name IS DISTINCT FROM newer.customer_name
                                     OR held.customer_city IS DISTINCT FROM newer.customer_city) AS changed
FROM sale_facts LEFT JOIN customer_dim held USING (customer_id)
LEFT JOIN (FROM last_lines WHERE dataset = 'customers') newer ON dimension_id = customer_id
WHERE {IS_VALID_SQL}
"""


def recover_unmatched_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess a full load's unmatched sales against late-arriving dimensions and flag those recovered."""
    wide_table = loaded_table(spark, folder)
    dimensions_dir = create_scratch_folder(spark)
    recovery.store_dimensions(spark, read_dimensions(spark, folder), dimensions_dir)
    exports = parse_file_contents(
        read_input(spark, folder, "csv_files"), list(DIMENSION_IDS)
    )
    return recovery.recover_sales(wide_table, dimensions_dir, exports)


_EXTENDED = """(
    SELECT *, true AS had_{key} FROM {key}_dim
    UNION ALL SELECT dimension_id, {attributes}, false FROM last_lines
    WHERE dataset = '{key}s' AND dimension_id NOT IN (SELECT {key}_id FROM {key}_dim)
) USING ({key}_id)"""

RECOVER_UNMATCHED_SALES_SQL = f"""
WITH {EXPORT_LINES_CTE}
SELECT {WIDE_COLUMNS_SQL}, had_customer IS NOT NULL AND had_product IS NOT NULL AND had_date IS NOT NULL AS recovered
FROM sale_facts
LEFT JOIN {_EXTENDED.format(key="customer", attributes="customer_name, customer_city")}
LEFT JOIN {_EXTENDED.format(key="product", attributes="product_category")}
LEFT JOIN {_EXTENDED.format(key="date", attributes="year, month")}
WHERE {IS_VALID_SQL} AND (had_customer AND had_product AND had_date) IS NOT TRUE
"""
