"""Monthly payroll: salary, commission, a fee based on the salary band and a transport bonus."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping_id, when

from tallyhall.functions.arithmetic import decimal_lit, percent_of, round_to_pesos
from tallyhall.functions.cases import decode
from tallyhall.functions.dates import as_of_date
from tallyhall.functions.text import given_name_first, title_case
from tallyhall.operators.bands import Bands
from tallyhall.operators.lookups import with_labels
from tallyhall.operators.ordered import ascending, desc_nulls_first, number_rows
from tallyhall.sources.scratch import materialize
from tallyhall.sources.table import Table
from tallyhall.sources.warehouse import Warehouse

# Transport bonus in pesos, keyed by the exact contract type label.
TRANSPORT_BONUS = {
    "Indefinido Jornada Completa": 150_000,
    "Indefinido Jornada Parcial": 120_000,
    "Plazo fijo": 60_000,
    "Honorarios": 50_000,
}

# Professionals are paid only if they have a known code in each of these code lists.
REQUIRED_CODES = ("profession", "insurer", "contract_type")

STATEMENT_TABLE = "pay_statements"
STATEMENT_SCHEMA = """
    tax_id bigint, full_name string, profession string, insurer string,
    salary decimal(18,2), commission decimal(5,4),
    commission_amount bigint, fee_amount bigint, transport_bonus bigint, total_pay bigint
"""
LISTING_SCHEMA = f"pay_month date, statement_number bigint, professional_id bigint, {STATEMENT_SCHEMA}"

# Payroll accesses its tables only through these aliases, so they can be repointed without code changes.
ALIASES = {
    "payroll_staff": "professionals",
    "payroll_codes": "code_labels",
    "payroll_rates": "rate_rules",
    "payroll": STATEMENT_TABLE,
}


def get_salary_bands(rate_rules: DataFrame) -> Bands:
    """Return the salary bands. Each band's rate is the fee as a percentage of salary."""
    band_rules = rate_rules.filter(col("kind") == "salary_band")
    return Bands(
        band_rules.select("salary_min", "salary_max", "pct").toDF("low", "high", "rate")
    )


def compute_earnings(salary_col: str, fee_pct_col: str) -> Column:
    """Return the unrounded sum of salary, commission and fee, or null if the fee percentage is null."""
    return col(salary_col) * (1 + _commission_or_zero()) + percent_of(
        salary_col, fee_pct_col
    )


def with_pay(
    professionals: DataFrame, code_labels: DataFrame, rate_rules: DataFrame
) -> DataFrame:
    """Return professionals on the payroll with labels, ``fee_pct``, ``transport_bonus`` and total pay."""
    payroll_professionals = _get_payroll_professionals(professionals, code_labels)
    return with_total_pay(
        get_salary_bands(rate_rules).with_rate(
            payroll_professionals, "salary", "fee_pct"
        )
    )


def with_total_pay(terms: DataFrame) -> DataFrame:
    """Add ``transport_bonus`` and ``total_pay`` to terms that have ``contract_type`` and ``fee_pct``."""
    bonus = decode("contract_type", TRANSPORT_BONUS, 0).cast("bigint")
    total = round_to_pesos(
        compute_earnings("salary", "fee_pct") + col("transport_bonus")
    )
    return terms.withColumn("transport_bonus", bonus).withColumn("total_pay", total)


def pay_statements(
    professionals: DataFrame, code_labels: DataFrame, rate_rules: DataFrame
) -> DataFrame:
    """Return one statement per professional on the payroll. See ``build_numbered_statements`` for ordering.

    The total is rounded once from unrounded components, so it can differ by a peso from the sum of
    the printed amounts. A salary that matches no band has a null fee and total; one that matches
    multiple bands fails the job.
    """
    return with_pay(professionals, code_labels, rate_rules).select(
        *_statement_columns()
    )


def build_numbered_statements(
    professionals: DataFrame, code_labels: DataFrame, rate_rules: DataFrame
) -> DataFrame:
    """Return the pay statements with their ``professional_id``, numbered in print order."""
    pay_df = materialize(with_pay(professionals, code_labels, rate_rules))
    numbered_df = number_rows(pay_df, _print_sort_order(), "statement_number")
    return numbered_df.select(
        "statement_number", "professional_id", *_statement_columns()
    )


def open_listing_table(warehouse: Warehouse) -> Table:
    """Open the table of numbered statements, partitioned by month, creating it empty if missing."""
    return warehouse.table("pay_listing", partition_by="pay_month").ensure(
        LISTING_SCHEMA
    )


def overwrite_month_partition(
    listing_table: Table, statements: DataFrame, month: date
) -> None:
    """Overwrite a month's partition with numbered statements. Other partitions are not read or changed."""
    month_start = month.replace(day=1)
    partition_df = statements.withColumn("pay_month", as_of_date(month_start))
    listing_table.rewrite(lambda _: partition_df, partitions=[month_start.isoformat()])


def set_up_payroll(warehouse: Warehouse) -> None:
    """Create the statement table if missing, and register aliases for it and the attached inputs."""
    warehouse.table(STATEMENT_TABLE).ensure(STATEMENT_SCHEMA)
    for alias, table_name in ALIASES.items():
        warehouse.create_alias(alias, table_name)


def append_pay_statements(warehouse: Warehouse, label: str | None = None) -> DataFrame:
    """Append all pay statements atomically and return the full statement table.

    Without a label, the append is not idempotent: a second call duplicates the statements.
    """
    statements = pay_statements(
        warehouse.read("payroll_staff"),
        warehouse.read("payroll_codes"),
        warehouse.read("payroll_rates"),
    )
    table = warehouse.table("payroll")
    table.append(statements, columns=statements.columns, label=label)
    return table.read()


def compute_print_order(professionals: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Compute each statement's position in print order. A null commission sorts last, not as 0."""
    payroll_professionals = _get_payroll_professionals(
        professionals, code_labels
    ).select("professional_id", "profession", "salary", "commission", "tax_id")
    return number_rows(
        payroll_professionals, _print_sort_order(), "sort_position"
    ).orderBy("sort_position")


def summarize_payroll_cost(
    professionals: DataFrame, code_labels: DataFrame, rate_rules: DataFrame
) -> DataFrame:
    """Roll up payroll cost by profession and contract type, with subtotals and a grand total."""
    group_keys = ["profession_id", "contract_type_id"]
    pay_df = with_pay(professionals, code_labels, rate_rules)
    # A rollup of empty input has no grand total, so add an all-null row that the aggregates ignore.
    placeholder_df = professionals.sparkSession.range(1, numPartitions=1).select()
    return (
        pay_df.select(*group_keys, "professional_id", "total_pay")
        .unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*group_keys)
        .agg(
            decode(grouping_id(), {0: "contract", 1: "profession"}, "all").alias(
                "total_level"
            ),
            count("professional_id").alias("headcount"),
            (count("professional_id") - count("total_pay")).alias("unpaid_count"),
            F.sum("total_pay").alias("total_pay"),
        )
        .filter((col("headcount") > 0) | (col("total_level") == "all"))
        .select("total_level", *group_keys, "headcount", "unpaid_count", "total_pay")
    )


def find_salary_band_violations(
    professionals: DataFrame, rate_rules: DataFrame
) -> DataFrame:
    """Return professionals whose salary is not in exactly one band, with the nearest band boundaries."""
    violation_type = (
        when(col("salary").isNull(), "no_salary")
        .when(col("band_count") > 1, "overlap")
        .otherwise("no_band")
    )
    band_matches = get_salary_bands(rate_rules).locate(professionals, "salary")
    return band_matches.filter(col("band_count") != 1).select(
        "professional_id",
        "salary",
        "band_count",
        violation_type.alias("problem"),
        col("high_below").alias("nearest_max_below"),
        col("low_above").alias("nearest_min_above"),
    )


def _commission_or_zero() -> Column:
    return coalesce("commission", decimal_lit(0))


def _get_payroll_professionals(
    professionals: DataFrame, code_labels: DataFrame
) -> DataFrame:
    return with_labels(professionals, code_labels, *REQUIRED_CODES)


def _print_sort_order() -> list[Column]:
    return [
        ascending("profession"),
        desc_nulls_first("salary"),
        *map(ascending, ("commission", "tax_id", "professional_id")),
    ]


def _statement_columns() -> list[Column | str]:
    return [
        "tax_id",
        title_case(given_name_first()).alias("full_name"),
        "profession",
        "insurer",
        "salary",
        _commission_or_zero().alias("commission"),
        round_to_pesos(col("salary") * _commission_or_zero()).alias(
            "commission_amount"
        ),
        round_to_pesos(percent_of("salary", "fee_pct")).alias("fee_amount"),
        "transport_bonus",
        "total_pay",
    ]
