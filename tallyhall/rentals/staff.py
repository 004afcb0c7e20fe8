"""Staff salary metrics by job category and branch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tallyhall.functions.arithmetic import (
    Number,
    decimal_lit,
    safe_divide,
    rounded_quotient,
    unrounded_mean,
)
from tallyhall.functions.cases import decode
from tallyhall.functions.formats import format_money
from tallyhall.operators.lookups import join_null_safe, lookup
from tallyhall.operators.medians import group_medians

PEER_GROUP_KEYS = ["category_id", "branch_id"]

# Display names for job categories and branches.
CATEGORIES = {1: "Gerente", 2: "Supervisor", 3: "Ejecutivo de Arriendo", 4: "Auxiliar"}
OTHER_CATEGORY = "Otra Categoría"
BRANCHES = {
    10: "Sucursal Las Condes",
    20: "Sucursal Santiago Centro",
    30: "Sucursal Providencia",
    40: "Sucursal Vitacura",
}
OTHER_BRANCH = "Otra Sucursal"


def category_name() -> Column:
    """Return the display name of an employee's job category."""
    return decode("category_id", CATEGORIES, OTHER_CATEGORY)


def branch_name() -> Column:
    """Return the display name of an employee's branch."""
    return decode("branch_id", BRANCHES, OTHER_BRANCH)


def branch_salaries(employees: DataFrame, min_avg_salary: Number) -> DataFrame:
    """Return headcount and mean salary by category and branch, highest mean first.

    Groups with a mean below ``min_avg_salary`` are excluded. Grouping is by ID, so unknown
    branches remain separate rows with the same label. The headcount only includes employees
    assigned to a branch, so it is 0 for groups with a null branch.
    """
    group_stats = employees.groupBy(*PEER_GROUP_KEYS).agg(
        count("branch_id").alias("employee_count"),
        F.sum("salary").alias("payroll"),
        count("salary").alias("salaried"),
    )
    return (
        group_stats.filter(
            col("payroll") >= decimal_lit(min_avg_salary) * col("salaried")
        )
        .orderBy(try_divide("payroll", "salaried").desc(), *PEER_GROUP_KEYS)
        .select(
            "category_id",
            category_name().alias("category"),
            "employee_count",
            branch_name().alias("branch"),
            format_money(rounded_quotient("payroll", "salaried")).alias("avg_salary"),
        )
    )


def compute_pay_position(employees: DataFrame) -> DataFrame:
    """Return each salary with the exact mean and median for its category and branch."""
    means = employees.groupBy(*PEER_GROUP_KEYS).agg(
        unrounded_mean("salary").alias("peer_mean")
    )
    medians = group_medians(employees, PEER_GROUP_KEYS, "salary", "peer_median")
    peer_stats = join_null_safe(means, medians, PEER_GROUP_KEYS)
    return lookup(
        employees, peer_stats, PEER_GROUP_KEYS, "left", nulls_match=True
    ).select(
        "employee_id",
        *PEER_GROUP_KEYS,
        "salary",
        "peer_mean",
        "peer_median",
        safe_divide("salary", "peer_median").alias("pay_ratio"),
    )
