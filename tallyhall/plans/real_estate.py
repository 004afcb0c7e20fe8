"""The rental agency's reporting pipeline."""

from pyspark.sql import DataFrame

from tallyhall.functions.arithmetic import Number
from tallyhall.plans.run import count_output_rows
from tallyhall.rentals.clients import CLIENT_HEADINGS, client_income
from tallyhall.rentals.properties import property_rents
from tallyhall.rentals.staff import branch_salaries
from tallyhall.sources.extracts import read_tables
from tallyhall.sources.warehouse import Warehouse


def real_estate_reports(
    warehouse: Warehouse,
    data_dir: str,
    min_income: Number,
    max_income: Number,
    min_avg_salary: Number,
) -> DataFrame:
    """Overwrite the three report tables and return their row counts."""
    clients_df, employees_df, properties_df = read_tables(
        warehouse.spark, data_dir, "rental_clients", "employees", "rental_properties"
    )
    client_income_df = client_income(clients_df, min_income, max_income)
    # Write the rent report first, since it is the one that can fail on bad data.
    reports = {
        "property_rents": property_rents(properties_df),
        "branch_salaries": branch_salaries(employees_df, min_avg_salary),
        "client_income": client_income_df.withColumnsRenamed(CLIENT_HEADINGS),
    }
    outputs = {}
    for name, report_df in reports.items():
        table = warehouse.table(name)
        table.replace(report_df)
        outputs[name] = table.read()
    return count_output_rows(outputs, name_column="report")
