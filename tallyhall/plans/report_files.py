"""Export the reports as sorted, delimited text files with Spanish headers.

Each export is written to a new folder and published atomically with a single commit log entry.
Readers see all reports from either the new run or the previous one, never a mix.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhall.consulting import fees, payroll, sectors, tiers
from tallyhall.functions.arithmetic import Number
from tallyhall.functions.dates import get_session_date
from tallyhall.lending import fine_views, stock
from tallyhall.rentals import clients, properties, staff
from tallyhall.sources import files
from tallyhall.sources.commits import CommitLog
from tallyhall.sources.delimited import describe_export, write_delimited
from tallyhall.sources.extracts import read_tables
from tallyhall.sources.warehouse import Warehouse

# Header row of each report, spelled exactly as downstream consumers expect.
REPORT_HEADERS = {
    "report_client_income": ";".join(clients.CLIENT_HEADINGS.values()),
    "report_branch_salaries": (
        "CODIGO_CATEGORIA;DESCRIPCION_CATEGORIA;CANTIDAD_EMPLEADOS;SUCURSAL;SUELDO_PROMEDIO"
    ),
    "report_property_rents": (
        "CODIGO_TIPO;DESCRIPCION_TIPO;TOTAL_PROPIEDADES;PROMEDIO_VALOR_ARRIENDO;"
        "PROMEDIO_SUPERFICIE;VALOR_ARRIENDO_M2;CLASIFICACION"
    ),
    "report_dual_sector": (
        "ID;PROFESIONAL;NRO_ASESORIA_BANCA;MONTO_TOTAL_BANCA;NRO_ASESORIA_RETAIL;"
        "MONTO_TOTAL_RETAIL;NRO_ASESORIA_TOTAL;TOTAL_HONORARIOS"
    ),
    "report_monthly_fees": (
        "ID_PROFESIONAL;NOMBRE_COMPLETO;NOMBRE_PROFESION;NOM_COMUNA;NRO_ASESORIAS;"
        "MONTO_TOTAL_HONORARIOS;PROMEDIO_HONORARIOS;HONORARIO_MINIMO;HONORARIO_MAXIMO"
    ),
    "report_stock_control": (
        "ID_CONTROL;ID_LIBRO;NOMBRE_LIBRO;TOTAL_EJEMPLARES;EN_PRESTAMO;DISPONIBLES;"
        "PORCENTAJE_PRESTAMO;STOCK_CRITICO"
    ),
    "report_late_fines": (
        "ID_PRESTAMO;NOMBRE_ALUMNO;CARRERA;ID_LIBRO;PRECIO_LIBRO;FECHA_TERMINO;FECHA_ENTREGA;"
        "DIAS_ATRASO;VALOR_MULTA;PORC_REBAJA;VALOR_FINAL"
    ),
    "report_payroll": (
        "RUT_PROFESIONAL;NOMBRE_PROFESIONAL;PROFESION;ISAPRE;SUELDO_BASE;PORC_COMISION_PROFESIONAL;"
        "VALOR_TOTAL_COMISION;PORCENTATE_HONORARIO;BONO_MOVILIZACION;TOTAL_PAGAR"
    ),
    "report_company_tiers": (
        "RUT_EMPRESA;NOMBRE_EMPRESA;IVA;ANIOS_EXISTENCIA;TOTAL_ASESORIAS_ANUALES;DEVOLUCION_IVA;"
        "TIPO_CLIENTE;CORRESPONDE"
    ),
}


def export_reports(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    min_income: Number,
    max_income: Number,
    min_avg_salary: Number,
    as_of: date | None = None,
) -> DataFrame:
    """Replace the current export in ``folder`` and read back each report's header and row count.

    Reading a report's files in filename order preserves its sort order.
    """
    commit_log = CommitLog(spark, folder)
    export_name = files.generate_unique_name()
    version, _ = commit_log.latest()
    reports = _build_rental_reports(
        spark, data_dir, min_income, max_income, min_avg_salary
    )
    reports |= _build_as_of_reports(spark, data_dir, as_of or get_session_date(spark))
    for name, df in reports.items():
        write_delimited(
            df.toDF(*REPORT_HEADERS[name].split(";")),
            files.join(folder, export_name, name),
        )
    commit_log.add({"folder": export_name}, after=version)

    export_path = get_current_export_path(spark, folder)
    summary_dfs = (
        describe_export(spark, files.join(export_path, name)).withColumn(
            "report", lit(name)
        )
        for name in REPORT_HEADERS
    )
    return reduce(DataFrame.union, summary_dfs).select("report", "header", "row_count")


def get_current_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed export, which has one subfolder per report."""
    _, entry = CommitLog(spark, folder).latest()
    if entry is None:
        raise FileNotFoundError(f"Nothing has been exported to {folder}")
    return files.join(folder, entry["folder"])


def _build_rental_reports(
    spark: SparkSession,
    data_dir: str,
    min_income: Number,
    max_income: Number,
    min_avg_salary: Number,
) -> dict[str, DataFrame]:
    clients_df, employees_df, properties_df = read_tables(
        spark, data_dir, "rental_clients", "employees", "rental_properties"
    )
    return {
        "report_property_rents": properties.property_rents(properties_df),
        "report_branch_salaries": staff.branch_salaries(employees_df, min_avg_salary),
        "report_client_income": clients.client_income(
            clients_df, min_income, max_income
        ),
    }


def _build_as_of_reports(
    spark: SparkSession, data_dir: str, as_of: date
) -> dict[str, DataFrame]:
    table_names = (
        "professionals",
        "companies",
        "engagements",
        "books",
        "book_copies",
        "loans",
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.attach(data_dir, *table_names, "students", "code_labels", "rate_rules")
    professionals_df, companies_df, engagements_df, books_df, copies_df, loans_df = map(
        warehouse.read, table_names
    )
    codes_df = warehouse.read("code_labels")
    rates_df = warehouse.read("rate_rules")
    statements_df = payroll.build_numbered_statements(
        professionals_df, codes_df, rates_df
    ).orderBy("statement_number")
    return {
        "report_payroll": statements_df.drop("statement_number", "professional_id"),
        "report_dual_sector": sectors.dual_sector(
            professionals_df, companies_df, engagements_df
        ),
        "report_monthly_fees": fees.monthly_fees(
            professionals_df, engagements_df, codes_df, as_of
        ),
        "report_company_tiers": tiers.publish_company_tiers(warehouse, as_of),
        "report_stock_control": stock.stock_control(
            books_df, copies_df, loans_df, as_of
        ).sort("control_id"),
        "report_late_fines": fine_views.publish_late_fines(warehouse, as_of),
    }
