"""Schema definitions for all input tables. All columns are nullable."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_MONEY = DecimalType(18, 2)
_TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "rental_clients": _table(
        tax_id=_ID,
        check_digit=_TEXT,
        first_name=_TEXT,
        surname1=_TEXT,
        surname2=_TEXT,
        address=_TEXT,
        income=_MONEY,
        mobile=_ID,
    ),
    "employees": _table(employee_id=_ID, category_id=_ID, branch_id=_ID, salary=_MONEY),
    "rental_properties": _table(
        property_id=_ID, type_code=_TEXT, rent=_MONEY, area=DecimalType(10, 2)
    ),
    "professionals": _table(
        professional_id=_ID,
        tax_id=_ID,
        first_name=_TEXT,
        surname1=_TEXT,
        surname2=_TEXT,
        profession_id=_ID,
        district_id=_ID,
        insurer_id=_ID,
        contract_type_id=_ID,
        salary=_MONEY,
        commission=DecimalType(5, 4),
    ),
    "companies": _table(
        company_id=_ID,
        sector_id=_ID,
        company_tax_id=_ID,
        company_name=_TEXT,
        declared_vat=_MONEY,
        founded_at=_TIME,
    ),
    "engagements": _table(
        engagement_id=_ID,
        professional_id=_ID,
        company_id=_ID,
        fee=_MONEY,
        ended_at=_TIME,
        recorded_at=_TIME,
    ),
    "pay_terms": _table(
        terms_id=_ID,
        professional_id=_ID,
        pay_month=_TIME,
        profession_id=_ID,
        insurer_id=_ID,
        contract_type_id=_ID,
        salary=_MONEY,
        commission=DecimalType(5, 4),
        recorded_at=_TIME,
    ),
    "books": _table(book_id=_ID, title=_TEXT, price=_MONEY),
    "book_copies": _table(copy_id=_ID, book_id=_ID),
    "students": _table(
        student_id=_ID, first_name=_TEXT, surname1=_TEXT, program_id=_ID
    ),
    "loans": _table(
        loan_id=_ID,
        book_id=_ID,
        student_id=_ID,
        employee_id=_ID,
        started_at=_TIME,
        due_at=_TIME,
        returned_at=_TIME,
        recorded_at=_TIME,
    ),
    "code_labels": _table(list_name=_TEXT, code=_ID, label=_TEXT),
    "rate_rules": _table(
        rule_id=_ID,
        kind=_TEXT,
        program_id=_ID,
        salary_min=_MONEY,
        salary_max=_MONEY,
        pct=DecimalType(5, 2),
    ),
    "rate_history": _table(
        version_id=_ID,
        kind=_TEXT,
        program_id=_ID,
        salary_min=_MONEY,
        salary_max=_MONEY,
        pct=DecimalType(5, 2),
        valid_from=_TIME,
        valid_to=_TIME,
    ),
}
