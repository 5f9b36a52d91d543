"""Schema definitions and validation for the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

SCHEMAS: dict[str, dict[str, str]] = {
    "cert": {
        "id": "bigint",
        "agent": "bigint",
        "lpu": "bigint",
        "c_kind": "int",
        "c_num_char": "string",
        "status": "string",
        "date_out": "timestamp_ntz",
        "sex": "int",
        "birthdate": "timestamp_ntz",
        "date_death": "timestamp_ntz",
        "full_years": "int",
        "surname": "string",
        "firstname": "string",
        "lastname": "string",
        "prev_id": "bigint",
        "entered_at": "timestamp_ntz",
    },
    "death_cause": {
        "pid": "bigint",
        "code": "int",
        "disease": "string",
        "period_text": "string",
        "mkb": "string",
        "entered_at": "timestamp_ntz",
    },
    "death_content": {"pid": "bigint", "dir_place": "string"},
    "facility": {"id": "bigint", "fullname": "string", "parent_id": "bigint"},
    "registration": {
        "pid": "bigint",
        "register_purpose_id": "bigint",
        "begin_date": "timestamp_ntz",
        "end_date": "timestamp_ntz",
        "lpu_reg_name": "string",
    },
    "address": {
        "agent": "bigint",
        "kind": "int",
        "begin_date": "date",
        "end_date": "date",
        "short_text": "string",
        "full_text": "string",
    },
    "medcard": {"id": "bigint", "agent": "bigint"},
    "hosp_history": {
        "id": "bigint",
        "patient": "bigint",
        "lpu": "bigint",
        "hosp_result": "bigint",
        "date_in": "timestamp_ntz",
        "date_out": "timestamp_ntz",
        "mkb": "string",
    },
    "report_rule": {
        "rule_id": "bigint",
        "report_id": "string",
        "op": "string",
        "lo": "string",
        "hi": "string",
    },
    "report_request": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "start_text": "string",
        "finish_text": "string",
        "want_hospital": "string",
        "want_working_age": "string",
    },
    "cause_rule": {
        "rule_id": "bigint",
        "relation": "string",
        "effect": "string",
        "cause": "string",
        "result": "string",
    },
    "resident": {
        "id": "bigint",
        "district": "string",
        "report_year": "int",
        "sex": "int",
        "age_band": "int",
        "residents": "int",
    },
}

# Tables from the medical information system. The rest are supplied by report users.
MEDICAL_TABLES = (
    "cert",
    "death_cause",
    "death_content",
    "facility",
    "registration",
    "address",
    "medcard",
    "hosp_history",
)

# Columns that line lists never read, and tables needed only for their outcome column.
_NON_LINE_LIST_COLUMNS = {
    "cert": ("prev_id", "entered_at"),
    "death_cause": ("entered_at",),
    "facility": ("parent_id",),
    "hosp_history": ("id", "date_in", "date_out", "mkb"),
}
_OUTCOME_TABLES = ("medcard", "hosp_history")


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def get_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string for Spark readers."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())


def get_line_list_columns(include_outcomes: bool = True) -> dict[str, list[str]]:
    """Return the columns that line lists read, by table, optionally including hospital outcomes."""
    return {
        table: [
            name
            for name in SCHEMAS[table]
            if name not in _NON_LINE_LIST_COLUMNS.get(table, ())
        ]
        for table in MEDICAL_TABLES
        if include_outcomes or table not in _OUTCOME_TABLES
    }


def check_schema(table: str, df: DataFrame) -> None:
    """Validate the schema, raising ``SchemaError`` with all mismatches. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in SCHEMAS[table].items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise SchemaError(f"table {table}: {'; '.join(mismatches)}")
