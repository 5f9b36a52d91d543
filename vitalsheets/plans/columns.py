"""Column names and header labels for line lists."""

from __future__ import annotations

from vitalsheets.codes import DISPLAYED_LINES

CERTIFICATE_COLUMNS = (
    "c_num_char",
    "date_out",
    "status",
    "sex",
    "birthdate",
    "date_death",
    "full_years",
    "surname",
    "firstname",
    "lastname",
)
DATE_COLUMNS = ("date_out", "birthdate", "date_death")
NUMBER_COLUMNS = ("sex", "full_years")

# Maps each cause field's name in a line list to its source column.
CAUSE_FIELDS = {"disease": "disease", "period": "period_text", "mkb": "mkb"}
CAUSE_COLUMNS = tuple(
    f"{field}_{line}" for line in DISPLAYED_LINES for field in CAUSE_FIELDS
)

COMMON_COLUMNS = (
    "facility",
    *CERTIFICATE_COLUMNS,
    "dir_place",
    *CAUSE_COLUMNS,
    "address_registered",
    "address_actual",
    "clinic",
)
ALL_COLUMNS = (*COMMON_COLUMNS, "outcome_facility")

# Deduplication key for line list rows. It excludes the certificate id, so a certificate that was
# entered twice is listed once.
IDENTITY_COLUMNS = tuple(name for name in ALL_COLUMNS if name not in CAUSE_COLUMNS)

# The headers that the recipients of the standard forms expect, in the order of ALL_COLUMNS.
STANDARD_LABELS = (
    "ЛПУ",
    "Номер",
    "Дата выдачи",
    "Статус",
    "Пол",
    "ДР",
    "ДС",
    "Возраст",
    "Фамилия",
    "Имя",
    "Отчество",
    "Место",
    "Причина А",
    "Период А",
    "МКБ А",
    "Причина Б",
    "Период Б",
    "МКБ Б",
    "Причина В",
    "Период В",
    "МКБ В",
    "Причина Г",
    "Период Г",
    "МКБ Г",
    "Причина проч.",
    "Период проч.",
    "МКБ Проч.",
    "Адрес регистрации",
    "Адрес проживания (фактический)",
    "ЛПУ обслуживания",
    "ЛПУ смерти (по исходам ИБ)",
)
