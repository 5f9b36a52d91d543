"""Synthetic extract of deliberately dirty rows for edge-case testing.

Values are sampled from short lists of edge cases, so duplicates, ties and boundary values occur
far more often than in real data. Keys are heavily skewed towards person 1 and certificate 1.
"""

import random
from datetime import timedelta

from tests.support import at

NUM_CERTIFICATES = 500
NUM_PERSONS = 150
NUM_CARDS = 200

CODES = (
    "I20.0",
    "I20.01",
    "I20",
    "I21",
    "I21.0",
    "I21.9",
    "I22.1",
    "I24.8",
    "I25.1",
    "I26",
    "I50.9",
    "I60",
    "I60 ",
    "I60%",
    "I60.1",
    "I63.5",
    "I65",
    "I65.2",
    "I66.0",
    "I67",
    "I70",
    "I70.9",
    "J12",
    "J15.9",
    "J17",
    "J18.9",
    "J44.1",
    "J45",
    "K25.4",
    "K70.3",
    "K85",
    "K86.0",
    "C44.1",
    "C4A.9",
    "C98.1",
    "R99",
    "S72.0",
    "T51.0",
    "W19",
    "i21.0",
    " I21.0",
    "I21,0",
    "I210",
    "I2101*+",
    "К70.3",
    "I21.0\n",
    "F10.2",
    "F1",
    "I",
    "?",
    "21.0",
    "😀",
    "",
    None,
)
TEXTS = (
    "инфаркт",
    "Инфаркт",
    " инфаркт  миокарда ",
    "отёк",
    'отёк "лёгких", острый',
    "a\\b\\",
    "#1",
    "строка\nвторая",
    "строка\r\nвторая",
    "таб\tтаб",
    '"',
    " ",
    "null",
    "",
    None,
)
DURATIONS = (
    "3 сут",
    "72ч",
    "0,1 ч",
    "6 мин",
    "1.5 года",
    " 2 НЕД ",
    "4,1 ч",
    "246 минут",
    "1 мес",
    "30 дней",
    "10",
    "9",
    "2-3 дня",
    "1, ч",
    "около суток",
    "",
    None,
)
SURNAMES = (
    "Ёлкин",
    "Елкин",
    " ёлкин ",
    "ЕЛКИНА",
    "Елкинов",
    "Белкин",
    "Жуков",
    "Ежов",
    "Ея",
    "Я",
    "Ян",
    " ",
    "",
    None,
)
FIRST_NAMES = ("Пётр", "петр ", "Иван", "", None)
CLINICS = ("Участок 1", "Участок 1 ", "УЧАСТОК 1", "Участок 2", "", None)
ADDRESSES = (
    "Северный, ул. 1",
    " Северный , ул. 2",
    "Южный, ул. 3\nкв. 4",
    "без района",
    " , ул. 5",
    "",
    None,
)
DATE_TEXTS = (
    "01.01.2023",
    "29.02.2024",
    "29-02.2023",
    "31.04.2024",
    "15-12-2024",
    "01.03.2024 г.",
    "1.3.2024",
    "01.03.2024\n",
    " 01.03.2024",
    "01.03.1999",
    "32.01.2024",
    "٠١.٠٣.٢٠٢٤",
    "",
    None,
    None,
)
RULES = (
    ("heart, acute", "prefix", "I21", None),
    ("heart, acute", "prefix", "I21", None),
    ("heart, acute", "exact", "I20.0", ""),
    ("heart, acute", "range", "I20.0", "I22"),
    ("all/any", "range", " ", "😁"),
    ("сосуды", "range", "I60%", "I70"),
    ("сосуды", "prefix", "I", None),
    ("ends at I24", "range", "C", "I24"),
    ("cyrillic", "prefix", "К", None),
    ("100%", "prefix", "I60%", None),
    ("nothing", "range", "K90", "K20"),
    ("nothing", "range", "A00", None),
    ("nothing", "like", "I2%", None),
)


def generate_edge_case_tables(seed):
    """Return a mapping of table name to a list of generated rows."""
    generator = _RowGenerator(seed)
    certificates = []
    for number in range(1, NUM_CERTIFICATES + 1):
        certificates.append(generator.certificate(number, certificates))
    return {
        "cert": certificates,
        "death_cause": generator.with_repeats(
            lambda: generator.cause(certificates), 2200
        ),
        "death_content": generator.with_repeats(generator.place, 800),
        "facility": [generator.facility(number) for number in range(1, 13)],
        "registration": generator.with_repeats(generator.registration, 500),
        "address": generator.with_repeats(generator.address, 600),
        "medcard": [
            {"id": card_id, "agent": generator.maybe(generator.key(NUM_PERSONS))}
            for card_id in range(NUM_CARDS)
        ],
        "hosp_history": [generator.stay(number) for number in range(700)],
        "report_rule": [
            dict(zip(("rule_id", "report_id", "op", "lo", "hi"), (number, *rule)))
            for number, rule in enumerate(RULES)
        ],
        "report_request": [generator.request(number) for number in range(120)],
        "resident": [generator.residents(number) for number in range(1500)],
    }


class _RowGenerator(random.Random):
    def one_of(self, *values):
        return self.choice(values)

    def maybe(self, value, missing=0.08):
        return None if self.random() < missing else value

    def key(self, max_key):
        return 1 if self.random() < 0.25 else self.randint(1, max_key)

    def with_repeats(self, row_factory, count):
        rows = [row_factory() for _ in range(count)]
        return rows + self.sample(rows, count // 10)

    def moment(self):
        day = self.one_of(
            "2022-01-01",
            "2023-03-01",
            "2024-01-01",
            "2024-03-01",
            "2024-03-31",
            "2024-10-01",
            "2024-11-30",
            "2024-12-16",
        )
        seconds = self.one_of(0, 0, 1, 9000, 86399)
        return at(day) + timedelta(
            days=self.one_of(-6, -5, -1, 0, 0, 0, 1), seconds=seconds
        )

    def certificate(self, number, earlier):
        birthdate = self.one_of(
            "1964-03-01",
            "1969-03-01",
            "1964-02-29",
            "2008-02-29",
            "1980-06-01 08:00",
            "2030-01-01",
        )
        row = {
            "agent": self.maybe(self.key(NUM_PERSONS)),
            "lpu": self.maybe(self.key(14)),
            "c_kind": self.one_of(2, 2, 2, 2, 2, 2, 2, 2, 3, None),
            "c_num_char": self.one_of(
                f"N{number}", f"N{number}", f"N{number // 3}", "", None
            ),
            "status": self.one_of(
                "окончательное", "предварительное", "предварительное", "", None
            ),
            "date_out": self.maybe(self.moment()),
            "sex": self.one_of(0, 0, 0, 1, 1, 1, 2, None),
            "birthdate": self.maybe(at(birthdate)),
            "date_death": self.maybe(self.moment()),
            "full_years": self.one_of(-1, 0, 15, 16, 54, 55, 59, 60, 104, 121, None),
            "surname": self.choice(SURNAMES),
            "firstname": self.choice(FIRST_NAMES),
            "lastname": self.choice(FIRST_NAMES),
        }
        entered_at = self.moment() + timedelta(days=self.one_of(0, 0, 45))
        if earlier and self.random() < 0.3:
            changed_field = self.one_of(
                "agent", "agent", "sex", "lpu", "surname", "date_death"
            )
            row = {**self.choice(earlier), changed_field: row[changed_field]}
        prev_id = self.one_of(
            None, None, None, number - 1, number - 1, number + 1, number, self.key(520)
        )
        return {**row, "id": number, "prev_id": prev_id, "entered_at": entered_at}

    def cause(self, certificates):
        pid = self.key(NUM_CERTIFICATES + 5)
        offset = timedelta(
            hours=self.one_of(-24, 0, 0, 720, 3000), seconds=self.one_of(-1, 0, 0, 1)
        )
        return {
            "pid": pid,
            "code": self.one_of(1, 1, 2, 2, 3, 3, 4, 5, 0, 33, None),
            "disease": self.choice(TEXTS),
            "period_text": self.choice(DURATIONS),
            "mkb": self.choice(CODES),
            "entered_at": certificates[(pid - 1) % NUM_CERTIFICATES]["entered_at"]
            + offset,
        }

    def place(self):
        dir_place = self.one_of("3", "3", "3", "3", "2", "4", "03", "3 ", "", None)
        return {"pid": self.key(NUM_CERTIFICATES + 5), "dir_place": dir_place}

    def facility(self, number):
        name = self.one_of(
            "Ёлочка", "Аист", "аист", 'ЦРБ "Юг", корпус 2', " Аист", "", None
        )
        return {
            "id": number,
            "fullname": name,
            "parent_id": self.maybe(self.randint(1, 13)),
        }

    def registration(self):
        return {
            "pid": self.key(NUM_PERSONS),
            "register_purpose_id": self.one_of(
                100961855, 100961856, 113772191, 113772191, 7, None
            ),
            "begin_date": self.maybe(self.moment()),
            "end_date": self.maybe(self.moment(), missing=0.3),
            "lpu_reg_name": self.choice(CLINICS),
        }

    def address(self):
        return {
            "agent": self.key(NUM_PERSONS),
            "kind": self.one_of(0, 0, 0, 1, 1, 1, 2, None),
            "begin_date": self.maybe(self.moment().date(), missing=0.2),
            "end_date": self.maybe(self.moment().date(), missing=0.2),
            "short_text": self.choice(ADDRESSES),
            "full_text": self.choice(ADDRESSES),
        }

    def stay(self, number):
        return {
            "id": number,
            "patient": self.maybe(self.key(NUM_CARDS + 5)),
            "lpu": self.maybe(self.key(14)),
            "hosp_result": self.one_of(
                92094160, 92094160, 92094101, 92094101, 92094133, None
            ),
            "date_in": self.maybe(self.moment()),
            "date_out": self.maybe(self.moment()),
            "mkb": self.choice(CODES),
        }

    def request(self, number):
        return {
            "request_id": number,
            "requested_at": self.moment(),
            "start_text": self.choice(DATE_TEXTS),
            "finish_text": self.choice(DATE_TEXTS),
            "want_hospital": self.one_of("y", "y", "Y", "у", None),
            "want_working_age": self.one_of("y", "y", "y ", "n", ""),
        }

    def residents(self, number):
        return {
            "id": number,
            "district": self.one_of(
                "Северный", "Северный", "Южный", "ЮЖНЫЙ", "unknown", "", None
            ),
            "report_year": self.one_of(2022, 2023, 2023, 2024, 2024, 2024, None),
            "sex": self.one_of(0, 0, 1, 1, 2, None),
            "age_band": self.one_of(*range(0, 90, 5), 7, 999, None),
            "residents": self.one_of(300, 1200, 5000, 5000, 0, -1, None),
        }
