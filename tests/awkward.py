"""A small synthetic dataset with frequent ties, nulls, boundary values and hot keys.

All names, phone numbers and malformed lines are fictitious. Values have low cardinality, so collisions are common.
"""

import math
import random
from datetime import date, datetime, timedelta

from leadhouse.schema import (
    LEAD_CORRECTION_DDL,
    LEAD_RECORD,
    SALE_CORRECTION_DDL,
    SALE_RECORD_DDL,
    parse_column_types,
)

LEAD_IDS = [0, -7, 2**40, 2**63 - 1, *range(1, 260)]
SALE_IDS = [0, -3, 2**35, *range(1, 300)]
CUSTOMER_IDS = [-1, 0, 2**50, *range(1, 60)]
AMOUNTS = [100.0, 90.0, 110.0, 111.0, 89.9, 95.0, 105.0, 100.5, 99.0, 101.0, 1000.0]
EDGE_CASE_AMOUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 0.9, -1.5, -100.0]
BOUNDARY_AMOUNTS = [
    2.0**31 - 0.5,
    2.0**31,
    -(2.0**31) - 0.5,
    -(2.0**31) - 1,
    2.0**63,
    -(2.0**63),
]
YEARS = [0.0, 0.04, 0.125, 0.15, 1.0, 2.5, 7.25, None, math.nan]
EDGE_CASE_YEARS = [-0.25, 999.94, 999.95, -999.95, 2030.0, math.inf]
STATUSES = ["New", "New", "Contacted", "Meeting", "Won", "Lost", "won", "", None]
LABELS = ["Flat", "flat", " Flat", "شقة", "😀", "�", "", None]
CALL_TIMES = [
    None,
    "",
    " \t",
    "any",
    "9 to\r5pm",
    "9 to\n5pm",
    "Mornng ",
    "مساء",
    "١٢",
    "x@mail",
    "8 am",
    "²",
]
NAMES = [
    "Ana Lima",
    "ana  lima ",
    "Ana Lim",
    "Anna Limo",
    "علي حسن",
    "على حسن",
    "Bo",
    "B",
    "Cy Park",
    "",
    None,
]
PHONES = [
    "0000000000",
    "n/a",
    "12345",
    None,
    "+999 111 111 1111",
    "٠٠٩٩٩١١١١١١١١١١",
    "9990000000000",
]

# Timestamps are spaced to fall on, just inside and just outside each time threshold used by the jobs.
BASE_TIMESTAMPS = [
    datetime(2020, 12, 31, 23, 30),
    datetime(2021, 11, 30),
    datetime(2022, 3, 27),
    datetime(2022, 6, 30, 23, 30),
    datetime(2022, 9, 1, 12),
    datetime(2022, 10, 2),
]
OFFSETS = [timedelta(minutes=n) for n in (0, 0, 30, 60)] + [
    timedelta(days=n) for n in (1, 2, 7, 30, 31, 60, 90)
]
EDGE_CASE_TIMESTAMPS = [
    None,
    None,
    None,
    datetime(1900, 1, 1),
    datetime(1899, 12, 31, 8),
    datetime(1969, 12, 31, 23, 59),
]
LAST_IMPORT_DATE = date(2023, 1, 1)

MALFORMED_FIELDS = [
    *'1.5 +1 1e3 .5 5. -0 007 nan NaN Infinity ١٢ yes T FaLsE "" "1" "a""b" "open a"b "a"b \\ "\\"'.split(),
    *[
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        " 1",
        "1 ",
        " ",
        '"a,b"',
        "a,b",
    ],
    *[
        "2022-02-29",
        "2020-02-29",
        "2022-1-1",
        "2022-03-27 00:30:00",
        "2022-12-01 24:00:00",
        "0000-01-01",
    ],
    *[
        "2022-12-01T10:00:00",
        "2022-12-01 10:00",
        "2022-12-01 10:00:60",
        "2022-12-01 10:00:00.1234567",
        "1\n",
    ],
]


class _RecordGenerator(random.Random):
    def usually(self, common, rare, share=0.85):
        return self.choice(common if self.random() < share else rare)

    def key(self, values):
        """Sample a skewed key, with about a third of rows sharing one hot key."""
        return self.usually([*values, None, None], [values[-1]], share=2 / 3)

    def small_id(self, count):
        return self.usually(range(1, count + 1), [0, None, None, 99])

    def flag(self, share=0.3):
        return self.usually([False, False, None], [True], 1 - share)

    def amount(self):
        return self.usually(AMOUNTS, EDGE_CASE_AMOUNTS + BOUNDARY_AMOUNTS)

    def moment(self):
        near_boundary = (
            self.choice(BASE_TIMESTAMPS)
            + self.choice(OFFSETS)
            + timedelta(microseconds=self.choice([0, 0, 0, 1]))
        )
        recent = datetime(2022, 12, 23) + timedelta(hours=6 * self.randrange(38))
        return self.usually(
            [near_boundary, near_boundary, near_boundary, recent],
            EDGE_CASE_TIMESTAMPS,
            0.92,
        )

    def arrival(self, *timestamps):
        latest = max(
            (ts for ts in timestamps if ts and ts.year > 2000),
            default=BASE_TIMESTAMPS[-1],
        )
        return min(
            latest.date() + timedelta(days=self.choice([0, 1, 1, 1, 7, 8, 70])),
            LAST_IMPORT_DATE,
        )

    def lead(self):
        created = self.moment()
        updated = self.choice([created, self.moment()])
        return {
            "id": self.key(LEAD_IDS),
            "user_id": self.small_id(4),
            "customer_id": self.key(CUSTOMER_IDS),
            "compound_id": self.small_id(9),
            "developer_id": self.small_id(2),
            "area_id": self.small_id(2),
            "lead_type_id": self.small_id(3),
            "lead_type": self.choice(LABELS),
            "budget": self.amount(),
            "buyer": self.flag(0.7),
            "seller": self.flag(),
            "commercial": self.flag(),
            "merged": self.flag(0.1),
            "do_not_call": self.flag(0.05),
            "meeting_flag": self.choice([None, 0, 1, -1, 2**40]),
            "lead_source": self.choice(["Web", "web ", "\tweb", "معرض", "", None]),
            "campaign": self.choice(["a", "A", "b", "c", " ", "", None]),
            "method_of_contact": self.choice(["chat", "form", None]),
            "status_name": self.choice(STATUSES),
            "best_time_to_call": self.choice(CALL_TIMES),
            "location": self.choice(LABELS),
            "created_at": created,
            "updated_at": updated,
            "date_of_last_request": self.moment(),
            "date_of_last_contact": self.choice(
                [None, self.moment(), created and created + timedelta(days=2)]
            ),
            "imported_on": self.arrival(created, updated),
        }

    def sale(self):
        reserved = self.moment()
        return {
            "id": self.key(SALE_IDS),
            "lead_id": self.key([-99, *LEAD_IDS]),
            "date_of_reservation": reserved,
            "date_of_contraction": self.choice(
                [None, self.moment(), self.moment(), datetime(2023, 1, 1)]
            ),
            "property_type_id": self.small_id(3),
            "unit_location": self.choice(LABELS),
            "unit_value": self.amount(),
            "expected_value": self.amount(),
            "actual_value": self.amount(),
            "years_of_payment": self.usually(YEARS, EDGE_CASE_YEARS, 0.92),
            "sale_category": self.choice(["New", "new", None]),
            "property_type": self.choice(LABELS),
            "area_id": self.small_id(2),
            "compound_id": self.small_id(9),
            "imported_on": self.arrival(reserved),
        }

    def customer(self):
        return {
            "customer_id": self.key([*range(100, 160), *CUSTOMER_IDS[:40]]),
            "name": self.choice(NAMES),
            "address": self.choice(
                [
                    "1 High St",
                    " 1  HIGH st",
                    "2 Low St",
                    f"{self.randrange(40)} Way",
                    " ",
                    None,
                ]
            ),
            "phone_number": self.usually(
                [f"(999) 55555-{self.randrange(300):05d}"], PHONES, 0.7
            ),
            "customer_type": self.choice(["individual", "broker", None]),
            "imported_on": self.arrival(self.moment()),
        }

    def with_repeats(self, make_row, count):
        """Generate rows plus duplicates that are exact or differ in the import date or one other column."""
        rows = [make_row() for _ in range(count)]
        for row in self.choices(rows, k=count // 2):
            column = self.choice([*row, "imported_on", "imported_on"])
            rows.append({**row, column: make_row()[column]})
        self.shuffle(rows)
        return rows

    def corrections(self, rows, make_row, ddl):
        """Generate zero or more corrections per row. New values come from `make_row`, so they may be invalid too."""
        _, *columns = parse_column_types(ddl)
        correction_rows = []
        for i, row in enumerate(self.choices(rows, k=len(rows))):
            values = {
                f"new_{name}": self.usually([value], [None], 0.7)
                for name, value in make_row().items()
            }
            correction_rows.append(
                {"correction_id": i, **{name: (row | values)[name] for name in columns}}
            )
        return correction_rows

    def csv_lines(self, rows, ddl):
        lines = []
        for i, name in enumerate(["a.csv", "b +%20:=.csv", "فرع.csv"]):
            header = ",".join(parse_column_types(ddl))
            texts = [
                header,
                *(self.csv_line(row, ddl) for row in rows[i::9]),
                header,
                "",
                " ",
            ]
            lines += [
                {"file_name": name, "line_no": line_no, "line_text": text}
                for line_no, text in enumerate(texts, 1)
            ]
        return [
            *lines,
            {"file_name": "only_header.csv", "line_no": 1, "line_text": "id"},
        ]

    def csv_line(self, row, ddl):
        fields = [_format_csv_field(row[column]) for column in parse_column_types(ddl)]
        if self.random() < 0.6:
            fields[self.randrange(len(fields))] = self.choice(MALFORMED_FIELDS)
        return ",".join(self.usually([fields], [fields[:-1]], 0.97))


def _format_csv_field(value):
    text = "" if value is None else str(value).replace("nan", "NaN")
    return f'"{text}"' if set(text) & set(",\r\n") else text


def generate_edge_case_tables(seed):
    gen = _RecordGenerator(seed)
    leads = gen.with_repeats(gen.lead, 700)
    sales = gen.with_repeats(gen.sale, 600)
    return {
        "raw_leads": leads,
        "raw_sales": sales,
        "raw_customers": gen.with_repeats(gen.customer, 150),
        "lead_csv": gen.csv_lines(leads, LEAD_RECORD),
        "sale_csv": gen.csv_lines(sales, SALE_RECORD_DDL),
        "agents": [
            {
                "user_id": n,
                "name": NAMES[n],
                "department": [None, "North", "North"][n - 1],
            }
            for n in (1, 2, 3)
        ],
        "compounds": [
            {
                "compound_id": n,
                "name": LABELS[n - 1],
                "area_id": gen.small_id(3),
                "developer_id": gen.small_id(3),
            }
            for n in range(1, 9)
        ],
        "areas": [
            {"area_id": 1, "location": "Bay", "region": "Coast"},
            {"area_id": 2},
            {"area_id": 7},
        ],
        "developers": [{"developer_id": 1, "name": "One"}, {"developer_id": 8}],
        "lead_types": [
            {"lead_type_id": 1, "lead_type": "Old", "description": "kept"},
            {"lead_type_id": 50},
        ],
        "property_types": [
            {"property_type_id": 2, "property_type": "Old"},
            {"property_type_id": 50},
        ],
        "lead_corrections": gen.corrections(leads, gen.lead, LEAD_CORRECTION_DDL),
        "sale_corrections": gen.corrections(sales, gen.sale, SALE_CORRECTION_DDL),
    }
