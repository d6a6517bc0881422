"""Synthetic test rows covering edge cases of the business rules."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import random_rows
from tests.rows import make_arrow_table, make_student

STUDENTS = [
    make_student(1),
    make_student(2, country=None),
    make_student(3, country="", channel="", persona=""),
    make_student(4, country="NA", channel="x" * 5000, persona="Hobbyist "),
    (5, None, None, None, None, None),
    (6, "2026-03-01", "ＵＳ", "Email", "newcomer", "日本語", "2026-04-15"),
    make_student(7),
]

PAYMENTS = [
    # Simultaneous payments, a renewal one microsecond late, and a cycle spanning a DST change.
    (2, 1, "2026-01-01 10:00:00", 8, "20.00"),
    (1, 1, "2026-01-01 10:00:00", 4, "20.00"),
    (3, 1, "2026-01-29 10:00:00.000001", 6, "19.99"),
    (4, 1, "2026-02-26 10:00:00.000001", 3, "0.00"),
    # Cycles that end at the first or last instant of a snapshot day.
    (5, 2, "2026-01-31 00:00:00", 7, "10.00"),
    (6, 2, "2026-02-28 00:00:00", 7, "10.00"),
    (7, 2, "2026-03-20 23:59:59.999999", 7, "10.00"),
    (8, 3, "2026-03-20 00:00:00", 5, "-3.00"),
    # Zero, negative or null amounts in both closed and open cycles.
    (9, 4, "2026-01-20 08:00:00", 0, "10.00"),
    (10, 4, "2026-02-17 08:00:00", -4, "10.00"),
    (11, 4, "2026-03-01 08:00:00", None, "10.00"),
    (12, 4, "2026-03-10 08:00:00", 4, None),
    (13, 4, "2026-04-01 08:00:00", -2, "10.00"),
    (14, 4, "2026-04-18 08:00:00", 0, "10.00"),
    (15, 4, "2026-04-19 08:00:00", None, None),
    # Null timestamp, null student id, or no matching student record.
    (16, 5, None, 4, "10.00"),
    (17, None, "2026-02-01 00:00:00", 4, "10.00"),
    (18, None, "2026-04-10 00:00:00", 4, "10.00"),
    (19, 99, "2026-02-10 00:00:00", 4, "10.00"),
    (20, 99, "2026-04-10 00:00:00", 4, "10.00"),
    # A late-arriving student record; late payments that split one cycle and reopen another.
    (21, 6, "2025-12-01 00:00:00", 10, "15.00", "2025-12-01 01:00:00"),
    (22, 6, "2025-12-10 00:00:00", 10, "15.00", "2026-04-14 00:00:00"),
    (23, 5, "2025-11-01 00:00:00", 2, "15.00"),
    (24, 5, "2025-12-06 00:00:00", 2, "15.00"),
    (25, 5, "2026-04-19 00:00:00", 2147483647, "9999999.99", "2026-04-19 01:00:00"),
    # A triple charge.
    *((30 + n, 8, f"2026-01-05 10:0{n}:00", 4, "10.00") for n in range(3)),
    # A pooled account that pays every three hours.
    *(
        (
            100 + n,
            7,
            f"2026-02-{1 + n // 8:02d} {n % 8 * 3:02d}:00:00",
            1 + n % 3,
            "12.50",
        )
        for n in range(200)
    ),
]

LESSONS = [
    (1, 1, "2026-01-01 09:59:59.999999", "1.00"),
    (2, 1, "2026-01-01 10:00:00", "0.83"),
    (2, 1, "2026-01-01 10:00:00", "0.83"),
    (2, 1, "2026-01-01 10:00:00", "0.83", "2026-04-02 00:00:00"),
    (3, 1, "2026-01-29 10:00:00", "1.00"),
    (4, 1, "2026-01-29 10:00:00.000001", "7.00"),
    (5, 1, "2026-01-29 10:00:00.000001", "-2.00", "2026-04-12 00:00:00"),
    (6, 1, "2026-03-08 02:30:00", "4.00"),
    (7, 1, "2026-03-26 10:00:00.000001", "1.00"),
    (8, 2, "2026-02-15 23:59:59.999999", "2.00"),
    (9, 2, "2026-02-28 00:00:00", "6.00"),
    (10, 2, "2026-04-17 23:59:59.999998", None),
    (11, 4, "2026-01-21 00:00:00", "1.00"),
    (12, 4, "2026-04-02 00:00:00", "-3.00"),
    (13, 3, "2026-03-21 00:00:00", "-9.00"),
    (14, None, "2026-02-02 00:00:00", "1.00"),
    (15, 5, None, "1.00"),
    (15, 5, "2025-12-07 00:00:00", None, "2026-03-05 00:00:00"),
    (16, 98, "2026-02-02 00:00:00", "1.00"),
    (16, None, None, None, "2026-04-05 00:00:00"),
    (17, 6, "2025-12-12 00:00:00", "9999.99"),
    *(
        (
            100 + n,
            7,
            f"2026-02-{1 + n // 12:02d} {n % 12 * 2:02d}:00:00",
            f"{n % 5 / 2:.2f}",
        )
        for n in range(330)
    ),
]

UPDATES = [
    # Out-of-order updates: the newer one arrives first and is duplicated.
    (2, 3, 1, "2026-01-20 00:00:00", 6, "19.99", False, "2025-12-01"),
    (2, 3, 1, "2026-01-20 00:00:00", 6, "19.99", False, "2025-12-01"),
    (1, 3, 1, "2026-01-25 00:00:00", 9, "19.99", True, "2026-03-01"),
    # One void followed by a stale update, and another followed by a newer update.
    (4, 5, 2, "2026-01-31 00:00:00", 7, "10.00", True, "2025-12-01"),
    (3, 5, 2, "2026-01-31 00:00:00", 8, "10.00", False, "2026-03-01"),
    (5, 8, 3, "2026-03-20 00:00:00", 5, "3.00", True, "2025-12-01"),
    (6, 8, None, None, None, None, None, "2026-03-01"),
    (7, 9000, 7, "2026-02-03 01:00:00", 2, "12.50", None, "2026-03-01"),
]

REFUNDS = [
    # A duplicated refund on the last payment of the triple charge, and a partial reversal.
    (1, 32, "2026-01-09", "70.00"),
    (1, 32, "2026-01-09", "70.00"),
    (2, 31, "2026-04-17 23:59:59.999999", "-5.00"),
    # After the cutoff, exceeding breakage, a standalone reversal, and null or negative breakage.
    (3, 1, "2026-04-18", "5.00"),
    (4, 2, "2026-02-01", "999.00"),
    (5, 3, "2026-02-01", "-1.00"),
    (6, 12, "2026-04-01", "3.00"),
    (7, 8, "2026-04-01", "3.00"),
    # Invalid refunds: null fields, or an invalid or unknown payment.
    (8, None, "2026-02-01", "1.00"),
    (9, 5, None, "1.00"),
    (10, 5, "2026-02-01", None),
    (11, 16, "2026-02-01", "1.00"),
    (12, 9999, "2026-02-01", "1.00"),
]

# Synthetic, deliberately malformed CSV lines. Each file's first line is its header.
TIME = "2026-01-05 10:00:00"
CSV_LINES = {
    "students_csv": [
        f"70,{TIME},DE,Email,hobbyist,a header that looks like data",
        f'71,{TIME},NA,"a, ""b""",null, ',
        f'" 072 ", {TIME}.123456 ,"","""",,\t',
        f"72,{TIME},DE,Email,hobbyist,ends in a carriage return\r",
        f'73,{TIME},DE,Em"ail,hobbyist,english',
        f'74,{TIME},DE,"Email,hobbyist,english',
        f'75,{TIME},DE, "Email",hobbyist,english',
        f'76,{TIME},DE,"' + 'long ""text"", ' * 3000 + '",hobbyist,english',
        ",,,,,",
        " ",
        "",
    ],
    "payments_csv": [
        "",
        f"1,71,{TIME},8,20.123456789",
        f"01,71,{TIME}.000,8,20.123456789",
        f"2,71,{TIME},8,20.1234567891",
        f"3,71,{TIME},7.5,20",
        f"4,71,{TIME},+8,20",
        f"5,71,{TIME},8,.5",
        f"6,71,{TIME},8,1e1",
        f"9223372036854775807,71,{TIME},-8,-0",
        f"9223372036854775808,71,{TIME},8,20",
        "7,71,2026-02-30 10:00:00,8,20",
        "8,71,2026-01-05 24:00:00,8,20",
        "9,71,2026-01-05,8,20",
        "10,71,,8,20",
        f"11,72,{TIME},8,20",
    ],
    "lessons_csv": [
        "﻿lesson_id,student_id,booking_ts,hours_booked",
        "lesson_id,student_id,booking_ts,hours_booked",
        f"1,71,{TIME},1.5",
        f"2,71,{TIME}Z,1.5",
        f"٣,71,{TIME},1.5",
        f"4,71,{TIME},1.5 ",
        f"5,71,{TIME},\t1.5",
        f"6,71,{TIME},1.5,",
        '" ", ,"",',
        "  ",
    ],
}


def copy_with_edge_cases(source: str, target: Path) -> None:
    """Copy the raw tables from `source` to `target`, appending fixed and random edge-case rows."""
    edge_cases = {
        "raw_students": STUDENTS,
        "raw_payments": PAYMENTS,
        "raw_lessons": LESSONS,
        "payment_updates": UPDATES,
        "refunds": REFUNDS,
    }
    edge_cases |= {
        name: edge_cases[name] + rows
        for name, rows in random_rows.generate_raw_rows(seed=0).items()
    }
    # The archive reuses ids from the raw tables, but the two datasets must stay separate.
    edge_cases |= {"archive_payments": PAYMENTS[2:9], "archive_lessons": LESSONS[3:9]}
    for name, lines in CSV_LINES.items():
        edge_cases[name] = [
            (-n, "_odd +%20=é.csv", n, line) for n, line in enumerate(lines, start=1)
        ]
    for name, rows in edge_cases.items():
        edge_case_table = make_arrow_table(name, rows)
        source_table = pq.read_table(Path(source, f"{name}.parquet")).cast(
            edge_case_table.schema
        )
        combined_table = pa.concat_tables([source_table, edge_case_table])
        pq.write_table(combined_table, target / f"{name}.parquet", row_group_size=1000)
