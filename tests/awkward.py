"""Generators for small edge-case input tables. All data, including the corrupt lines, is synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from titlemill.schema import EXPORT_SCHEMA, FEED_SCHEMA, LINES_SCHEMA, RAW_COLUMNS

from .helpers import write_table

NBSP = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{BYTE ORDER MARK}"
MISSING_VALUES = [None, "", "Unknown", "Not Available", "unknown", " "]

# The last two names sort in opposite orders by code point and by UTF-16 code unit.
PEOPLE = [
    "Ada",
    "ada",
    "Bo",
    "Cy",
    "Di",
    "Eve",
    "Fay",
    "Gus",
    "Unknown",
    "Ｚed",
    "😀 Joy",
]
COUNTRIES = ["Peru", "peru", "Japan", "Chad", "Unknown", "Not Available"]
GENRES = ["Drama", "Comedy", "Kids", "Drama & More", "Unknown", "Not Available"]

VALUES_BY_COLUMN = {
    "type": [
        "Movie",
        "Movie",
        "Movie",
        "TV Show",
        "TV Show",
        "movie",
        "Movie ",
        "Special",
    ],
    "title": [
        "A Tale",
        "a  tale ",
        f"A{IDEOGRAPHIC_SPACE}TALE",
        'Say "Hi", Bo',
        "Ünï",
        "NA",
        "\\N",
        "#1",
    ],
    "DateAdded": [
        *(
            "2021-09-25",
            "2021-09-25",
            " 2007-12-31",
            "2008-01-01",
            f"2019-03-07{NBSP}",
            "2020-06-01 10:30:00",
        ),
        *(
            "2020-06-01 25:00:00",
            "2021-02-30",
            "2/29/2020",
            "2/29/2019",
            "13/1/2020",
            "03/07/2019",
            "43531",
        ),
        *(
            "\tMARCH 7, 2019 ",
            "march 07, 2019",
            "Mar 7, 2019",
            "2019",
            "2019-03-07 (est.)",
            "soon",
        ),
    ],
    "rating": ["PG", "PG", "R", "r", "TV-MA", "Not Rated", "66 min"],
    "duration": [
        *(
            "59 min",
            "60 min",
            "99",
            "100 min",
            f"149{NBSP}min",
            " 150 min",
            "1 Season",
            "+1 Season",
            "0 Seasons",
        ),
        *(
            "-4 Seasons",
            "3 Seasons",
            "4 Seasons",
            "007 Seasons",
            "90min",
            "90.5 min",
            "9" * 30 + " min",
            "٩٠ min",
        ),
    ],
    "description": [
        "Plain.",
        " edges ",
        "two\nlines",
        "a\r\nb\rc",
        "ends in \\",
        '"quoted"',
        '\\"',
        "x" * 30_000,
    ],
}


def random_record(rng: random.Random) -> dict:
    def random_name_list(pool: list[str]) -> str:
        paddings = ["", " ", NBSP, "\t"]
        entries = [*pool, ""]
        return ",".join(
            rng.choice(paddings) + rng.choice(entries) for _ in range(rng.randint(1, 4))
        )

    record = {name: rng.choice(values) for name, values in VALUES_BY_COLUMN.items()}
    record["show_id"] = rng.choice(
        ["s1", "S1", "s1 "] + [f"s{rng.randint(1, 160)}"] * 9
    )
    record["director"] = rng.choice(["Ada", "Bo", random_name_list(PEOPLE)])
    record |= {
        "cast": random_name_list(PEOPLE),
        "country": rng.choice(["Peru", random_name_list(COUNTRIES)]),
        "listed_in": random_name_list(GENRES),
    }
    record = {
        name: rng.choice(MISSING_VALUES) if rng.random() < 0.2 else value
        for name, value in record.items()
    }
    record["release_year"] = rng.choice([None, 202, 1990, 2019, 2020, 2025, 2026])
    return {name: record[name] for name in RAW_COLUMNS}


def maybe_mutate_record(record: dict, rng: random.Random) -> dict:
    column = rng.choice(RAW_COLUMNS[1:])
    return (
        record | {column: random_record(rng)[column]} if rng.random() < 0.5 else record
    )


def generate_feed(records: list[dict], rng: random.Random) -> list[dict]:
    """Generate bursts of change events with tied timestamps, 30-minute boundary gaps, late arrivals and duplicates."""
    messages = []
    for record in records:
        changed_at = datetime(2021, 10, 7) + timedelta(
            days=rng.choice([0, 1, 6, 7, 30])
        )
        for _ in range(rng.randint(1, 4)):
            delay = timedelta(seconds=rng.choice([-60, 0, 86_400, 86_401, 2_000_000]))
            timestamps = {
                "changed_at": None if rng.random() < 0.1 else changed_at,
                "received_at": changed_at + delay,
            }
            messages.append(record | timestamps)
            changed_at += timedelta(
                microseconds=rng.choice([0, 10**9, 1800 * 10**6, 1800 * 10**6 + 1])
            )
            record = maybe_mutate_record(record, rng)
    rng.shuffle(messages)
    messages = [
        message | {"message_id": message_id}
        for message_id, message in enumerate(messages)
    ]
    return messages + rng.choices(messages, k=40)


def to_csv_line(values: list) -> str:
    buffer = io.StringIO()
    single_line_values = [
        " ".join(value.splitlines()) if isinstance(value, str) else value
        for value in values
    ]
    csv.writer(buffer, lineterminator="").writerow(single_line_values)
    return buffer.getvalue()


def generate_csv_files(rng: random.Random) -> dict[str, list[str]]:
    base_header = ",".join(RAW_COLUMNS)
    headers = {
        "plain.csv": (base_header, RAW_COLUMNS),
        "marked.csv": (
            BOM + base_header.upper().replace("DATEADDED", '"Date Added"'),
            RAW_COLUMNS,
        ),
        "reversed.csv": (
            ", ".join(reversed(RAW_COLUMNS)) + ",Note",
            (*reversed(RAW_COLUMNS), "title"),
        ),
        "twice.csv": (base_header + ",date_added", (*RAW_COLUMNS, "DateAdded")),
        "unnamed.csv": (base_header + ",,", (*RAW_COLUMNS, "title", "title")),
        "short.csv": (",".join(RAW_COLUMNS[1:]), RAW_COLUMNS[1:]),
    }
    files = {"header_only.csv": [base_header], "blank.csv": ["", ""]}
    for name, (header, columns) in headers.items():
        rows = [random_record(rng) for _ in range(15)]
        files[name] = [
            header,
            *[to_csv_line([row[column] for column in columns]) for row in rows],
        ]
    years = ["Unknown", '"1999"', '""', "0007", "1234567890", " 1999", "-5", "c. 1999"]
    titles = ['"open', 'mid"dle', '"shut"x', ' "padded"', '""""', "a,b", '"a\\"']
    files["plain.csv"] += [
        "",
        base_header,
        "," * 11,
        "," * 12,
        *[f"y,,,,,,,{year},,,," for year in years],
    ]
    files["plain.csv"] += [f"t,,{title},,,,,,,,," for title in titles]
    return files


def generate_json_files(rng: random.Random) -> dict[str, list[str]]:
    years = [
        '"Unknown"',
        '"1999"',
        '""',
        "null",
        "0",
        "1234567890",
        "-5",
        "1999.5",
        "true",
        "[1999]",
        '"n/a"',
    ]
    return {
        "good.json": [
            json.dumps(random_record(rng), ensure_ascii=i % 2 == 0) for i in range(30)
        ],
        "years.json": [f'{{"show_id": "y", "release_year": {year}}}' for year in years],
        "other.json": [
            "{}",
            ' {"DateAdded": 43531, "Show_Id": "x", "more": {"show_id": "y"}} ',
        ],
        "broken.json": [
            *("", "null", "[]", '[{"show_id": "s1"}]', "retrying"),
            *('{"show_id": "s', "{} {}", "{},{}", "{}]", "7"),
        ],
    }


def to_line_rows(files: dict[str, list[str]]) -> list[dict]:
    """Interleave the files' lines round-robin and return the rows in descending ``line_seq`` order."""
    lines = sorted(
        (line_no, name, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts)
    )
    rows = [
        {"line_seq": 3 * seq, "file_name": name, "line_text": text}
        for seq, (_, name, text) in enumerate(lines)
    ]
    return rows[::-1]


def write_edge_case_inputs(data_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    current = [random_record(rng) for _ in range(260)]
    current += [maybe_mutate_record(row, rng) for row in rng.choices(current, k=60)]
    prior = [maybe_mutate_record(row, rng) for row in current[:120]] + [
        random_record(rng) | {"show_id": "s900", "type": "Gone"}
    ]
    for name, records in (("raw_titles", current), ("prior_titles", prior)):
        rows = [row | {"ingest_seq": 2 * seq - 9} for seq, row in enumerate(records)]
        write_table(
            data_dir / f"{name}.parquet", rng.sample(rows, len(rows)), EXPORT_SCHEMA
        )
    feed_records = current[:30] + [random_record(rng) for _ in range(50)]
    write_table(
        data_dir / "title_feed.parquet", generate_feed(feed_records, rng), FEED_SCHEMA
    )
    write_table(
        data_dir / "title_csv_lines.parquet",
        to_line_rows(generate_csv_files(rng)),
        LINES_SCHEMA,
    )
    write_table(
        data_dir / "title_json_lines.parquet",
        to_line_rows(generate_json_files(rng)),
        LINES_SCHEMA,
    )


def write_empty_inputs(data_dir: Path) -> None:
    schemas = {
        "raw_titles": EXPORT_SCHEMA,
        "prior_titles": EXPORT_SCHEMA,
        "title_feed": FEED_SCHEMA,
    }
    for name, schema in (
        schemas | {"title_csv_lines": LINES_SCHEMA, "title_json_lines": LINES_SCHEMA}
    ).items():
        write_table(data_dir / f"{name}.parquet", [], schema)
