"""Generate small, schema-valid tables of dirty data. All values are synthetic test data.

Keys are skewed, with a third of the rows sharing one key. Nulls, blanks, deliberately corrupted
text and duplicate rows are common. ``src_seq`` includes negative values and is independent of both
load time and physical row order.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from parcelstar.schemas import FEEDS, Feed

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NBSP = "\N{NO-BREAK SPACE}"

EDGE_CASE_IDS = [
    "",
    " ",
    "NA",
    "None",
    "x" * 40,
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    'a,"b',
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "pending",
    "2018-02-30",
    "2018-03",
    "01/02/2018",
    "2018-03-04 24:00",
    "2018-03-04T05:06Z",
    "0001-01-01",
    "1677-12-31",
    "1678-01-01",
    "2261-12-31 23:59:59.999999",
    "2262-01-01",
    "2017-10-15 00:30:00",
    "2018-03-04\n",
    "\t2018-03-04",
    "2015-12-31",
    "2020-01-01",
]
CUTOFF_TIMES = [
    datetime(2018, 1, 1),
    datetime(2019, 1, 1),
    datetime.max.replace(year=2018),
]
EDGE_CASE_AMOUNTS = [
    "",
    "free",
    "12,50",
    "inf",
    "NaN",
    "1e2",
    "-1.5E-1",
    " 7 ",
    "+.5",
    "5.",
    "0.005",
    "-0.005",
    "0",
    "1.0000005",
    "99999999.995",
    "4100200300.00",
    "1e12",
    "1.2.3",
    "-12.30",
]
CITIES = [
    "são paulo",
    "SÃO PAULO",
    "sao paulo",
    "sa\N{COMBINING TILDE}o paulo",
    f"{NBSP}Rio\t",
    "rio",
    "belo horizonte",
    "belo  horizonte",
    "",
    "  ",
    None,
    'vila "nova", sul',
    "line\nbreak",
    "y" * 120,
]
STATES = ["SP", "SP", "sp", " RJ", "RJ", "MG ", "XYZ", "", "NA", None]
STATUSES = ["delivered"] * 6 + [
    "shipped",
    "Canceled",
    f"unavailable{NBSP}",
    "",
    None,
    "z" * 25,
]
ZIPS = [f"{n:05d}" for n in range(1000, 1120, 4)] + [
    "1234",
    "01004 ",
    "None",
    "",
    "99999",
    None,
]


class DirtyDataGenerator:
    """Generates the rows of every table from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def all(self) -> dict[str, list[tuple]]:
        row_counts = {
            "orders": 600,
            "order_items": 1200,
            "customers": 300,
            "sellers": 40,
        }
        staging_tables = {
            f.table.name: self._staged(f, row_counts.get(f.name, 400))
            for f in FEEDS.values()
        }
        return staging_tables | {
            "extract_lines": self._extract_lines(),
            "legacy_fact": self._with_repeats(
                [self._legacy_fact() for _ in range(200)]
            ),
            "legacy_customers": self._with_repeats(
                [self._version("c", 1) for _ in range(120)]
            ),
            "legacy_sellers": self._with_repeats(
                [self._version("s", 0) for _ in range(40)]
            ),
            "legacy_calendar": self._with_repeats(
                [self._legacy_day() for _ in range(30)]
            ),
            "state_regions": [("SP", "First", "South"), ("RJ", "Second", "East")],
        }

    def _pick(self, values: list):
        return self.random.choice(values)

    def _mostly(self, default, edge_cases: list):
        return (
            self._pick([*edge_cases, None, None])
            if self.random.random() < 0.12
            else default
        )

    def _id(self, prefix: str, cardinality: int) -> str | None:
        suffix = (
            0 if self.random.random() < 1 / 3 else self.random.randrange(cardinality)
        )
        return self._mostly(f"{prefix}{suffix}", EDGE_CASE_IDS)

    def _zip(self) -> str | None:
        return ZIPS[0] if self.random.random() < 1 / 3 else self._pick(ZIPS)

    def _moment(self) -> datetime:
        return datetime(2017, 6, 1) + timedelta(
            seconds=self.random.randrange(900 * 86400)
        )

    def _time(self, timestamp: datetime) -> str | None:
        pattern = self._pick(["%F %T"] * 5 + ["%F", "%FT%H:%M", " %F %T.25 "])
        return self._mostly(timestamp.strftime(pattern), EDGE_CASE_TIMESTAMPS)

    def _amount(self) -> str | None:
        return self._mostly(f"{self.random.uniform(1, 200):.2f}", EDGE_CASE_AMOUNTS)

    def _source_row(self, feed: Feed) -> tuple:
        location = (self._pick(CITIES), self._pick(STATES))
        if feed.name == "orders":
            purchased_at = self._moment()
            hour_offsets = [
                0,
                *(self.random.uniform(-n / 4, n) for n in (40, 150, 500, 600)),
            ]
            timestamps = [
                self._time(purchased_at + timedelta(seconds=int(h * 200) * 18))
                for h in hour_offsets
            ]
            return (
                self._id("o", 500),
                self._id("c", 150),
                self._pick(STATUSES),
                *timestamps,
            )
        if feed.name == "order_items":
            ids = (
                self._id("o", 500),
                self._mostly("1", []),
                self._id("p", 60),
                self._id("s", 25),
            )
            return *ids, self._time(self._moment()), self._amount(), self._amount()
        if feed.name == "customers":
            return (
                self._id("c", 150),
                self._id(self._pick(["b", "c"]), 90),
                self._zip(),
                *location,
            )
        if feed.name == "sellers":
            return self._id("s", 25), self._zip(), *location
        zip_prefix = self._pick([ZIPS[0], *ZIPS[::2]])
        lat, lng = (self.random.gauss(centre, 0.15) for centre in (-23.5, -46.6))
        edge_cases = ["0", "90", "-180", "90.000001", "no fix", "-2.35e1"]
        coordinates = (self._mostly(f"{x:.8f}", edge_cases) for x in (lat, lng))
        return self._mostly(zip_prefix, ZIPS[-6:]), *coordinates, *location

    def _with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def _staged(self, feed: Feed, row_count: int) -> list[tuple]:
        rows = self._with_repeats([self._source_row(feed) for _ in range(row_count)])
        src_seqs = self.random.sample(range(-len(rows), 3 * len(rows)), len(rows))
        load_times = [self._pick([self._moment()] * 12 + CUTOFF_TIMES) for _ in rows]
        return [
            (seq, *row, loaded_at)
            for seq, row, loaded_at in zip(src_seqs, rows, load_times)
        ]

    def _extract_lines(self) -> list[tuple]:
        lines = [
            (9, "carriers", 1, "carrier_code"),
            (11, "orders", 1, ""),
            (11, "orders", 2, "\r"),
        ]
        for drop_id in (1, 2, 3, 5, 8, 10, 12, 100):
            for feed in self.random.sample(list(FEEDS.values()), 4):
                numbered_lines = enumerate(self._file(feed), start=1)
                lines += [
                    (drop_id, feed.name, line_no, text)
                    for line_no, text in numbered_lines
                ]
        self.random.shuffle(lines)
        return [(seq, *line) for seq, line in enumerate(lines)]

    def _file(self, feed: Feed) -> list[str]:
        def format_csv_line(values: list[str]) -> str:
            quote_all = self.random.random() < 0.3
            return ",".join(
                _quote_csv_field(v) if quote_all or set(v) & set(',"') else v
                for v in values
            )

        columns = self.random.sample(
            feed.columns, len(feed.columns) - self._pick([0, 0, 1])
        )
        header = format_csv_line(
            columns + self._pick([[]] * 12 + [["gift_note"], columns[:1], [""]])
        )
        values = [
            "a",
            "01",
            " b",
            "",
            "N/A",
            "null",
            'q"',
            ",",
            "\\",
            "é\N{GRINNING FACE}",
            "\rx",
        ]
        row_count = self._pick([0, 3, 9])
        body = [
            format_csv_line(self.random.choices(values, k=len(columns)))
            for _ in range(row_count)
        ]
        tolerated_lines = ["", " ", "a", '""']
        malformed_lines = [
            '"open',
            'a"b',
            '"a"b',
            ' "a"',
            "," * len(columns),
            "w" * 101,
            header,
        ]
        body += self.random.sample(tolerated_lines, 2)
        body += self.random.sample(malformed_lines, self._pick([0, 0, 0, 2]))
        self.random.shuffle(body)
        first, *rest = [*self._pick([[], [], [""]]), header, *body]
        line_ending = self._pick(["", "\r"])
        return [text + line_ending for text in (self._pick(["", BOM]) + first, *rest)]

    def _key(self, low: int, high: int) -> int | None:
        key = self._pick([low, *self.random.sample(range(low, high), 2)])
        return self._mostly(key, [-1, -1, 0])

    def _legacy_fact(self) -> tuple:
        def generate_count() -> int | None:
            return self._mostly(self.random.randrange(1, 9), [0, -3])

        def generate_amount() -> Decimal | None:
            return self._mostly(Decimal("12.50"), [Decimal("0.00"), Decimal("-0.01")])

        keys = [self._key(20120101, 20120131) for _ in range(5)]
        keys += [self._key(1, 60), self._key(1, 60)]
        return (
            self.random.randrange(150),
            self._id("o", 400),
            *keys,
            self._pick(STATUSES),
            generate_count(),
            generate_count(),
            generate_count(),
            self._mostly(False, [True]),
            generate_amount(),
            generate_amount(),
            generate_amount(),
            generate_count(),
            generate_amount(),
            generate_amount(),
            self._mostly(1, []),
            self._mostly(self._moment(), []),
        )

    def _version(self, prefix: str, extra_id_count: int) -> tuple:
        valid_from = datetime(2012, 1, 1) + timedelta(days=self.random.randrange(25))
        valid_to = self._pick(
            [None, *(valid_from + timedelta(days=days) for days in (-1, 0, 1, 2))]
        )
        ids = [self._id(prefix, 30) for _ in range(1 + extra_id_count)]
        location = self._zip(), self._pick(CITIES), self._pick(STATES), None, None
        is_current = self._pick([True, False, None])
        return (
            self.random.randrange(1, 60),
            *ids,
            *location,
            self._mostly(valid_from, []),
            valid_to,
            is_current,
        )

    def _legacy_day(self) -> tuple:
        day_of_month = self.random.randrange(1, 31)
        calendar_date = self._mostly(date(2012, 1, day_of_month), [date(2012, 1, 15)])
        date_parts = [self._mostly(1, [0, 400]) for _ in range(6)]
        attributes = (
            date_parts[0],
            "Monday",
            *date_parts[1:4],
            None,
            *date_parts[4:],
            2012,
            True,
            False,
        )
        return 20120100 + day_of_month, calendar_date, *attributes


def _quote_csv_field(value: str) -> str:
    return '"' + value.replace('"', '""') + '"'


def write_tables(
    output_dir: Path, rows_by_table: dict[str, list[tuple]], schema_dir: Path
) -> Path:
    """Write each table as Parquet, using the schema of the same-named file in ``schema_dir``."""
    for name, rows in rows_by_table.items():
        schema = pq.read_schema(schema_dir / f"{name}.parquet").remove_metadata()
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return output_dir
