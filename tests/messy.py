"""Generate synthetic feed extracts with nulls, ties, duplicates, near matches and malformed lines.

Values have low cardinality, so collisions that are rare in real data occur frequently.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import arrow_table, epoch_ms
from tunelake.schemas import CATALOG_RECORD_SCHEMA, FEED_LINE_SCHEMA, LOG_EVENT_SCHEMA

TITLES = ["Alpha", "alpha", " Alpha", "A  b", "a b", "Café", "Café", "", "～", "🎵"]
NAMES = ["Ann", "ANN ", "Bo", 'Cy/"Di"', "Émile", "", " "]
DURATIONS = [0.0, 0.5, 1.5, 199.5, 200.0, 200.5, 201.5, 1800.0, 200000.25, -3.0]
ARTIST_IDS = ["A1", "A2", "A3", "007", "7", "a b/c=d%", "A*", ""]
MIDNIGHTS = [
    epoch_ms(day)
    for day in (
        "1969-12-31",
        "1970-01-01",
        "2019-12-29",
        "2019-12-30",
        "2019-12-31",
        "2020-01-01",
        "2020-01-06",
        "2020-01-27",
        "2020-02-29",
        "2020-03-02",
        "2020-03-08",
    )
]
OFFSETS_MS = [
    0,
    0,
    1,
    -1,
    100_000,
    100_250,
    200_000,
    1_800_000,
    3_600_001,
    9_000_000,
    21_600_000,
]


class MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values):
        return None if self.random.random() < 0.08 else self.random.choice(values)

    def with_copies(self, rows: list) -> list:
        return rows + self.random.choices(rows, k=len(rows) // 6)

    def record(self) -> dict:
        return {
            "song_id": self.pick("", *[f"S{i}" for i in range(60)]),
            "title": self.pick(*TITLES),
            "duration": self.pick(*DURATIONS),
            "year": self.pick(0, -5, 1999, 2000),
            "artist_id": self.pick(*ARTIST_IDS),
            "artist_name": self.pick(*NAMES),
            "artist_location": self.pick("", "Oslo"),
            "artist_latitude": self.pick(-0.5, -0.5, 90.0, 91.0),
            "artist_longitude": self.pick(-180.0, 10.2, 10.7),
            "num_songs": 1,
        }

    def event(self, records: list[dict]) -> dict:
        played_song = (
            self.random.choice(records) if self.random.random() < 0.7 else self.record()
        )
        return {
            "userId": self.pick("", "417", "417", "417", *map(str, range(12))),
            "sessionId": self.pick(1, 2, 2**40),
            "itemInSession": self.pick(*range(30)),
            "ts": self.pick(
                self.random.choice(MIDNIGHTS) + self.random.choice(OFFSETS_MS)
            ),
            "page": self.pick(*["NextSong"] * 12, "nextsong", "NextSong ", "Home"),
            "song": played_song["title"],
            "artist": played_song["artist_name"],
            "length": played_song["duration"],
            "level": self.pick("free", "free", "paid", "paid", "Paid", ""),
            "firstName": self.pick("Kim", ""),
            "lastName": self.pick("Roe", "Öz"),
            "gender": self.pick("F", "M"),
            "registration": self.pick(1.5e12),
            "location": self.pick("Oslo", "oslo", ""),
            "userAgent": self.pick(
                '"X (Desk; 1) (b)"', "X ( Car )", "X (TV", "X (;)", "X", ""
            ),
            "auth": self.pick("Logged In"),
            "method": self.pick("PUT"),
            "status": self.pick(200),
        }

    def lines(
        self, rows: list[dict], paths: list[str], schema_drift: list[dict]
    ) -> list[dict]:
        lines = []
        for line_no, row in enumerate(rows, 1):
            fields = {
                name: value
                for name, value in row.items()
                if self.random.random() > 0.02
            }
            if self.random.random() < 0.2:
                fields |= self.random.choice(schema_drift)
            line = json.dumps(fields, ensure_ascii=self.random.random() < 0.5)
            if self.random.random() < 0.15:
                truncated = line[: self.random.randrange(len(line))]
                line = self.random.choice(
                    [
                        truncated,
                        truncated,
                        line + line,
                        f"[{line}]",
                        "null",
                        "oops",
                        " ",
                    ]
                )
            lines.append(
                {"path": self.random.choice(paths), "line_no": line_no, "line": line}
            )
        return lines


def write_messy_extracts(output_dir: Path, seed: int) -> None:
    generator = MessyDataGenerator(seed)
    records = generator.with_copies([generator.record() for _ in range(90)])
    updates = generator.with_copies([generator.record() for _ in range(30)])
    events = generator.with_copies(
        [generator.event(records + updates) for _ in range(900)]
    )
    late_events = [generator.event(records + updates) for _ in range(80)] + events[:20]
    song_paths = ["A/A/A/a", "A/A/B/b", "A/B/A/c", "A/A/stray", "A/A/A/old/d"]
    log_paths = [
        "2020/01/2020-01-07",
        "2020/02/2020-02-30",
        "2020/stray",
        "2020/03/x/2020-03-09-a",
    ]
    song_lines = generator.lines(
        records,
        [f"song-data/{path}.json" for path in song_paths],
        [
            {"year": "1999"},
            {"year": 1999.5},
            {"duration": 200},
            {"tags": [1]},
            {"label": None},
        ],
    )
    log_lines = generator.lines(
        events,
        [f"log_data/{path}.json" for path in log_paths],
        [
            {"length": "NaN"},
            {"userId": 417},
            {"ts": ""},
            {"player": {"page": "x"}},
            {"Ok": True},
        ],
    )
    tables = {
        "song_records": (records, CATALOG_RECORD_SCHEMA),
        "song_updates": (updates, CATALOG_RECORD_SCHEMA),
        "log_events": (events, LOG_EVENT_SCHEMA),
        "late_log_events": (late_events, LOG_EVENT_SCHEMA),
        "song_lines": (song_lines, FEED_LINE_SCHEMA),
        "log_lines": (log_lines, FEED_LINE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(arrow_table(rows, schema), output_dir / f"{name}.parquet")
