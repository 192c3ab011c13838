"""Generate small raw tables by randomly sampling edge-case values.

All data is synthetic, including the corrupted pages, files and log lines. The pools of codes and names are small,
so that duplicates, ties, reappearing stops and code changes are common.
"""

import csv
import io
import json
import random
import re
from datetime import date, datetime, timedelta

DATES = [
    date(2023, 12, 31),
    date(2024, 1, 8),
    date(2024, 2, 29),
    date(2024, 3, 4),
    date(2024, 3, 10),
    date(2024, 4, 1),
]
FEED_DATES = [
    date(2024, 3, 5),
    date(2024, 5, 6),
    date(2024, 5, 13),
    date(2024, 5, 20),
    date(2024, 5, 27),
]
TIMES = [
    datetime.combine(day, datetime.min.time()) + offset
    for day in DATES
    for offset in (
        timedelta(microseconds=-1),
        timedelta(0),
        timedelta(hours=2, minutes=30),
        timedelta(days=2),
    )
]
INVALID_CODES = [
    None,
    "",
    " ",
    "nan",
    "None",
    "inf",
    "47d",
    "12f",
    "0x1p3",
    "2_500",
    "1e30",
    "７４２",
    "1 2",
    str(2**63),
]
RARE_CODES = [
    "-12",
    "-0.5",
    "0",
    "123456",
    "0123456",
    ".5e3",
    "742.",
    "9007199254740993",
    "9223372036854774784",
]
NAMES = [
    "Elm Ctr",
    "Elm Centre",
    "ELM CTR",
    " Elm Ctr\u00a0",
    "Elm  Ctr",
    "Elm Ctr\u200b",
    "Oak Ctr",
    "Oak Centre",
    "Café",
    "Cafe\u0301",
    "CAFÉ",
    "🚏 Pier",
    "\uffee Pier",
    'The "Kiln", west\\',
    "Two\nlines",
    "Two\r\nlines",
    "a\rb",
    "nan",
    "",
    "\u3000\t",
    "\x1fUnit",
    None,
]
STREETS = ["Mill Rd", "Mill Rd ", "mill rd", "Quay St", "", None]
COORDINATES = [
    1.3,
    1.3 + 1e-12,
    1.3001,
    1.301,
    0.0,
    -0.0,
    90.0,
    -90.0,
    180.0,
    103.8,
    float("nan"),
    float("inf"),
    None,
]
LABELS = ["Road Name", "Bus Stop Description", "Bus Services", "MRT/LRT Station"]
SERVICES = [
    "7, 7, 7e",
    "7E,7",
    " 8 ,,9",
    "9,10",
    "11",
    "12, 13",
    "13,14",
    " , ",
    "",
    None,
]
ERRORS = [None] * 6 + [
    "",
    " ",
    "Timeout: after 10 s: twice",
    " Lost \n: tab",
    "plain",
    ": bare",
]
MESSAGES = [
    "Job completed successfully",
    "JOB COMPLETED SUCCESSFULLY",
    "Downloaded and Corrected 3",
    "Found 2 new",
    "modified rows Found, Corrected",
    "Found a file",
    "Found and Saved",
    "Corrected 4\r",
    "Saved a - b - c",
    "saved",
    "",
    " - queued",
    "Page (offset=500) completed in 1.50 seconds",
    "Page completed in 2 seconds\u00a0",
    "Job completed in 3. seconds",
    "A completed in 1 seconds completed in 0.25 seconds",
    "see INFO: Saved \ufffd",
]
MALFORMED_LOG_LINES = [
    None,
    "",
    "Trace of calls:",
    "  a - b - c - d",
    "2024-02-30 01:00:00,000 - job - ERROR - no such day",
    "2024-01-01 24:00:00,000 - job - INFO - Saved",
    "2024-01-01 01:00:60,000 - job - INFO - Saved",
    "2024-01-01 01:00:00.000 - job - INFO - Saved",
    "2024-01-01 01:00:00,000 - job - ERROR",
    " 2024-01-01 01:00:00,000 - job - INFO - Saved",
    "2024-01-01 01:00:00,000 - - - Saved",
]


def build(seed):
    """Return a mapping from each table name to its rows, as a list of dicts."""
    generator = RandomDataGenerator(seed)
    return {
        "stop_snapshots": generator.snapshots(),
        "api_pages": generator.with_repeats(generator.responses()),
        "csv_files": generator.csv_files(),
        "stop_pages": generator.with_repeats(generator.stop_pages()),
        "index_pages": generator.with_repeats(generator.index_pages()),
        "lookup_requests": generator.with_repeats(generator.requests()),
        "lookup_results": generator.with_repeats(generator.results()),
        "checkpoint_rows": generator.with_repeats(generator.checkpoint_rows()),
        "progress_files": generator.progress_files(),
        "run_logs": generator.with_repeats(generator.log_lines()),
        "run_files": generator.run_files(),
    }


class RandomDataGenerator(random.Random):
    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows, len(rows))

    def spelling(self, number):
        return self.choice(
            [f"{number:05d}"] * 4
            + [f"{number}", f"\t{number}\u00a0", f"{number}.9", f"+{number}0e-1"]
        )

    def code(self):
        if self.random() < 0.7:
            return self.spelling(self.choice([99999] * 20 + list(range(60))))
        return self.choice(INVALID_CODES + RARE_CODES)

    def details(self):
        lat, lon = self.choices(COORDINATES, k=2)
        return {
            "name": self.choice(NAMES),
            "street": self.choice(STREETS),
            "lat": lat,
            "lon": lon,
        }

    def snapshots(self):
        """Generate snapshots with updated, removed, re-added and recoded stops. One date has no valid codes."""
        stops, rows = {number: self.details() for number in range(45)}, []
        for day in DATES:
            for number in self.sample(sorted(stops), 12):
                stops[number] = stops[number] | dict(
                    self.sample(sorted(self.details().items()), 2)
                )
            for number in self.sample(sorted(stops), 14):
                stops[self.choice(sorted(set(range(75)) - set(stops)))] = stops.pop(
                    number
                )
            snapshot_rows = [
                stop | {"code": self.spelling(number)} for number, stop in stops.items()
            ]
            snapshot_rows += [self.details() | {"code": self.code()} for _ in range(25)]
            rows += [
                row | {"snapshot_date": day}
                for row in snapshot_rows
                if self.random() < 0.95
            ]
        rows.append(self.details() | {"code": "x", "snapshot_date": date(2024, 1, 15)})
        ids = self.sample(range(-100, 10**6), len(rows))
        return [
            row | {"row_id": row_id, "loaded_at": self.choice(TIMES)}
            for row, row_id in zip(rows, ids)
        ]

    def page_body(self, size):
        records = []
        for _ in range(size):
            code = self.choice([self.code(), self.code(), self.randrange(60), 7.5])
            record = {
                "BusStopCode": code,
                "Description": self.choice(NAMES),
                "RoadName": self.choice(STREETS),
            }
            record |= {
                "Latitude": self.choice([1.3, 2, None]),
                "Longitude": 103.8,
                "value": [1],
                "Note": "}]",
            }
            records.append(
                {field: value for field, value in record.items() if self.random() < 0.9}
            )
        return json.dumps(
            {"meta": {"value": []}, "value": records}, indent=self.choice([None, 1])
        )

    def responses(self):
        """Generate API responses for five dates: two complete, then one failed, one empty and one incomplete."""
        invalid_responses = [
            (None, None),
            (404, '{"value": []}'),
            (200, None),
            (200, ""),
            (200, "null"),
            (200, '{"value": [{"a": 1}'),
            (200, '{"value": []} tail'),
            (200, '[{"value": []}]'),
            (200, '{"value": "[]"}'),
            (200, '{"value": {}}'),
            (200, "{'value': []}"),
            (200, '{"Value": []}'),
            (200, '{"value": []}, {"value": []}'),
        ]
        downloads_per_date = [
            [[9, 0], [0]],
            [[20, 15, 0, 4], [25, 0], [0, 3], [8, 8, 8, 0, None, 0]],
            [[None], [None, 0]],
            [[0], [0, 2, 0]],
            [[5, 0], [5, None, 5, 0], [5, 5], [None]],
        ]
        rows = []
        for day, downloads in zip(FEED_DATES, downloads_per_date):
            for download_id, page_sizes in enumerate(downloads):
                responses = [
                    (-500, 200, self.page_body(0), 1),
                    (250, 200, self.page_body(0), 1),
                ]
                for page_no, size in enumerate(page_sizes):
                    responses += [
                        (500 * page_no, *response, self.randrange(4))
                        for response in self.sample(invalid_responses, 3)
                    ]
                    if size is not None:
                        responses.append(
                            (500 * page_no, 200, self.page_body(self.randrange(2)), 1)
                        )
                        responses += [
                            (500 * page_no, 200, self.page_body(size), 2)
                            for _ in range(2)
                        ]
                rows += [
                    {
                        "snapshot_date": day,
                        "download_id": download_id,
                        "page_offset": offset,
                    }
                    | {
                        "http_status": status,
                        "body": body,
                        "fetched_at": TIMES[time_index],
                    }
                    for offset, status, body, time_index in responses
                ]
        return self.numbered(rows, "response_id")

    def csv_text(self, header, rows):
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = self.choice(["\n", "\r\n"])
        records = [[row.get(column, "?") for column in header] for row in rows]
        ragged_records = [
            self.choice([record] * 6 + [record[:-1], record + ["more"], []])
            for record in records
        ]
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            [header, *ragged_records]
        )
        return self.choice(
            ["", "\ufeff", line_ending]
        ) + buffer.getvalue().removesuffix(self.choice(["", line_ending]))

    def csv_files(self):
        columns = ["code", "name", "street", "lat", "lon"]
        headers = [columns] * 3 + [
            columns[::-1],
            ["a,b", *columns, "code"],
            columns[1:],
            ["code"],
            ["Code", " code"],
        ]
        file_names = [
            "stops_31122023.csv",
            "stops_08012024.csv",
            "stops_29022024.csv",
            "stops_30022024.csv",
            "Stops_08012024.csv",
            "stops_08012024.csv.bak",
            "stops_08012024.csv\n",
            "stops_0801202４.csv",
            "codes_20240310_023000.csv",
            "codes_19691231_235959.csv",
            "codes_20240310_240000.csv",
            "codes_20240310_010060.csv",
            "",
        ]
        rows = []
        for path in (
            folder + name
            for folder in ["", "/", "a/", "a/b c/", "d/"]
            for name in self.sample(file_names, 10)
        ):
            stops = [
                self.details() | {"code": self.code()}
                for _ in range(self.randrange(12))
            ]
            content = self.choice(
                [self.csv_text(self.choice(headers), stops)] * 8 + ["", None]
            )
            rows.append(
                {
                    "file_path": path,
                    "modified_at": self.choice(TIMES[:3]),
                    "content": content,
                }
            )
        return rows

    def cell(self, depth):
        tag = self.choice(["td"] * 5 + ["TD", "th"])
        fragments = (
            LABELS[:2] * 2
            + LABELS
            + [
                "Old Road Name:",
                "Bus Services at Road Name",
                "road name",
                "Mill Rd",
                "&nbsp;Quay St\n",
                "Caf&eacute; &lt;b&gt;",
                "<b>Elm</b> Ctr",
                "Oak<!-- <td>x</td> --> Row",
                "a < b",
                "",
                "<script>x = '<tr>';</script>Pier",
                ":",
                "<div><a href='a>b'>7</a></div><div><a>7e</a></div>",
                "<span> </span>8",
                "<div>9 <span>10</span></div>",
            ]
        )
        nested_table = (
            self.table(depth + 1) if depth < 2 and self.random() < 0.05 else ""
        )
        return f"<{tag}>{self.choice(fragments)}{nested_table}{self.choice([''] * 5 + ['&#x27;'])}</{tag}>"

    def table(self, depth=0):
        attributes = self.choice(
            [
                "",
                "",
                ' class="maintable"',
                " CLASS='wide tbl'",
                " class=tblmenu",
                ' width="100%"',
                ' title="class=tbl"',
            ]
        )
        rows = (
            "".join(self.cell(depth) for _ in range(self.randrange(5)))
            for _ in range(self.randrange(5))
        )
        return (
            f"<table{attributes}>{''.join(f'<tr>{row}</tr> ' for row in rows)}</Table >"
        )

    def stop_pages(self):
        marker = "Searched Result for Bus Stop Code"
        fillers = [
            f"<h3>{marker} 1</h3>",
            f"<!-- {marker} -->",
            f"<script>'{marker}<table>'</script>",
            "<p>Hello</p>",
        ]
        rows = []
        for _ in range(250):
            html = "".join(
                self.choice(fillers) + self.table() for _ in range(self.randrange(4))
            )
            fetch = {"code": self.code(), "fetched_at": self.choice([None, *TIMES[:7]])}
            rows.append(
                fetch
                | {
                    "html": self.choice([html] * 20 + [None]),
                    "error": self.choice([None] * 20 + ERRORS),
                }
            )
        return self.numbered(rows, "page_id")

    def index_pages(self):
        def make_option():
            code = self.code()
            value_variants = [
                f' value="{code}"',
                f" VALUE='{code}' value=1",
                " value=0074&#50;",
            ]
            value = "" if code is None else self.choice(value_variants)
            return (
                self.choice(["", "<optgroup>"])
                + f"<option{value}>Stop"
                + self.choice(["", "</option>"])
            )

        def make_select():
            name = self.choice(['"bs_code"', "bs_code", "'bscode'", "area", "BS_CODE"])
            markup = f"<SELECT name={name}>{''.join(make_option() for _ in range(self.randrange(15)))}</select>"
            return self.choice(
                [markup] * 4
                + [
                    f"<!--{markup}-->",
                    f"<script>{markup}</script>",
                    markup + make_option(),
                ]
            )

        pages = [
            "".join(make_select() for _ in range(self.randrange(4))) for _ in range(20)
        ] + [None]
        return self.numbered(
            [{"html": html, "fetched_at": TIMES[0]} for html in pages], "index_id"
        )

    def run_id(self):
        return self.choice([1] * 4 + list(range(2, 9)))

    def result(self):
        return {
            "code": self.code(),
            "road_name": self.choice(
                STREETS + LABELS[:1] + [" Bus Services ", "Road Name 2"]
            ),
            "bus_description": self.choice(NAMES + ["Elm Centre"] * 10 + LABELS[1:]),
            "bus_services": self.choice(SERVICES),
            "mrt_lrt_station": self.choice(["Halt", "", None]),
            "success": self.choice([True] * 5 + [False, None]),
            "looked_up_at": self.choice(TIMES + [None] * 3),
            "error": self.choice(ERRORS),
        }

    def results(self):
        return self.numbered(
            [self.result() | {"run_id": self.run_id()} for _ in range(400)], "result_id"
        )

    def requests(self):
        rows = [
            {"run_id": self.choice([1, 1, 2, 3, 4, 20]), "code": self.code()}
            for _ in range(200)
        ]
        rows.append({"run_id": 21, "code": "x"})
        return self.numbered(
            [row | {"requested_at": TIMES[0]} for row in rows], "request_id"
        )

    def checkpoint_rows(self):
        suffixes = ["01_20.csv", "01_80.csv", "01_140.csv", "02_0140.csv"]
        suffixes += ["01_900.csv.tmp", "01_1234567890.csv", "01_.csv"]
        return [
            self.result()
            | {
                "run_id": run_id,
                "file_name": f"progress_20240108_0100{suffix}",
                "line_no": line_no,
            }
            for run_id in range(1, 14)
            for suffix in self.sample(suffixes, self.randrange(6))
            for line_no in range(1, self.randrange(2, 12))
        ]

    def progress_files(self):
        def make_codes():
            return [
                self.choice([self.code(), self.code(), self.randrange(60), 7.5])
                for _ in range(self.randrange(20))
            ]

        bodies = [
            json.dumps(
                {"completed": make_codes(), "remaining": make_codes(), "total": 3}
            )
            for _ in range(6)
        ]
        bodies += [
            '{"remaining": ["x"]}',
            '{"completed": "7", "remaining": [7]}',
            '{"remaining": []}',
            " {} ",
        ]
        bodies += [None, "", '{"remaining": ["7"', '{"remaining": ["7"]}}']
        bodies += ['[{"remaining": ["7"]}]', '{"a": [,], "remaining": [7]}']
        return [
            {
                "run_id": run_id,
                "file_name": "progress_20240108_010001.json",
                "body": body,
            }
            for run_id, body in enumerate(bodies, 2)
        ]

    def log_lines(self):
        def make_line():
            if self.random() < 0.4:
                return self.choice(MALFORMED_LOG_LINES)
            level = self.choice(
                ["INFO"] * 5 + ["DEBUG", "WARNING", "ERROR", "CRITICAL", "info"]
            )
            timestamp = (
                f"{self.choice(TIMES):%Y-%m-%d %H:%M:%S},{self.randrange(1000):03d}"
            )
            return f"{timestamp} - job - {level} - {self.choice(MESSAGES)}"

        lines = [
            {
                "run_id": run_id,
                "line_no": line_no,
                "line": make_line(),
                "modified_at": TIMES[min(run_id, 8)],
            }
            for run_id, line_count in enumerate([1, 2, 3, 4, 5, 6, 8, 10, 30, 200])
            for line_no in self.sample(range(65_400, 65_700), line_count)
        ]
        return [
            *lines,
            {"run_id": 30, "line_no": 1, "line": None, "modified_at": TIMES[0]},
        ]

    def results_text(self):
        columns = [
            "code",
            "road_name",
            "bus_description",
            "bus_services",
            "mrt_lrt_station",
            "success",
            "timestamp",
            "error",
        ]
        times = [
            "T02:30:00",
            "T02:30:00.5",
            "T02:30:00.1234567",
            "T24:00:00",
            "T01:00:60",
            " 02:30:00",
            "T02:30:00Z",
            "",
        ]
        flags = ["True", "False", "False", "true", " True", ""]
        rows = [
            self.result()
            | {
                "success": self.choice(flags),
                "timestamp": self.choice(["2024-03-10"] * 5 + ["2024-02-30"])
                + self.choice(times),
            }
            for _ in range(self.randrange(90))
        ]
        header = self.choice(
            [columns] * 4
            + [columns[::-1], ["note", *columns, "code"], columns[:3], columns[1:]]
        )
        return self.choice([self.csv_text(header, rows)] * 10 + ["", None])

    def run_files(self):
        """Generate run files of every type, files with unrecognized names, and saved pages, some without end tags."""
        rows = []
        for run_id in range(1, 7):
            line_endings = [
                self.choice(["\n", "\r\n", "\r", "\n\n", "\x0b", "\u2028", ""])
                for _ in range(self.randrange(6))
            ]
            files = {
                "results_20240108_010000.csv": self.results_text(),
                "results_99999999_999999.csv": self.results_text(),
                "progress_20240108_010000_20.csv": self.results_text(),
                "progress_20240108_010000.json": self.choice(
                    [None, "", '{"remaining": [']
                ),
                "collector_20240108_010000.log": "".join(
                    self.choice(MESSAGES) + ending for ending in line_endings
                ),
                "collector_20240108_020000.log": self.choice([None, "", "\n"]),
            }
            files |= dict.fromkeys(
                [
                    "stop_.html",
                    "results_20240108_010000.csv\n",
                    "progress_20240108_010000_20.csv.tmp",
                ],
                "code\n1",
            )
            for _ in range(80):
                html = self.table() + self.table()
                files[f"stop_{self.code()}.html"] = self.choice(
                    [html] * 5 + [re.sub("(?i)</t[dhr]>", "", html), None]
                )
            rows += [
                {
                    "file_path": f"runs/{run_id}/{name}",
                    "run_id": run_id,
                    "modified_at": self.choice(TIMES[:2]),
                    "content": content,
                }
                for name, content in files.items()
            ]
        return rows

    def numbered(self, rows, id_column):
        return [
            row | {id_column: row_id}
            for row, row_id in zip(rows, self.sample(range(10**12), len(rows)))
        ]
