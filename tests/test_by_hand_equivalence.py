"""Compare each exact job that cannot be expressed in SQL with a pure-Python reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from stopledger.plans.ingest_sql import INGEST_API_SNAPSHOTS
from stopledger.plans.progress_sql import LATEST_CHECKPOINT
from tests import by_hand
from tests.by_hand import DETAIL_FIELDS, Page, get_last_row_by_code, normal, strip
from tests.support import assert_rows, run_sql, read_table_rows

EXPECTED = {}
RESULTS_NAME = r"results_\d{8}_\d{6}\.csv"
PAGE_NAME = r"stop_(?P<code>.+)\.html"


def expected_rows(function):
    """Register a function as the reference implementation of the job with the same name."""
    EXPECTED[function.__name__] = function
    return function


def load_successful_pages(data_dir):
    return {
        fetch["page_id"]: Page(fetch["html"])
        for fetch in by_hand.load_fetches(data_dir)
        if fetch["error"] is None
    }


def load_lookup_results(data_dir):
    return by_hand.deduplicate_and_sort_by_time(
        read_table_rows(data_dir, "lookup_results"), "looked_up_at", "result_id"
    )


def load_last_download(data_dir):
    """Return the latest complete download's records in listing order, and the previous snapshot's stops by code."""
    records = run_sql(data_dir, f"{INGEST_API_SNAPSHOTS} ORDER BY ALL").to_pylist()
    if not records:
        return [], {}
    latest_date = records[-1]["snapshot_date"]
    earlier_snapshots = [
        rows
        for stored_date, rows in by_hand.load_listings(data_dir).items()
        if stored_date < latest_date
    ]
    return [
        record for record in records if record["snapshot_date"] == latest_date
    ], get_last_row_by_code(earlier_snapshots[-1])


def find_new_or_renamed_codes(previous, current):
    return {
        c
        for c in current
        if c not in previous or strip(previous[c]["name"]) != strip(current[c]["name"])
    }


def apply_corrections(rows, codes, lookup):
    names = {code: lookup(code)["bus_description"] for code in codes}
    for row in rows:
        code = normal(row["code"])
        source = "secondary" if names.get(code) else "primary"
        yield row | {
            "code": code,
            "corrected_name": names.get(code) or row["name"],
            "name_source": source,
        }


@expected_rows
def reconcile_stops(data_dir):
    records, previous = load_last_download(data_dir)
    return apply_corrections(
        records,
        find_new_or_renamed_codes(previous, get_last_row_by_code(records)),
        by_hand.build_site_lookup(data_dir),
    )


@expected_rows
def reconcile_delta(data_dir):
    records, previous = load_last_download(data_dir)
    delta = {
        code: stop
        for code, stop in get_last_row_by_code(records).items()
        if code not in previous
        or any(stop[field] != previous[code][field] for field in DETAIL_FIELDS)
    }
    expected = list(
        apply_corrections(records, delta, by_hand.build_site_lookup(data_dir))
    )
    for row in expected:
        if row["code"] in delta and row["name_source"] == "primary":
            row["corrected_name"] = delta[row["code"]]["name"]
    return expected


@expected_rows
def reconcile_first_run(data_dir):
    rows = next(iter(by_hand.load_listings(data_dir).values()))
    return apply_corrections(
        rows, get_last_row_by_code(rows), by_hand.build_site_lookup(data_dir)
    )


@expected_rows
def reconcile_backfill(data_dir):
    lookup = by_hand.build_site_lookup(data_dir)
    expected = []
    for (previous_date, previous_rows), (snapshot_date, rows) in pairwise(
        [(None, []), *by_hand.load_listings(data_dir).items()]
    ):
        previous = get_last_row_by_code(previous_rows)
        current = get_last_row_by_code(rows)
        changed_codes, removed_codes = (
            find_new_or_renamed_codes(previous, current),
            previous.keys() - current.keys(),
        )
        run_paths = {
            "first_run": not previous_date,
            "normal": changed_codes,
            "removals_only": removed_codes,
            "no_changes": True,
        }
        expected.append(
            {
                "snapshot_date": snapshot_date,
                "previous_date": previous_date,
                "run_path": next(
                    path for path, applies in run_paths.items() if applies
                ),
                "new_stops": len(changed_codes - previous.keys()),
                "renamed_stops": len(changed_codes & previous.keys()),
                "removed_stops": len(removed_codes),
                "total_rows": len(rows),
                "corrected_rows": sum(
                    row["name_source"] == "secondary"
                    for row in apply_corrections(rows, changed_codes, lookup)
                ),
            }
        )
    return expected


@expected_rows
def scheduled_runs(data_dir):
    records = run_sql(data_dir, f"{INGEST_API_SNAPSHOTS} ORDER BY ALL").to_pylist()
    snapshots = by_hand.load_listings(data_dir)
    lookup = by_hand.build_site_lookup(data_dir)
    latest_date = None
    for snapshot_date in sorted(
        {
            response["snapshot_date"]
            for response in read_table_rows(data_dir, "api_pages")
        }
    ):
        rows, summary = [
            record for record in records if record["snapshot_date"] == snapshot_date
        ], defaultdict(lambda: None)
        if rows:
            previous_date = max(
                (
                    stored_date
                    for stored_date in snapshots
                    if stored_date < snapshot_date
                ),
                default=None,
            )
            previous = get_last_row_by_code(snapshots.get(previous_date, []))
            current = get_last_row_by_code(rows)
            changed_codes, snapshots[snapshot_date], latest_date = (
                find_new_or_renamed_codes(previous, current),
                rows,
                snapshot_date,
            )
            corrected_rows = sum(
                row["name_source"] == "secondary"
                for row in apply_corrections(rows, changed_codes, lookup)
            )
            summary |= {
                "previous_date": previous_date,
                "new_stops": len(changed_codes - previous.keys()),
                "renamed_stops": len(changed_codes & previous.keys()),
                "removed_stops": len(previous.keys() - current.keys()),
                "lookup_successes": sum(
                    lookup(code)["success"] for code in changed_codes
                ),
                "total_rows": len(rows),
                "corrected_rows": corrected_rows,
                "correction_pct": 100 * corrected_rows / len(rows),
            }
        yield summary | {
            "snapshot_date": snapshot_date,
            "published": bool(rows),
            "latest_date": latest_date,
        }


@expected_rows
def publish_register_csv(data_dir):
    lookups = get_last_row_by_code(
        result
        for result in load_lookup_results(data_dir)
        if result["success"] and strip(result["bus_description"])
    )
    register = apply_corrections(
        list(by_hand.load_listings(data_dir).values())[-1], lookups, lookups.get
    )
    return [
        {
            name: None if value == "" or value != value else value
            for name, value in row.items()
        }
        | {"edition": edition, "record_no": record_no}
        for record_no, row in enumerate(register, 1)
        for edition in ("stamped", "latest")
    ]


@expected_rows
def load_files(data_dir):
    def parse_whole_file(file):
        return [file | {"line_no": 1, "text": file["content"]}]

    def parse_lines(file):
        return [
            file | {"line_no": line_no, "text": line.decode()}
            for line_no, line in enumerate(
                (file["content"] or "").encode().splitlines(), 1
            )
        ]

    file_types = {
        "results": (RESULTS_NAME, by_hand.saved_results),
        "checkpoint": (r"progress_\d{8}_\d{6}_\d{1,9}\.csv", by_hand.saved_results),
        "state": (r"progress_\d{8}_\d{6}\.json", parse_whole_file),
        "log": (r"collector_\d{8}_\d{6}\.log", parse_lines),
        "page": (PAGE_NAME, parse_whole_file),
    }
    return [
        defaultdict(lambda: None, row | {"kind": kind})
        for kind, (name_pattern, parse) in file_types.items()
        for file in by_hand.run_files(data_dir, name_pattern)
        for row in parse(file)
    ]


@expected_rows
def reextract_kept_pages(data_dir):
    saved_pages = {
        (file["run_id"], normal(file["code"])): file["content"]
        for file in by_hand.run_files(data_dir, PAGE_NAME)
    }
    for file in by_hand.run_files(data_dir, RESULTS_NAME):
        for result in by_hand.saved_results(file):
            code = normal(result["code"])
            record = by_hand.parse_record_with_fallbacks(
                code and saved_pages.get((result["run_id"], code))
            )
            extracted_fields = {name: value for name, value in record.items() if value}
            yield result | extracted_fields | {
                "code": code,
                "recovered": record["success"] and not result["success"],
            }


@expected_rows
def import_snapshot_files(data_dir):
    expected = []
    for path, file_timestamp, header, records in by_hand.csv_files(
        data_dir, "stops_%d%m%Y.csv"
    ):
        for record_no, record in enumerate(records, 1):
            if {"code", *DETAIL_FIELDS} <= set(header) and len(record) == len(header):
                values = {
                    column: record[header.index(column)] or None for column in header
                }
                values |= {
                    column: by_hand.parse_number(values[column])
                    for column in ("lat", "lon")
                }
                expected.append(
                    values
                    | {
                        "file_path": path,
                        "record_no": record_no,
                        "snapshot_date": file_timestamp.date(),
                    }
                )
    return expected


@expected_rows
def extract_stop_records(data_dir):
    return [
        fetch | by_hand.parse_record(fetch) | {"code": normal(fetch["code"])}
        for fetch in by_hand.load_fetches(data_dir)
    ]


@expected_rows
def extract_result_tables(data_dir):
    return [
        {
            "page_id": page_id,
            "row_no": row_no,
            "cell_no": cell_no,
            "is_header": cell.tag == "th",
            "cell_text": cell.text,
        }
        for page_id, page in load_successful_pages(data_dir).items()
        for row_no, row in enumerate(page.result_table()[1].rows, 1)
        for cell_no, cell in enumerate(row, 1)
    ]


@expected_rows
def extract_header_records(data_dir):
    records = {
        page_id: by_hand.header_reading(page.result_table()[1])
        for page_id, page in load_successful_pages(data_dir).items()
    }
    return [
        record | {"page_id": page_id} for page_id, record in records.items() if record
    ]


@expected_rows
def extract_label_records(data_dir):
    records = {
        page_id: by_hand.label_reading(page.result_table()[1])
        for page_id, page in load_successful_pages(data_dir).items()
    }
    return [
        record | {"page_id": page_id}
        for page_id, record in records.items()
        if any(record.values())
    ]


@expected_rows
def page_layout_profile(data_dir):
    groups = defaultdict(list)
    for fetch in by_hand.load_fetches(data_dir):
        found_by = (
            "error"
            if fetch["error"] is not None
            else Page(fetch["html"]).result_table()[0]
        )
        groups[fetch["fetched_at"] and fetch["fetched_at"].date(), found_by].append(
            by_hand.parse_record(fetch)["success"]
        )
    return [
        {
            "fetch_date": fetch_date,
            "found_by": found_by,
            "page_count": len(successes),
            "successes": sum(successes),
        }
        for (fetch_date, found_by), successes in groups.items()
    ]


@expected_rows
def archive_pages(data_dir):
    valid_fetches = [
        fetch
        for fetch in by_hand.load_fetches(data_dir)
        if fetch["error"] is None and fetch["html"] is not None
    ]
    counts = Counter(normal(fetch["code"]) for fetch in valid_fetches)
    expected = []
    for code, fetch in get_last_row_by_code(valid_fetches).items():
        html = fetch["html"].encode()
        metadata = {
            "html_bytes": len(html),
            "html_sha256": hashlib.sha256(html).hexdigest(),
        }
        expected.append(fetch | metadata | {"code": code, "fetches": counts[code]})
    return expected


@expected_rows
def extract_stop_codes(data_dir):
    return [
        {
            "index_id": index_id,
            "position": position,
            "option_value": value,
            "accepted": bool(re.fullmatch("[0-9]{5}", value)),
        }
        for index_id, options in by_hand.load_dropdown_options(data_dir).items()
        for position, value in enumerate(options or [], 1)
    ]


@expected_rows
def source_coverage(data_dir):
    confirmed_results = [
        result
        for result in load_lookup_results(data_dir)
        if result["success"] and strip(result["bus_description"])
    ]
    sources = {
        "in_feed": set(
            get_last_row_by_code(list(by_hand.load_listings(data_dir).values())[-1])
        ),
        "in_dropdown": {
            normal(value)
            for options in by_hand.load_dropdown_options(data_dir).values()
            for value in options or []
        },
        "confirmed": set(get_last_row_by_code(confirmed_results)),
    }
    codes = set().union(*sources.values()) - {None}
    return [
        {"code": code}
        | {flag: code in source_codes for flag, source_codes in sources.items()}
        for code in codes
    ]


@expected_rows
def lookup_key_lists(data_dir):
    lookup = by_hand.build_site_lookup(data_dir)
    keys = {
        (path, normal(record[header.index("code")]))
        for path, _, header, records in by_hand.csv_files(
            data_dir, "codes_%Y%m%d_%H%M%S.csv"
        )
        for record in records
        if "code" in header[: len(record)]
    }
    return [
        {"file_path": path, "code": code} | lookup(code) for path, code in keys if code
    ]


@expected_rows
def lookup_listed_stops(data_dir):
    lookup = by_hand.build_site_lookup(data_dir)
    values = {
        value
        for options in by_hand.load_dropdown_options(data_dir).values()
        for value in options or []
    }
    return [
        {"code": value} | lookup(value)
        for value in values
        if re.fullmatch("[0-9]{5}", value)
    ]


@expected_rows
def lookup_requested_stops(data_dir):
    lookup = by_hand.build_site_lookup(data_dir)
    keys = {
        (request["run_id"], normal(request["code"]))
        for request in read_table_rows(data_dir, "lookup_requests")
    }
    return [
        {"run_id": run_id, "code": code} | lookup(code) for run_id, code in keys if code
    ]


@expected_rows
def stream_lookups(data_dir):
    return lookup_requested_stops(data_dir)


@expected_rows
def resume_lookups(data_dir):
    lookup = by_hand.build_site_lookup(data_dir)
    remaining_by_run = {
        row["run_id"]: by_hand.parse_remaining_codes(row["body"])
        for row in read_table_rows(data_dir, "progress_files")
    }
    checkpoint_rows = [
        row
        for row in run_sql(data_dir, LATEST_CHECKPOINT).to_pylist()
        if remaining_by_run.get(row["run_id"])
    ]
    return [row | {"origin": "saved"} for row in checkpoint_rows] + [
        {"run_id": run_id, "origin": "resumed", "line_no": None, "code": code}
        | lookup(code)
        for run_id, remaining in remaining_by_run.items()
        for code in set(map(normal, remaining)) - {None}
    ]


@expected_rows
def suspend_and_resume_lookups(data_dir):
    lookup = by_hand.build_site_lookup(data_dir)
    results_by_run = defaultdict(dict)
    expected = []
    for request in sorted(
        read_table_rows(data_dir, "lookup_requests"), key=lambda row: row["request_id"]
    ):
        if code := normal(request["code"]):
            results_by_run[request["run_id"]][code] = None
    for result in sorted(
        read_table_rows(data_dir, "lookup_results"), key=lambda row: row["result_id"]
    ):
        if (code := normal(result["code"])) in results_by_run.get(result["run_id"], ()):
            cleaned_result = {
                name: None if value == "" else value for name, value in result.items()
            }
            results_by_run[result["run_id"]][code] = cleaned_result | {"code": code}
    for run_id, results in results_by_run.items():
        rows_by_status = {
            "completed": sorted(
                filter(None, results.values()), key=lambda row: row["result_id"]
            ),
            "remaining": [
                lookup(code) | {"code": code} for code in results if not results[code]
            ],
        }
        for status, rows in rows_by_status.items():
            state = {"run_id": run_id, "listed_as": status, "total": len(results)}
            expected += [
                row | state | {"position": position}
                for position, row in enumerate(rows, 1)
            ]
    return expected


@expected_rows
def retry_failed_lookups(data_dir):
    lookup = by_hand.build_site_lookup(data_dir)
    attempts = defaultdict(list)
    for result in load_lookup_results(data_dir):
        attempts[result["run_id"], normal(result["code"])].append(result["success"])
    return [
        {"run_id": run_id, "code": code, "earlier_attempts": len(successes)}
        | lookup(code)
        for (run_id, code), successes in attempts.items()
        if code and not any(successes)
    ]


@expected_rows
def service_networks(data_dir):
    latest_results = get_last_row_by_code(
        result for result in load_lookup_results(data_dir) if result["success"]
    )
    services = {
        code: set(map(strip, (row["bus_services"] or "").split(","))) - {""}
        for code, row in latest_results.items()
    }
    representative_stops = {
        service: code for code in services for service in services[code]
    }
    edges = [
        (code, representative_stops[service])
        for code in services
        for service in services[code]
    ]
    return [
        {
            "code": code,
            "network_id": min(network),
            "stop_count": len(network),
            "service_count": len(set().union(*map(services.get, network))),
        }
        for code, network in by_hand.components(services, edges).items()
    ]


def edit_distance(old, new):
    costs = list(range(len(new) + 1))
    for row_no, old_character in enumerate(old, 1):
        previous_costs, costs = costs, [row_no]
        for col_no, new_character in enumerate(new):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous_costs[col_no + 1] + 1,
                    previous_costs[col_no] + (old_character != new_character),
                )
            )
    return costs[-1]


def classify_rename(old, new):
    whitespace_table = dict.fromkeys(map(ord, by_hand.WHITESPACE))
    kinds = {
        "emptied": not new,
        "filled": not old,
        "case": old.encode().lower() == new.encode().lower(),
        "spacing": old.translate(whitespace_table) == new.translate(whitespace_table),
        "extended": old in new,
        "shortened": new in old,
    }
    return next((kind for kind, applies in kinds.items() if applies), "other")


@expected_rows
def rename_kinds(data_dir):
    expected = []
    for (_, previous_rows), (snapshot_date, rows) in pairwise(
        by_hand.load_listings(data_dir).items()
    ):
        previous = get_last_row_by_code(previous_rows)
        current = get_last_row_by_code(rows)
        for code in find_new_or_renamed_codes(previous, current) & previous.keys():
            old = strip(previous[code]["name"])
            new = strip(current[code]["name"])
            metrics = {
                "kind": classify_rename(old or "", new or ""),
                "edit_distance": edit_distance(old or "", new or ""),
            }
            expected.append(
                {
                    "snapshot_date": snapshot_date,
                    "code": code,
                    "old_name": old,
                    "new_name": new,
                }
                | metrics
            )
    return expected


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_python_reference(result_of, data_dir, name):
    assert_rows(result_of(name), EXPECTED[name](data_dir))
