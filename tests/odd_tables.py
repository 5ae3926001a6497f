"""Small tables with nulls, duplicates and edge-case text. All rows, including malformed ones, are synthetic."""

import csv
import io
import json
import random
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from grantgraph.schemas import TABLE_SCHEMAS

START_TIME = datetime(2026, 1, 1, 23, 30, tzinfo=UTC)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  padded  ",
    'a "quoted" word',
    '"',
    '""',
    "tab\there",
    "line\nfeed",
    "return\ronly",
    "both\r\nends\r\n",
    "back\\slash\\",
    '\\"',
    "#comment, with a comma",
    "it's\n",
    "\x1f\x85\u2003\xa0 edges \u3000\x1c",
    "nul\x00inside",
    "\ufeffmark",
    "\uffff",
    "NA",
    "🧬 𝛼 試験 é",
]

LEXICON = [
    ("Velmorocyte", "TOPX", "D1", "velmorocyte", 90.0),
    ("velmoric cells", "Topics", "D1", "Velmoric cell", 80.0),
    ("TRV-6", "GENX", "2", "TRV6", 90.0),
    ("quenzol", "CHMX", "CHMX:3", "quenzol", 90.0),
    ("β-Quenzol", "ChmxID", "3", "beta quenzol", 90.0),
    ("ring", "GENX", "11", "RING1", 80.0),
    ("RING", "GENX", "11", "RING1", 80.0),
    ("ring", "TOPX", "D3", "Ring", 80.0),
    ("ring", "PROX", "PROX:9", "ringing", 60.0),
    ("small ring", "PROX", "PROX:7", "small ring", 90.0),
    ("ring finger", "GENX", "11", "Ring finger", 70.0),
    ("finger", "TOPX", "D4", "", 70.0),
    ("thon", "LOCALX", "1", "Unregistered", 70.0),
    ("the", "GENX", "12", "THE", 50.0),
    ("the end", "TOPX", "D5", 'End, "the"\n', 50.0),
    ("+/-", "TOPX", "D6", "no token", 50.0),
    *((f"gene{n}", "GENX", f"10{n}", f"Gene {n}", 60.0) for n in range(24)),
]
PREFIXES = [
    ("topx", "topx", None),
    ("topics", "topx", None),
    ("genx", "genx", None),
    ("chmx", "chmx", "CHMX:"),
    ("chmxid", "chmx", "CHMX:"),
    ("prox", "prox", "PROX:"),
]
CORE_PROJECT_NUMS = ["P30KA00000007", *(f"R01KA{n:08d}" for n in range(30))]


def write_folder(folder: Path, **tables: list) -> str:
    """Write a data directory from dict or tuple rows. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        add_part(folder, name, tables.get(name, []))
    return str(folder)


def add_part(folder: Path | str, name: str, rows: list) -> None:
    """Append a Parquet part file to a table."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def make_zip(*members: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, text in enumerate(members):
            archive.writestr(f"{9 - index}.csv", text.encode("latin-1", "replace"))
    return buffer.getvalue()


def as_csv(rows: list, line_terminator: str = "\r\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=csv.QUOTE_ALL).writerows(
        rows
    )
    return buffer.getvalue()


def vocabulary() -> dict[str, list]:
    return {
        "lexicon": LEXICON + LEXICON[:3],
        "curie_prefixes": PREFIXES,
        "stopwords": [("the",), ("of",), ("the",)],
    }


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    return {
        **vocabulary(),
        "projects": [_random_project(rng, row_no) for row_no in range(-5, 700, 3)],
        "abstracts": [_random_abstract(rng, row_no) for row_no in range(-5, 700, 3)],
        "publinks": [
            (
                _maybe_null(rng, rng.randrange(150)),
                _random_project_number(rng),
                rng.randint(2018, 2026),
            )
            for _ in range(260)
        ],
        "patents": [
            _random_snapshot_row(rng, n, ["7001", "RE2", "7003", ""], EDGE_CASE_TEXTS)
            for n in range(90)
        ],
        "trials": [
            _random_snapshot_row(
                rng, n, [f"NCT{i}" for i in range(12)], ["Open", "Done"]
            )
            for n in range(90)
        ],
        "export_files": _random_export_files(rng),
        "project_records": [
            _random_search_record(rng, appl_id) for appl_id in range(60, 200)
        ],
        "search_calls": _random_search_calls(rng),
        "sense_labels": [
            (
                n,
                rng.randrange(170),
                rng.choice(["ring", "RING", "nowhere", "?"]),
                *rng.choice(LEXICON[5:9])[1:3],
            )
            for n in range(120)
        ],
    }


def _maybe_null(rng: random.Random, value, null_probability: float = 0.1):
    return None if rng.random() < null_probability else value


def _random_application_id(rng: random.Random) -> int:
    return 7 if rng.random() < 0.1 else rng.randrange(-3, 160)


def _random_core_project_num(rng: random.Random) -> str | None:
    return _maybe_null(
        rng,
        CORE_PROJECT_NUMS[0] if rng.random() < 0.33 else rng.choice(CORE_PROJECT_NUMS),
    )


def _random_project_number(rng: random.Random) -> str | None:
    return (
        _random_core_project_num(rng)
        if rng.random() < 0.85
        else rng.choice(
            ["UNKNOWN", CORE_PROJECT_NUMS[1].lower(), f" {CORE_PROJECT_NUMS[2]} ", ""]
        )
    )


def _random_text(rng: random.Random, n_phrases: int) -> str:
    topic = rng.randrange(4)
    common_terms = [
        "Velmorocyte",
        "velmoric\ncells",
        "trv 6",
        "Β-QUENZOL",
        "small ring finger",
        "Ring",
        "the",
        "thon",
    ]
    topic_terms = [f"gene{n}" for n in range(5 * topic, 5 * topic + 7)] + (
        ["quenzol"] if topic == 0 else []
    )
    phrases = rng.choices(
        topic_terms * 6 + common_terms + ["the. End", "ring finger", "🧬x"], k=n_phrases
    )
    return "".join(
        phrase + rng.choice([" ", ", ", "\r\n", " 𝛼 ", "_"]) for phrase in phrases
    )


def _random_date(rng: random.Random) -> str | None:
    day = date(2020, 1, 1) + timedelta(rng.randrange(40))
    edge_cases = [
        None,
        "2/30/1999",
        "1/1/1900",
        "2020-1-5",
        " 1/2/2020",
        "1/2/2020\n",
        "13/1/2020",
        "1/1/0000",
        "soon",
    ]
    return rng.choice(
        [day.isoformat(), f"{day.month}/{day.day}/{day.year}"] * 12 + edge_cases
    )


def _random_project(rng: random.Random, row_no: int) -> dict:
    pi_ids = [
        str(rng.randrange(40)) + rng.choice(["", " (contact)", " "])
        for _ in range(rng.randrange(4))
    ]
    edge_case_ids = ["", "x1", "1 2", "007", "9" * 19, "\t5", "(contact)3"]
    return {
        "row_no": row_no,
        "file_year": rng.randint(2022, 2026),
        "application_id": _random_application_id(rng),
        "core_project_num": _random_core_project_num(rng),
        "project_title": _maybe_null(
            rng,
            _random_text(rng, 3) if rng.random() < 0.7 else rng.choice(EDGE_CASE_TEXTS),
        ),
        "activity": _maybe_null(rng, rng.choice(["R01", "R44"])),
        "administering_ic": _maybe_null(rng, rng.choice(["KA", "LU"])),
        "fy": _maybe_null(rng, rng.randint(2014, 2026)),
        **{
            name: _random_date(rng)
            for name in (
                "project_start",
                "budget_start",
                "budget_end",
                "award_notice_date",
            )
        },
        "total_cost": _maybe_null(rng, rng.choice([0, 100, 250, 3_000_000_000, -5])),
        "org_name": _maybe_null(
            rng,
            rng.choice(
                ["Alpha  College", " alpha college", "Bêta", "  ", "Gamma\tLab"]
            ),
        ),
        "pi_ids": _maybe_null(rng, "; ".join([*pi_ids, rng.choice(edge_case_ids)])),
    }


def _random_abstract(rng: random.Random, row_no: int) -> tuple:
    edge_cases = [
        "ring ring",
        "ring ring ",
        " \n\x1f\u2003" * 3,
        _random_text(rng, 300),
        *EDGE_CASE_TEXTS,
    ]
    text = _random_text(rng, 12) if rng.random() < 0.75 else rng.choice(edge_cases)
    return (
        row_no,
        rng.randint(2022, 2026),
        _random_application_id(rng) + rng.choice([0] * 9 + [500]),
        _maybe_null(rng, text),
    )


def _random_snapshot_row(
    rng: random.Random, row_no: int, ids: list[str], last_column_values: list[str]
) -> tuple:
    item_id = _maybe_null(rng, rng.choice(ids))
    title = _maybe_null(rng, rng.choice(EDGE_CASE_TEXTS))
    epoch = rng.choice([999, 1000, 1500, 2000])
    return (
        (row_no * 37) % 101,
        epoch,
        item_id,
        title,
        _random_project_number(rng),
        _maybe_null(rng, rng.choice(last_column_values), 0.3),
    )


def _random_search_record(rng: random.Random, appl_id: int) -> dict:
    def nullable_choice(*values):
        return _maybe_null(rng, rng.choice(values))

    def nullable_list(make_item):
        return _maybe_null(
            rng, [_maybe_null(rng, make_item()) for _ in range(rng.randrange(4))]
        )

    def random_person():
        return {
            "profile_id": nullable_choice(1, 2, 3, 4),
            "full_name": nullable_choice(
                "A MÜLDRATH", "Muldrath", "Tarvolensen", "Brusketh"
            ),
        }

    organization = {
        "name": nullable_choice(
            "University of VELMARROW", "Children's Place", "Else", ""
        ),
        "city": nullable_choice("PORT VELMAR", "SÃO BRELINO", "Sao Brelino"),
        "state": nullable_choice("ca", "TX"),
        "country": "UNITED STATES",
        "department": nullable_choice("MEDICINE", " Medicine"),
        **{
            id_type: _maybe_null(rng, rng.choice(["", str(rng.randrange(70))]), 0.2)
            for id_type in ("duns", "uei", "ipf")
        },
    }
    dates = (date(2010, 1, 1), date(2020, 7, 1), date(2024, 7, 1), date(2025, 1, 1))
    return {
        "appl_id": appl_id,
        "award_amount": nullable_choice(100, 250_000, 500_000, 500_001),
        "fiscal_year": nullable_choice(2014, 2022, 2023),
        "is_active": nullable_choice(True, False),
        "is_new": nullable_choice(True, False),
        **{
            name: nullable_choice(*dates)
            for name in (
                "project_start_date",
                "project_end_date",
                "award_notice_date",
                "date_added",
            )
        },
        "budget_start": nullable_choice(*dates),
        "activity_code": nullable_choice("R01", "U01", "r01"),
        "award_type": nullable_choice("1", "01"),
        "core_project_num": _random_core_project_num(rng),
        "opportunity_number": nullable_choice("OPP-85-001", "OPP-86-001"),
        "project_num": nullable_choice("a=1", "b", ""),
        "funding_mechanism": nullable_choice("Training", "Other"),
        "project_title": nullable_choice(*EDGE_CASE_TEXTS),
        "abstract_text": nullable_choice(
            _random_text(rng, 9), rng.choice(EDGE_CASE_TEXTS)
        ),
        "subproject_id": _maybe_null(rng, "1", 0.7),
        "organization_type": nullable_choice("higher education"),
        "cong_dist": nullable_choice("CA-01", "CA-02"),
        "spending_categories_desc": nullable_list(
            lambda: rng.choice(["Aging", "Infection", "Sleep"])
        ),
        "covid_response": nullable_list(lambda: rng.choice(["Regular", "regular"])),
        "agency_ic_admin": _maybe_null(
            rng, {"code": nullable_choice("KA", "LU", "ZB")}
        ),
        "agency_ic_fundings": nullable_list(
            lambda: {"code": nullable_choice("KA", "VR", "LU", "ZB")}
        ),
        "organization": _maybe_null(rng, organization),
        "project_num_split": _maybe_null(
            rng,
            {
                "activity_code": "R01",
                "ic_code": nullable_choice("KA"),
                "support_year": nullable_choice("01", "1"),
            },
        ),
        "principal_investigators": nullable_list(random_person),
        "program_officers": nullable_list(
            lambda: {"full_name": random_person()["full_name"]}
        ),
    }


def _random_search_calls(rng: random.Random) -> list[tuple]:
    def random_request(criteria_values: dict[str, list]) -> str:
        criteria = {
            name: rng.choices([*values, None], k=rng.randrange(5))
            for name, values in criteria_values.items()
        }
        sampled_criteria = dict(rng.sample(sorted(criteria.items()), rng.randrange(4)))
        return json.dumps(
            {
                "criteria": sampled_criteria,
                "offset": rng.choice([0, 0, 2, 40, None]),
                "limit": rng.choice([3, 500]),
            }
        )

    def random_response() -> str:
        results = [
            {
                "appl_id": rng.choice([rng.randrange(190, 210)] * 6 + [None, "x"]),
                "pmid": rng.choice([1, 12.0, 12.5, 10**30]),
                "core_project_num": _random_core_project_num(rng),
                "project_title": _maybe_null(rng, rng.choice(EDGE_CASE_TEXTS)),
                "award_amount": rng.choice([5, -7, True, "many", [1], None]),
                "budget_start": rng.choice(
                    ["2020-02-29", "2021-02-29", "1/2/2020", None]
                ),
                "organization": rng.choice([{"name": "Alpha"}, {}, None, "Alpha", [1]]),
                "agency_ic_fundings": rng.choice(
                    [[], [{"code": "KA"}, None, 3], None, {"code": "KA"}]
                ),
            }
            for _ in range(rng.randrange(5))
        ]
        return json.dumps(
            {"meta": {}, "results": results}, indent=rng.choice([None, 1])
        )

    project_criteria = {
        "appl_ids": list(range(55, 80)),
        "project_nums": ["a=1", "b", ""],
        "pi_profile_ids": [1, 2, 3, 9],
        "fiscal_years": [2014, 2022, 10**12],
        "activity_codes": ["R01", "U01"],
    }
    publication_criteria = {
        "pmids": list(range(20)),
        "application_ids": list(range(140, 160)),
        "core_proj_nums": CORE_PROJECT_NUMS[:4],
    }
    edge_case_payloads = [
        *(
            "{}",
            '{"criteria": null}',
            '{"criteria": {"colours": []}}',
            '{"offset": -1}',
            '{"limit": 0}',
        ),
        *(
            '{"limit": 501}',
            '{"criteria": {',
            "[]",
            "",
            "null",
            "{} {}",
            '{"criteria": 5}',
            '{"limit": "many"}',
        ),
        *(
            '{"criteria": {"pmids": 5}}',
            '{"criteria": {"appl_ids": 5}}',
            f'{{"offset": {2**63 - 1}}}',
        ),
    ]
    edge_case_bodies = [
        *(
            None,
            "",
            "{}",
            '{"results": null}',
            '{"results": {}}',
            '{"results": "[]"}',
            '[{"results": []}]',
        ),
        *(
            '{"results": [{"appl_id": 1}',
            '{"results": []} and more',
            '{"results": [null, 4, {}]}',
        ),
    ]
    calls = []
    for endpoint, criteria_values in (
        ("projects/search", project_criteria),
        ("publications/search", publication_criteria),
    ):
        calls += [
            (endpoint, payload, None, None)
            for payload in [
                *(random_request(criteria_values) for _ in range(60)),
                *edge_case_payloads,
            ]
        ]
        calls += [
            (
                endpoint,
                "{}",
                rng.choice([200, 200, 200, 302, 400, 500]),
                random_response(),
            )
            for _ in range(30)
        ]
        calls += [(endpoint, "{}", 200, body) for body in edge_case_bodies]
    calls.append(("elsewhere/search", "{}", 200, '{"results": [{"appl_id": 195}]}'))
    return [
        (call_id, START_TIME + timedelta(hours=rng.randrange(0, 60, 6)), *call)
        for call_id, call in enumerate(calls)
    ]


def _random_export_files(rng: random.Random) -> list[tuple]:
    def random_number() -> str:
        edge_cases = [
            "12.0",
            "12.5",
            "$1,200",
            "",
            "NA",
            " 3",
            "-2",
            "9" * 20,
            "4.",
            "0000000000000000000005",
        ]
        return rng.choice([str(rng.randrange(150, 175))] * 20 + edge_cases)

    def make_projects_csv(*header: str) -> str:
        def random_value(name: str) -> str | None:
            if name.upper() == "PROJECT_TITLE":
                return rng.choice([_random_text(rng, 3), rng.choice(EDGE_CASE_TEXTS)])
            return {
                "CORE_PROJECT_NUM": _random_core_project_num(rng),
                "BUDGET_START": _random_date(rng),
            }.get(name.upper(), random_number())

        return as_csv(
            [header, *([random_value(name) for name in header] for _ in range(25))]
        )

    def make_csv(header: list[str], make_row) -> str:
        return as_csv(
            [header, *(make_row() for _ in range(25))], rng.choice(["\n", "\r\n"])
        )

    def make_snapshot_csv(header: list[str]) -> bytes:
        return make_csv(
            header,
            lambda: [
                rng.choice(["1", "RE2", "N/A"]),
                rng.choice(EDGE_CASE_TEXTS),
                _random_project_number(rng),
            ],
        ).encode()

    columns = (
        "APPLICATION_ID",
        "CORE_PROJECT_NUM",
        "PROJECT_TITLE",
        "FY",
        "TOTAL_COST",
        "BUDGET_START",
        "PI_NAMEs",
    )
    abstracts_csv = make_csv(
        ["APPLICATION_ID", "ABSTRACT_TEXT"],
        lambda: [random_number(), _random_text(rng, 9)],
    )
    malformed_rows = f'\n\n151,too,many\n152\n \n""\n153,"\x85\x92 {"ring " * 30_000}"\n154,"never closed\n'
    corrupt_zip = bytearray(make_zip(make_projects_csv(*columns) * 400))
    corrupt_zip[len(corrupt_zip) * 3 // 4] ^= 0xFF
    patent_header = ["PATENT_ID", "PATENT_TITLE", "PROJECT_ID"]
    files = {
        "a/RePORTER_PRJ_C_FY2024.zip": make_zip(
            make_projects_csv(*columns), make_projects_csv(*columns)
        ),
        "b b/RePORTER_PRJ_C_FY2024.zip": make_zip(
            make_projects_csv(
                "project_title", "NOTES", "application_id", "CORE_PROJECT_NUM"
            )
        ),
        "b b/RePORTER_PRJ_C_FY999.zip": make_zip("\n" + make_projects_csv(*columns)),
        "a/RePORTER_PRJ_C_FY2020.zip": bytes(corrupt_zip),
        "a/RePORTER_PRJ_C_FY2021.zip": make_zip(),
        "a/RePORTER_PRJ_C_FY2022.zip": make_zip(""),
        "a/RePORTER_PRJ_C_FY2023.zip": make_zip("APPLICATION_ID"),
        "a/RePORTER_PRJABS_C_FY2024.zip": make_zip(abstracts_csv + malformed_rows),
        "b b/RePORTER_PRJABS_C_FY2023.zip": make_zip(abstracts_csv),
        "a/RePORTER_PUBLINK_C_2023.zip": b"",
        "a/RePORTER_PUBLINK_C_2024.zip": make_zip(
            make_csv(
                ["PROJECT_NUMBER", "PMID"],
                lambda: [_random_project_number(rng), random_number()],
            )
        ),
        "b b/RePORTER_PUBLINK_C_2024.zip": make_zip(
            make_csv(
                ["PMID", "PROJECT_NUMBER"],
                lambda: [random_number(), _random_project_number(rng)],
            )
        ),
        "b b/RePORTER_PUBLINK_C_2025.zip": b"not an archive",
        "a/Patents_999.csv": make_snapshot_csv(patent_header),
        "a/Patents_1000.csv": make_snapshot_csv(patent_header),
        "b b/Patents_1000.csv": make_snapshot_csv(patent_header),
        "c/Patents_1000.csv": make_snapshot_csv(patent_header) + b"\xff",
        "a/ClinicalStudies_1767225600.csv": make_snapshot_csv(
            ["ClinicalTrials.gov ID", "Study", "Core Project Number"]
        ),
        **dict.fromkeys(
            [
                "a/notes.txt",
                "a/Patents_2000.csv.bak",
                "a/old_Patents_2000.csv",
                "a/patents_2000.csv",
            ],
            b"x",
        ),
        **dict.fromkeys(
            [
                f"a/Patents_{'1' * 19}.csv",
                "Patents_2000.csv/inner",
                "a/Patents_2000.zip",
            ],
            b"x",
        ),
    }
    return [(path, START_TIME, content) for path, content in files.items()]
