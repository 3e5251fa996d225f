"""Test input tables with edge-case rows and skewed keys.

All data is synthetic, including the model answers and the corrupted files.
"""

import random
from datetime import datetime, timedelta

from riskframe.columns import (
    ENRICHED_COLUMNS,
    INPUT_COLUMNS,
    PERCENT_COLUMNS,
    REQUIRED_TEXT,
    SCORES,
)
from tests.support import VALID_CELLS, document, record, reply, request

ROLES = [
    *["Customer Support"] * 8,
    *[
        "Nurse",
        " NURSE ",
        "nurse",
        "\tNurse",
        "Nurse\xa0",
        "Nurs",
        "Nur",
        "Purse",
        "Nurse🦾",
    ],
    *[
        "Lawyer",
        "Doctor",
        "Teacher",
        "Pilot",
        "Éducateur",
        "経理担当",
        "ｚ",
        "🦾",
        "NA",
        "null",
    ],
    *[
        "éé customer support",
        "é🦾customer support",
        "Cüstomér Support",
        "Customér Suppört s",
    ],
    *["Clerk, Records", "Clerk ; Records", '"Level 2" Helpdesk', "Back\\slash\\"],
]
EDGE_CASE_NUMBERS = [
    *[
        None,
        "",
        "  ",
        "NaN",
        "Infinity",
        "-Infinity",
        "inf",
        "nan",
        "0,5",
        "45%",
        "1d",
        "0x1p-1",
    ],
    *[
        "-0",
        "0",
        "1",
        "1.",
        ".25",
        "+0.3",
        "\t0.7 ",
        "0.30004",
        "0.12345",
        "0.01005",
        "5e-1",
    ],
    *["1.0000001", "-0.01", "1e12", "-7.9", "1e-320", ".", "\x010.5", "0.5\x1f"],
]
NOTES = [
    "",
    " padded ",
    'a "quote", a comma',
    "two\nlines\r\n",
    "ends in \\",
    "✅" * 9000,
]
# Timestamps around the start of daylight saving time in New York, month end and mid-year.
TIMES = [
    datetime(2025, 3, 2, 2, 30),
    datetime(2025, 3, 9, 1, 55),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 2, 30, 0, 1),
    datetime(2025, 3, 9, 3, 0),
    datetime(2025, 4, 30, 23, 59, 59, 999999),
    datetime(2025, 7, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59),
]
LINES = [
    *[
        "1. Personnes exposées",
        "## **ENTREPRISES**",
        "postes a preserver :",
        "*#*3. Garder",
    ]
    * 2,
    *[
        "Bonjour : voici",
        "",
        "\xa0",
        "sans deux-points",
        "2. Nurse : avalé",
        " : sans métier",
    ],
    *["Personnes expose\u0301es", "10. -- Doctor\u202f: a : b", "| Lawyer | x : y |"],
    *["---- Pilot :", "• Teacher : puce"],
    *[
        "Nurse : l’IA, via médias. HUMAIN : à garder…",
        "Pilot : ,piste possible",
        "Nur : inhumain2",
    ],
    *[
        "- Nurse : aider les entreprises",
        "Nurse : " + "mot\xa0" * 24,
        "Nurse : " + "mot " * 25,
    ],
    *(
        f"- {source} : gestes routiniers. Reconversion conseillée{gap}: {target}"
        for source, gap, target in [
            ("Nurse", " ", "Pilot."),
            ("PILOT", "", "Teacher .."),
            ("Pilot", "  ", "Teacher ."),
            ("Lawyer", " ", "Lawyer"),
            ("Doctor", " ", "."),
            ("Customer Support", " ", "Nurse."),
        ]
    ),
]
EDGE_CASE_BODIES = [
    *[
        None,
        "",
        "null",
        "5",
        '"text"',
        "{}",
        "<html>",
        '{"recommendations": "1. A\\nB : c"} more',
    ],
    *[
        '{"recommendations": 5}',
        '{"recommendations": null}',
        '{"recommendations": ["1. A"]}',
    ],
    *[
        '[{"recommendations": "1. A"}]',
        "{'recommendations': 'x'}",
        '{"recommendations": "1. A',
    ],
    *[
        '{"content": []}',
        '{"content": "text"}',
        '{"content": [{"text": 5}], "stop_reason": 1}',
    ],
    '{"content": {"text": "x"}, "usage": 3}',
    '{"content": [{"type": "trace"}, {"text": "x"}], "stop_reason": "max_tokens"}',
    '{"content": [{"text": ""}, 7], "stop_reason": "max_tokens", "usage": {"input_tokens": 9}}',
    '{"content": [{"text": "x"}], "usage": {"input_tokens": "9", "output_tokens": 1.5}}',
]


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    return {
        "job_records": _with_duplicates(
            rng, [_make_record(rng, i) for i in range(-20, 400)]
        ),
        "record_fixes": _with_duplicates(rng, [_make_fix(rng, i) for i in range(600)]),
        "raw_uploads": [_make_upload(rng, i) for i in range(40)],
        "export_files": [_make_export(rng, i) for i in range(90)],
        "taxonomy_edits": [_make_edit(rng, i) for i in range(60)],
        "model_requests": _with_duplicates(
            rng, [_make_request(rng, i) for i in range(70)]
        ),
        "model_replies": _with_duplicates(rng, [_reply(rng, i) for i in range(150)]),
        "recommendation_docs": [_document(rng, i) for i in range(90)],
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, 10) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _maybe_edge_case(rng, default, edge_cases, share=0.04):
    return rng.choice(edge_cases) if rng.random() < share else default


def _skewed_id(rng, limit):
    return rng.choice([1, rng.randrange(limit), rng.randrange(limit)])


def _make_cells(rng):
    role = rng.choice(ROLES)
    numeric_cells = {
        name: str(rng.randrange(101) / 100) for name in (*SCORES, *ENRICHED_COLUMNS)
    }
    numeric_cells |= {
        "automation_risk_score": str((len(role) * 29 % 80 + rng.randrange(21)) / 100),
        "avg_salary_usd": str(rng.randrange(2_990_000, 18_010_000) / 100),
        "experience_required_years": str(rng.randrange(145) / 10),
        "training_hours_needed": (
            None if role == "Pilot" else str(rng.randrange(5000) / 10)
        ),
    }
    blanks = [None, "", "  "]
    return {
        "job_role": _maybe_edge_case(rng, role, blanks),
        "industry": _maybe_edge_case(
            rng, rng.choice(["Health", " Health", "HEALTH", "all"]), blanks
        ),
        "education_level": _maybe_edge_case(
            rng, rng.choice(["Master", "None"]), blanks
        ),
        "ai_tool_availability": rng.choice(["High", " Unknown", "unknown", *blanks]),
        **{
            name: _maybe_edge_case(rng, text, EDGE_CASE_NUMBERS)
            for name, text in numeric_cells.items()
        },
    }


def _make_record(rng, record_id):
    return record(
        record_id,
        batch_id=_skewed_id(rng, 60),
        received_at=rng.choice(TIMES),
        job_id=_maybe_edge_case(
            rng, _skewed_id(rng, 90), [None, -3, 2**62 + 1], share=0.1
        ),
        assessed_at=_maybe_edge_case(
            rng, TIMES[0] + timedelta(hours=record_id), [None, *TIMES], share=0.6
        ),
        notes=_maybe_edge_case(rng, None, NOTES, share=0.2),
        **(VALID_CELLS if record_id % 10 == 0 else _make_cells(rng)),
    )


def _make_fix(rng, fix_id):
    column = rng.choice(INPUT_COLUMNS[:12])
    return {
        "fix_id": fix_id,
        "record_id": _maybe_edge_case(rng, rng.randrange(60), [None, 10_000]),
        "column_name": _maybe_edge_case(rng, column, [None, "notes", column.upper()]),
        "new_value": _maybe_edge_case(
            rng, f" {VALID_CELLS[column]}", EDGE_CASE_NUMBERS, share=0.1
        ),
        "fixed_at": rng.choice(TIMES[:2]),
    }


def _make_csv(rng, header, rows):
    def format_field(text):
        text = (text or "").replace("\\", "")
        return '"' + text.replace('"', '\\"') + '"' if set(text) & set('",') else text

    lines = [
        ",".join(format_field(row.get(name.lower(), "x")) for name in header)
        for row in rows
    ]
    lines = [
        _maybe_edge_case(rng, line, [" ", ",", '""', f"{line},surplus"])
        for line in lines
    ]
    body = rng.choice(["\n", "\r\n"]).join([",".join(header), *lines, ""])
    return _maybe_edge_case(
        rng, body, [None, "", " \n", f"\ufeff{body}", f"\n \n{body}"], share=0.3
    )


def _make_upload(rng, file_index):
    columns = list(INPUT_COLUMNS)
    header_variants = [
        columns[::-1],
        columns[1:],
        [*columns, "Industry"],
        ["wave", *map(str.upper, columns)],
    ]
    header = _maybe_edge_case(
        rng, columns, [*header_variants, [";".join(columns)]], share=0.6
    )
    body = _make_csv(rng, header, [_make_cells(rng) for _ in range(rng.randrange(9))])
    return {
        "object_key": f"raw/{file_index}.csv",
        "uploaded_at": TIMES[0],
        "body": body,
    }


def _make_export(rng, file_index):
    columns = [*REQUIRED_TEXT, "domain", *PERCENT_COLUMNS, *ENRICHED_COLUMNS]
    incomplete_headers = [
        [name for name in columns if name != omitted]
        for omitted in ("domain", *columns[10:12])
    ]
    header = _maybe_edge_case(
        rng,
        columns,
        [*incomplete_headers, columns[::-1], [*columns, "domain"]],
        share=0.4,
    )
    rows = [
        _make_cells(rng)
        | {
            name: _maybe_edge_case(
                rng, str(rng.randrange(100)), EDGE_CASE_NUMBERS, 0.01
            )
            for name in PERCENT_COLUMNS
        }
        | {"domain": rng.choice(["Care", "care", "Desk", ""])}
        for _ in range(rng.randrange(5))
    ]
    folder = _maybe_edge_case(
        rng, f"curated/team{_skewed_id(rng, 3)}/run{rng.randrange(20)}/", ["", "top/"]
    )
    name = rng.choice(
        ["{}.csv", "part-{}", "part-{}.csv", "{}.CSV", "_SUCCESS{}"]
    ).format(file_index)
    body = _make_csv(rng, header, rows)
    return {"object_key": folder + name, "written_at": rng.choice(TIMES), "body": body}


def _make_edit(rng, edit_id):
    return {
        "edit_id": edit_id,
        "job_role": _maybe_edge_case(rng, rng.choice(ROLES).upper(), [None, " "]),
        "domain": rng.choice(["Care", " Desk ", "Field", " ", None]),
        "valid_from": rng.choice(TIMES),
    }


def _make_answer(rng):
    lines = rng.choices(LINES, k=rng.choice([0, 3, 12, 12, 80]))
    line_breaks = ["\n", "\n", "\r\n", "\n\n\n\n", "\u2028", " \x0b", "\x85"]
    return "".join(line + rng.choice(line_breaks) for line in lines)


def _make_request(rng, request_id):
    prompts = [
        None,
        "",
        "no roles",
        "Intro\njob_role: Nurse ; risk: 1\njob_role: Éducateur\r\n",
    ]
    return request(
        request_id,
        requested_at=TIMES[request_id % len(TIMES)],
        model_id=rng.choice(["small", "large"]),
        group_key=rng.choice([None, "all", "Health", "health", "Health / Master", ""]),
        high_roles=rng.choice([None, [], [None, "\xa0NURSE"], ["Pilot", "Doctor", ""]]),
        low_roles=rng.choice([None, ["Lawyer", "Lawyer"]]),
        prompt=rng.choice(prompts + prompts[2:]),
    )


def _reply(rng, reply_id):
    request_id = _skewed_id(rng, 50)
    latency_seconds = rng.choice([-1, 0, 0.25, 300, 300, 600, 600.000001, 90_000])
    row = reply(
        reply_id,
        _maybe_edge_case(rng, request_id, [None, 999]),
        _make_answer(rng),
        replied_at=TIMES[request_id % len(TIMES)] + timedelta(seconds=latency_seconds),
        status_code=_maybe_edge_case(rng, 200, [None, 500], share=0.1),
    )
    return (
        row | {"body": EDGE_CASE_BODIES[reply_id % len(EDGE_CASE_BODIES)]}
        if reply_id > 100
        else row
    )


def _document(rng, doc_index):
    request_id = _maybe_edge_case(rng, _skewed_id(rng, 50), [None, 999])
    row = document(
        doc_index, _make_answer(rng), request_id=request_id, stored_at=rng.choice(TIMES)
    )
    return (
        row | {"body": EDGE_CASE_BODIES[doc_index]}
        if doc_index < len(EDGE_CASE_BODIES)
        else row
    )
