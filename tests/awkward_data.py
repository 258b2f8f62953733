"""Small synthetic datasets covering edge cases: ties, nulls, boundary values and malformed text."""

import random
from datetime import datetime, timedelta

from tests.support import line
from tillhouse.schemas import SOURCE

CSV_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
CSV_RECORD = "I1,007,MUG,2,2024-01-10 10:00:00,1.5,15.0,Northland"

STOCK_CODES = [
    "A",
    "a",
    "A ",
    "007",
    "7",
    "",
    "É",
    "\U0001f600",
    "\uffee",
    "X" * 51,
    *(f"P{n}" for n in range(12)),
]
TEXTS = [
    "MUG",
    "mug",
    " MUG ",
    "",
    " ",
    "NULL",
    "nan",
    'say "hi", \\',
    "two\nlines",
    "cr\rhere",
    "é",
    "É",
    "d" * 501,
]
COUNTRIES = ["Northland"] * 8 + ["northland", "Southland", "Isle", "", "Eastmark"]
PRICES = [
    "0.00",
    "-3.00",
    "0.01",
    "0.50",
    "2.00",
    "2.00",
    "2.50",
    "2.51",
    "12.51",
    "250.00",
    "-250.00",
    "1000.00",
]
TIMES = [
    "1969-12-31 23:59:59.500000",
    "2023-01-31 23:59:59.999999",
    "2024-03-10 02:30:00",
    "2024-03-31 23:59:59",
    "2024-04-01 00:00:00",
    "2024-04-30 12:00:00",
    "2024-05-01 12:00:00",
    "2024-06-30 00:00:00",
    "2024-06-30 00:00:01",
    "2024-11-03 01:30:00",
    "2025-02-01 09:00:00",
]
BATCH_TAGS = ["CSV_BATCH_1"] * 6 + [
    "CSV_BATCH_",
    "CSVXBATCH_1",
    "csv_batch_1",
    "REBATCHED",
    "LAST_BATCH",
    "BATCH\n",
    None,
]
NUMBERS = [
    *(
        "1",
        "2",
        "3",
        "-1",
        " 4 ",
        "+5",
        "12.0",
        "007",
        "2.505",
        "-2.505",
        "0.004",
        "0",
        "-0.0",
        "1.5",
        "1,5",
        "1e3",
    ),
    *(
        ".5",
        "5.",
        "",
        " ",
        "\t1",
        "1\n",
        "٣",
        "NaN",
        "2147483647",
        "2147483648",
        "99999999.995",
        "9223372036854775808",
    ),
]
DATES = [
    *(
        "2024-03-10 02:30:00",
        " 2024-02-29 00:00:00 ",
        "2023-02-29 00:00:00",
        "2024-1-5 10:00:00",
        "2024-01-05",
    ),
    *(
        "2024-01-05T10:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:00.5",
        "0000-01-01 00:00:00",
        "",
        " ",
    ),
]
CONTEXTS = [
    '{"start_row": 1, "end_row": 9} trailing',
    '{"start_row": 1, "end_row": 9}]',
    '{"start_row": 1, "end_row": 9}}',
    '{"start_row": "1", "end_row": 9}',
    '{"start_row": 1.0, "end_row": 9}',
    '{"start_row": 0, "end_row": 9}',
    '{"start_row": 9, "end_row": 1}',
    '{"inner": {"start_row": 1, "end_row": 9}}',
    '[{"start_row": 1, "end_row": 9}]',
    '{"start_row": 1, "end_row": 9',
    "{'start_row': 1, 'end_row': 9}",
    '{"start_row": 1, "end_row": 9223372036854775808}',
    ' {"end_row": 9223372036854775807, "start_row": 5000} ',
    "",
]


def generate_datasets(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input dataset, keyed by dataset name."""
    rng = random.Random(seed)
    lines = invoice_lines(rng)
    return {
        "invoice_lines": lines,
        "csv_rows": _generate_csv_rows(rng),
        "upload_files": _generate_upload_files(),
        "staged_lines": _generate_staged_lines(rng, lines),
        **_generate_prior_dimensions(rng),
        **_generate_run_logs(rng),
        **_generate_catalog(rng),
    }


def _inject_nulls(
    rng: random.Random, row: dict, columns, probability: float = 0.04
) -> dict:
    return row | {name: None for name in columns if rng.random() < probability}


def invoice_lines(rng: random.Random, count: int = 700) -> list[dict]:
    """Generate random invoice lines with non-contiguous row numbers, followed by fixed edge cases."""
    lines = []
    for row_number in sorted(rng.sample(range(1, 2 * count), count)):
        row = line(
            row_number,
            invoice_no=f"I{rng.randrange(45)}",
            stock_code=rng.choice(STOCK_CODES),
            description=rng.choice(TEXTS) if rng.random() < 0.06 else None,
            quantity=rng.choice([1, 1, 1, 2, 3, 4, 12, 0, -1, -5]),
            invoice_date=rng.choice(TIMES),
            unit_price=rng.choice(PRICES),
            customer_id=rng.choice(
                [None, 1, 1, rng.randrange(-2, 21), rng.randrange(-2, 21)]
            ),
            country=rng.choice(COUNTRIES),
        )
        is_duplicate = lines and rng.random() < 0.05
        lines.append(
            lines[-1] | {"row_number_in_file": row_number}
            if is_duplicate
            else _inject_nulls(rng, row, SOURCE)
        )
    return [
        *lines,
        {"row_number_in_file": 3001},
        {"row_number_in_file": 3002},
        line(4000, stock_code="RETURNED", quantity=-(2**31), country="Returnland"),
        line(4001, stock_code="GUESTS", customer_id=None, country="c" * 101),
        line(
            4002,
            stock_code="HUGE",
            quantity=2**31 - 1,
            unit_price="9999999.99",
            customer_id=2**63 - 1,
        ),
        line(
            4003,
            stock_code="FREE",
            unit_price="0.00",
            customer_id=30,
            invoice_no="i" * 99,
        ),
        *(
            line(4010 + n, customer_id=31 + n, unit_price=spend)
            for n, spend in enumerate((1000, 5000, 10000))
        ),
        line(20_000_000_000, stock_code="LAST"),
    ]


def _generate_csv_rows(rng: random.Random) -> list[dict]:
    def sample_value(edge_cases: list[str], default: str) -> str:
        return rng.choice(edge_cases) if rng.random() < 0.35 else default

    rows = []
    for receipt_id in rng.sample(range(10_000), 600):
        fields = line(
            rng.randrange(1, 90) * 7,
            invoice_no=sample_value(["", " ", "I2"], "I1"),
            stock_code=sample_value(STOCK_CODES, "A"),
            description=rng.choice(TEXTS),
            quantity=sample_value(NUMBERS, "3"),
            invoice_date=sample_value(DATES, "2024-01-10 10:00:00"),
            unit_price=sample_value(NUMBERS, "1.25"),
            customer_id=sample_value(NUMBERS, "15.0"),
            country=rng.choice(COUNTRIES),
        )
        rows.append(
            _inject_nulls(rng, fields, SOURCE, 0.02) | {"receipt_id": receipt_id}
        )
    return rows


def _generate_upload_files() -> list[dict]:
    long_field = '"' + 'x""' * 20_000 + '"'
    contents = [
        f"{CSV_HEADER}\n{CSV_RECORD}\n{CSV_RECORD}\n",
        f"\ufeff{CSV_HEADER}\r\n\r\n{CSV_RECORD.replace('MUG', 'CUP')}\r\n\n{CSV_RECORD}\r",
        f"\n\n{CSV_HEADER.lower()},Till No\n{CSV_RECORD},4\n{CSV_RECORD}\n{CSV_RECORD},4,5\n \n",
        'Country,"Customer Id",Unit Price,Invoice Date,Quantity,Description,Stock Code,Invoice No\n'
        'Isle,,2,2024-01-10 10:00:00,-1,"a, ""b""",A,I2\nIsle,x,2,2024-01-10 10:00:00,1,"",A,""""',
        f'{CSV_HEADER}\nI1,A,5" POT,1,2024-01-10 10:00:00,1,,Isle\n'
        f'I1,A,"two\nlines",1,2024-01-10 10:00:00,1,,Isle\n{CSV_RECORD}',
        f"{CSV_HEADER}\n,,,,,,,\n{CSV_RECORD.replace(',2,', ',0,')}\n{CSV_RECORD.replace('MUG', long_field)}\n{CSV_RECORD[:20]}",
        f"{CSV_HEADER},Quantity\n{CSV_RECORD},2",
        f"{CSV_HEADER.replace(',', ';')}\n{CSV_RECORD.replace(',', ';')}",
        f'"{CSV_HEADER}\n{CSV_RECORD}',
        f" {CSV_HEADER}\n{CSV_RECORD}",
        f"{CSV_HEADER.replace('Description', 'Deſcription')}\n{CSV_RECORD}",
        CSV_HEADER,
        "\ufeff",
        "",
        None,
    ]
    file_names = ["till.csv", "other/ü.csv", "_till.csv", ""]
    return [
        {
            "file_id": n,
            "file_name": file_names[n // 2 % 4],
            "uploaded_at": TIMES[-(n % 3) - 1],
            "content": content,
        }
        for n, content in enumerate(contents * 2)
    ]


def _generate_staged_lines(rng: random.Random, lines: list[dict]) -> list[dict]:
    complete_rows = [
        row
        for row in lines
        if all(row.get(name) is not None for name in SOURCE if name != "description")
    ]
    staged_rows = []
    for row in rng.choices(complete_rows, k=350):
        overrides = rng.choice(
            [{}] * 5
            + [
                {"description": "CHANGED"},
                {"customer_id": None},
                {"stock_code": "OTHER"},
            ]
        )
        load_metadata = {
            "load_timestamp": rng.choice(TIMES[:2]),
            "file_name": rng.choice("fg"),
        }
        load_metadata["data_source"] = rng.choice(BATCH_TAGS)
        staged_rows.append(
            _inject_nulls(
                rng,
                row | overrides | load_metadata,
                [*load_metadata, "row_number_in_file"],
                0.08,
            )
        )
    return staged_rows


def _generate_prior_dimensions(rng: random.Random) -> dict[str, list[dict]]:
    def generate_metrics(
        count_columns: str, amount_columns: str, timestamp_columns: str
    ) -> dict:
        metrics = {name: rng.randrange(9) for name in count_columns.split()}
        metrics |= {name: rng.choice(PRICES) for name in amount_columns.split()}
        metrics |= {name: rng.choice(TIMES) for name in timestamp_columns.split()}
        return _inject_nulls(rng, metrics, list(metrics), 0.2)

    return {
        "prior_products": [
            {"stock_code": code, "description": rng.choice([*TEXTS, None])}
            | {"product_category": rng.choice(["K", "", None])}
            | generate_metrics(
                "total_quantity_sold unique_customers",
                "total_revenue average_unit_price min_unit_price max_unit_price",
                "first_sale_date last_sale_date",
            )
            for code in [*STOCK_CODES[3:], "RETURNED", "GONE", "GONE TOO"]
        ],
        "prior_customers": [
            {"customer_id": customer_id, "country": "Zedland"}
            | generate_metrics(
                "total_orders total_items_purchased",
                "total_amount_spent average_order_value",
                "first_purchase_date last_purchase_date",
            )
            for customer_id in range(5, 31)
        ],
        "prior_countries": [
            {"country": country, "country_code": "X", "region": region}
            | generate_metrics(
                "total_customers total_orders",
                "total_revenue",
                "first_order_date last_order_date",
            )
            for country, region in [
                ("Northland", "Main"),
                ("Southland", "Main"),
                ("Isle", None),
                ("Gone", "Far"),
            ]
        ],
    }


def _generate_run_logs(rng: random.Random) -> dict[str, list[dict]]:
    def random_timestamp() -> datetime:
        return datetime(2024, 3, 9, 22) + timedelta(
            minutes=5 * rng.randrange(70), seconds=rng.choice([0, 0, 0.9])
        )

    def random_job_key() -> dict:
        return {
            "job_name": rng.choice(["LOAD", "load"]),
            "execution_type": rng.choice(["B1", "B2", "", None]),
        }

    def random_outcome(statuses: list[str]) -> dict:
        message = rng.choice([None, "", "broke"])
        return {
            "status": rng.choice(statuses),
            "rows_inserted": rng.choice([None, 7]),
            "error_message": message,
        }

    run_log = []
    for execution_id in range(400):
        start_row = rng.randrange(200) * 10 + 1
        context = f'{{"start_row": {start_row}, "end_row": {start_row + rng.choice([0, 8, 9, 9, 9, 60])}}}'
        fields = {
            "start_time": random_timestamp(),
            "end_time": random_timestamp(),
            "rows_processed": 9,
            "credits_consumed": "0.0105",
        }
        fields |= {"execution_context": context} | random_outcome(
            ["COMPLETED", "FAILED", "RUNNING"] * 3 + ["failed"]
        )
        run_log.append(
            {"execution_id": execution_id}
            | random_job_key()
            | _inject_nulls(rng, fields, list(fields))
        )
    run_log += [
        {
            "execution_id": 1000 + n,
            "job_name": "JSON",
            "status": "COMPLETED",
            "execution_context": context,
        }
        for n, context in enumerate(CONTEXTS)
    ]
    end_events = [
        {"ending_id": n, "ended_at": random_timestamp()}
        | random_job_key()
        | random_outcome(["COMPLETED", "FAILED"])
        for n in range(250)
    ]
    return {"run_log": run_log, "run_endings": end_events}


def _generate_catalog(rng: random.Random) -> dict[str, list[dict]]:
    object_names = ["T", "t", "T ", "É", "é", "UNUSED", "T"]
    catalog = [
        {
            "catalog_id": n,
            "database_name": "DB",
            "schema_name": "S",
            "object_name": name,
            "object_type": "TABLE",
        }
        for n, name in enumerate(object_names)
    ]
    timestamps = [
        "2024-12-01 23:59:59",
        "2024-12-02 00:00:00",
        "2024-12-31 23:59:59",
        "2025-01-01 00:00:00",
    ]
    activity = []
    for activity_id in range(150):
        access_fields = {
            "session_id": rng.choice("sStu"),
            "activity_timestamp": rng.choice(timestamps),
            "activity_type": rng.choice(["QUERY", "query", "DOWNLOAD"]),
            "object_accessed": rng.choice(
                ["DB.S.T", "db.s.t", "DB.S.T ", "DB.S.é", "DB.S.OTHER"]
            ),
            "query_duration_ms": 5,
            "rows_returned": 3,
            "success": rng.random() < 0.8,
        }
        required_fields = {
            "activity_id": activity_id,
            "user_name": rng.choice(["ana", "Ana", "bot"]),
        }
        activity.append(
            required_fields
            | _inject_nulls(rng, access_fields, list(access_fields), 0.1)
        )

    edges = [
        (f"N{min(pair)}", f"N{max(pair)}")
        for pair in (rng.choices(range(25), k=2) for _ in range(45))
    ]
    edges += [(f"C{n}", f"C{n + 1}") for n in range(20)] + [
        ("C0", "C19"),
        ("N3", "C0"),
        ("SELF", "SELF"),
    ]
    edges += [
        ("N1", "X"),
        ("X", "Y"),
        ("Y", "Z"),
        ("Z", "X"),
        ("Z", "AFTER"),
        ("ALONE", None),
        (None, None),
        ("", "x"),
    ]
    lineage = [
        {"lineage_id": n, "source_object": s, "target_object": t}
        for n, (s, t) in enumerate(edges + edges[:5])
    ]
    return {
        "catalog_objects": catalog,
        "user_activity": activity,
        "lineage_edges": lineage,
    }
