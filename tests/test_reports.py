"""Test each report's edge cases on small inputs against hand-written expected rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    answer,
    at,
    cap,
    change,
    make_command,
    customer,
    establishment,
    listing,
    request,
    rows,
    write_tables,
)
from unstick.catalog import get_all_jobs

OK = {"status_higienizacao": "OK"}
PROCESSED_FIELDS = {"status_processamento": "PROCESSADO"}
MONDAY = at("01-29 10:00")
JUST_BEFORE_LOOKBACK = "01-23 23:59:59.999999"


def day(timestamp):
    return at(timestamp).date()


def updated(timestamp):
    return {"last_update_date": timestamp and at(timestamp)}


def stamp_fields(timestamp):
    return {"program_update_date": at(timestamp)}


def make_submitted_command(timestamp, *args, **kwargs):
    return {
        **make_command(*args, **kwargs),
        "submitted_at": timestamp and at(timestamp),
    }


def attempts(tax_number, outcomes):
    """Build one request per day from January 1, where `-` in `outcomes` is unanswered and `+` is answered."""
    return [
        request(tax_number, n, f"01-{n:02d}", **(OK if outcome == "+" else {}))
        for n, outcome in enumerate(outcomes, 1)
    ]


# Maps each report name to (input rows by table, expected rows in sorted order).
REPORT_TEST_CASES = {
    "customer_skip_reasons": (
        {
            "request_tracking": [
                request("H", third_party_type="CPF"),
                request("I"),
                request("E"),
            ],
            # Each row also fails the same checks as the rows below it, so only skip reason precedence distinguishes them.
            "staged_customers": [
                customer(
                    None,
                    1,
                    tipo_inscr=3,
                    sistema_origem="REPOM",
                    **updated(None),
                    **stamp_fields("01-01"),
                ),
                customer(
                    "B",
                    2,
                    tipo_inscr=3,
                    sistema_origem="REPOM",
                    **updated(None),
                    **stamp_fields("01-01"),
                ),
                customer(
                    "C", 3, sistema_origem="", **updated(None), **stamp_fields("01-01")
                ),
                customer(
                    "E", 4, **updated(JUST_BEFORE_LOOKBACK), **stamp_fields("01-01")
                ),
                customer("E", 5, **stamp_fields("01-01")),
                customer("E", 6, **stamp_fields("01-29 23:59:59.999999")),
                customer("G", 7, **stamp_fields("01-31 00:00")),
                customer("H", 8),
                customer(
                    "I", 9, **updated("01-24 00:00"), **stamp_fields("01-30 00:00")
                ),
                customer("I", 10, **PROCESSED_FIELDS),
            ],
        },
        [
            (1, None, 1, "REPOM", "no_key"),
            (2, "B", 1, "REPOM", "bad_type"),
            (3, "C", 1, None, "excluded_origin"),
            (4, "E", 1, "TEP", "stale"),
            (5, "E", 1, "TEP", "not_survivor"),
            (6, "E", 1, "TEP", "stranded"),
            (7, "G", 1, "TEP", "sent_today"),
            (8, "H", 1, "TEP", "no_open_request"),
            (9, "I", 1, "TEP", "eligible"),
        ],
    ),
    "stranded_registrations": (
        {
            "request_tracking": [
                request("A", date="01-02"),
                request("B"),
                request("B", **OK),
            ],
            "staged_customers": [
                customer("A", 1, **stamp_fields("01-29 23:59:59")),
                customer("A", 1, **stamp_fields("01-10")),
                customer("A", 2, **stamp_fields("01-30 00:00")),
                customer("B", 3, **stamp_fields("01-10")),
            ],
            "staged_establishments": [
                establishment("A", 1, sistema_origem="REPOM", **stamp_fields("01-21"))
            ],
        },
        [
            ("CLIENTE", 1, "A", at("01-29 23:59:59"), 2, at("01-02")),
            ("ESTABELECIMENTO", 1, "A", at("01-21"), 10, at("01-02")),
        ],
    ),
    "masked_requests": (
        {
            "request_tracking": [
                *(request(tax_number, date="01-24 00:00") for tax_number in "AABCD"),
                request("A", subsystem_source="REPOM", **OK),
                request("B", subsystem_source="", third_party_type="cnpj"),
                request("C", third_party_type="cnpj"),
                request("D"),
                request("D", **OK),
                request("E", date=JUST_BEFORE_LOOKBACK),
                request("E", **OK),
            ]
        },
        [
            ("A", 2, at("01-24"), MONDAY, "answered"),
            ("B", 1, at("01-24"), MONDAY, "excluded_sender"),
            ("C", 1, at("01-24"), MONDAY, "bad_type"),
        ],
    ),
    "shadowed_customers": (
        {
            "staged_customers": [
                *(customer("A", entity_id) for entity_id in (1, 2, 2)),
                customer("A", 3, **updated(JUST_BEFORE_LOOKBACK)),
                customer("B", 4),
                customer("B", 5, **updated(None)),
                customer("B", 6, sistema_origem="NGAT", tipo_inscr=3),
            ]
        },
        [("TEP", "A", 3, 2, 2)],
    ),
    "collateral_stamps": (
        {
            "request_tracking": [request()],
            "staged_customers": [
                customer(),
                customer(**PROCESSED_FIELDS),
                customer(org_id=None, **PROCESSED_FIELDS),
                customer("B"),
                customer("B", **stamp_fields("01-30 00:00")),
                customer("C", **stamp_fields("01-29 23:59:59")),
            ],
            "worklist": [cap(5)],
        },
        [(10, "A", None, 1, 0), (10, "B", 1, 2, 2)],
    ),
    "numbers_resent_twice": (
        {
            "request_tracking": [request("A"), request("B")],
            "staged_customers": [
                customer("A"),
                customer("A", org_id=None),
                customer("B", 11),
            ],
            "staged_establishments": [establishment("A")],
            "worklist": [cap(5)],
        },
        [("A", 2, 1, 2, 1)],
    ),
    "needless_resends": (
        {
            "request_tracking": [request("A", 1), request("A", 1), request("B", 2)],
            "bureau_answers": [
                *[answer(1, 1, "01-29 10:00")] * 2,
                answer(2, 1, "01-30 10:00"),
                answer(3, 2, "01-29 09:59:59.999999"),
                answer(4, 2, status_higienizacao=""),
            ],
        },
        [("A", 1, MONDAY, MONDAY, 2)],
    ),
    "daily_answer_rates": (
        {
            "request_tracking": [
                *(
                    request(date=timestamp, subsystem_source="S", **OK)
                    for timestamp in ("01-01 23:59", "01-09", None)
                ),
                *[request(date="01-08", subsystem_source="S")] * 3,
                request(date="01-09", subsystem_source="S"),
                request(date="01-09", subsystem_source=""),
            ]
        },
        [
            (None, day("01-09"), 1, 0, 0.0, 0.0),
            ("S", day("01-01"), 1, 1, 1.0, 1.0),
            ("S", day("01-08"), 3, 0, 0.0, 0.25),
            ("S", day("01-09"), 2, 1, 0.5, 0.2),
        ],
    ),
    "daily_outstanding_requests": (
        {
            "request_tracking": [
                request("A", 1, "01-22"),
                request("A", 1),
                request("B", 2, "01-29", **OK),
            ],
            "bureau_answers": [
                answer(1, 1, "01-21"),
                answer(2, 1, "01-31"),
                answer(3, 2, "01-29"),
            ],
        },
        [
            *(
                (date(2023, 11, 1) + timedelta(offset), 0, 0, 0, 0)
                for offset in range(82)
            ),
            (day("01-22"), 1, 0, 1, 0),
            *((day(f"01-{n}"), 0, 0, 1, 0) for n in range(23, 29)),
            (day("01-29"), 1, 1, 1, 0),
            (day("01-30"), 0, 0, 0, 1),
            (day("01-31"), 0, 1, 0, 0),
        ],
    ),
    "unanswered_streaks": (
        {
            "request_tracking": attempts("A", "---+--+----")
            + attempts("B", "---")
            + attempts("B", "--+")
        },
        [
            ("A", at("01-01"), at("01-03"), 3, at("01-04")),
            ("A", at("01-08"), at("01-11"), 4, None),
        ],
    ),
    "resend_success_by_attempt": (
        {
            "request_tracking": attempts("A", "--------+-")
            + attempts("B", "++")
            + attempts("B", "-")
        },
        [
            (0, 4, 2, 0.5),
            *((failures, 1, 0, 0.0) for failures in range(1, 7)),
            (7, 2, 1, 0.5),
        ],
    ),
    "top_unanswered_numbers": (
        {
            "request_tracking": [
                *(request(f"{n:02d}", subsystem_source=None) for n in range(25)),
                *[request("Z", date=None, subsystem_source="")] * 2,
                *[
                    request("Y", subsystem_source=None, **OK),
                    request("", subsystem_source=None),
                ]
                * 3,
            ]
        },
        [
            (None, 1, "Z", 2, None),
            *((None, n + 2, f"{n:02d}", 1, MONDAY) for n in range(19)),
        ],
    ),
    "bureau_outages": (
        {
            "request_tracking": [
                *[request("A", date="01-29 10:59:59")] * 6,
                *[request("B", date="01-29 10:00", **OK)] * 2,
                *[request("C", date="01-29 11:00")] * 5,
                *[request("D", date="01-29 12:00")] * 4,
                *[request(None, date="01-29 13:00")] * 5,
                *[request("E", date="01-29 14:00")] * 5,
                *[request("E", date="01-29 14:00", **OK)] * 2,
            ]
        },
        [
            (MONDAY, at("01-29 12:00"), 13, 11, 2),
            (at("01-29 13:00"), at("01-29 14:00"), 5, 5, 0),
        ],
    ),
    "command_outcomes": (
        {
            "support_commands": [
                make_command(1, 0, 7, "TEP", "CLIENTE", "CASE-1"),
                make_command(2, 0, entity_type="FATURA", case="CASE-1"),
                make_command(3, 0, entity_type="FATURA", case="CASE-404"),
                make_command(4, 1, 7, "TEP", case=""),
                make_command(5, 2, 10, "NGAT"),
                make_command(6, 2, case="CASE-1"),
                make_command(7, 3, case="CASE-1"),
            ],
            "worklist": [listing(), listing()],
            "staged_customers": [customer()],
        },
        [
            (1, "messages", "by_case", 2, "sent"),
            (2, "messages", "by_case", 0, "rejected"),
            (3, "messages", "by_case", 0, "empty"),
            (4, "contracts", "by_key", 0, "rejected"),
            (5, "bureau", "by_key", 0, "empty"),
            (6, "bureau", "by_case", 1, "sent"),
            (7, None, "by_case", 0, "ignored"),
        ],
    ),
    "repeated_commands": (
        {
            "support_commands": [
                make_submitted_command("01-01 10:00", 2, 0),
                make_submitted_command("01-01 10:00", 1, 0, case=""),
                make_submitted_command("01-02 10:00", 3, 0),
                make_submitted_command("01-03 10:00:00.000001", 4, 0),
                make_submitted_command("01-03 10:00:02", 5, 0),
                make_submitted_command("01-03 10:00:03", 6, 1),
                make_submitted_command(None, 7, 0),
            ]
        },
        [(2, 1, 0), (3, 2, 86_400), (5, 4, 1)],
    ),
    "contract_routes_per_case": (
        {
            "worklist": [
                listing(None, origin)
                for origin in ("TEP", "TICKETSHOP", "SALESFORCE", "tep", "")
            ]
            + [cap(1)]
        },
        [("CASE-1", 2, 1, 0, 2)],
    ),
    "case_origin_mismatches": (
        {
            "worklist": [
                listing(),
                listing(),
                listing(origin=None),
                listing(origin="NGAT", case="CASE-2"),
            ],
            "staged_customers": [
                customer(),
                customer(sistema_origem=None),
                customer(sistema_origem=""),
            ],
            "staged_establishments": [
                establishment(sistema_origem="NGAT"),
                establishment(**PROCESSED_FIELDS),
            ],
        },
        [
            ("CASE-1", "CLIENTE", 10, None, 2),
            ("CASE-1", "ESTABELECIMENTO", 10, "NGAT", 1),
            ("CASE-2", "CLIENTE", 10, None, 2),
            ("CASE-2", "CLIENTE", 10, "TEP", 1),
        ],
    ),
    "case_progress": (
        {
            "worklist": [
                *map(listing, (1, 1, 2, 3, 4, None)),
                listing(None, case="CASE-2"),
            ],
            "staged_customers": [
                customer(entity_id=1, **PROCESSED_FIELDS),
                customer(entity_id=2, **PROCESSED_FIELDS),
            ],
            "staged_establishments": [
                establishment(entity_id=1, sistema_origem="NGAT")
            ],
        },
        [("CASE-1", 6, 4, 1, 1, 2, 0.25), ("CASE-2", 1, 0, 0, 0, 0, None)],
    ),
    "case_overlap": (
        {
            "worklist": [
                *(listing(entity_id, case="a") for entity_id in (1, 1, 2, None)),
                *(listing(entity_id, case="B") for entity_id in (2, 3, 4, None)),
                listing(1, "NGAT", "C"),
            ]
        },
        [("B", "a", 1, 0.25)],
    ),
    "linked_cases": (
        {
            "worklist": [
                *(
                    listing(entity_id, case=case)
                    for entity_id, case in [(1, "a"), (1, "C"), (2, "C"), (2, "B")]
                ),
                listing(1, None, "D"),
                listing(1, None, "a"),
            ]
        },
        [("B", "B", 3, 2), ("C", "B", 3, 2), ("D", "D", 1, 0), ("a", "B", 3, 2)],
    ),
    "misspelt_tax_numbers": (
        {
            "request_tracking": [
                *map(request, ("0012", "0012", "1-2 ", "120", "000", "x"))
            ],
            "staged_customers": [customer("0012"), customer("12"), customer("0")],
            "staged_establishments": [establishment("12", **PROCESSED_FIELDS)],
        },
        [("0012", "1-2 ", 1, 1), ("12", "0012", 2, 2), ("12", "1-2 ", 2, 1)],
    ),
    "reconcile_tax_numbers": (
        {
            "request_tracking": [
                *map(request, "ABD"),
                request("C", date=None),
                request("D", **OK),
                request("E", date="01-24 00:00"),
                request("E", date="01-02", **OK),
                request("F", date=JUST_BEFORE_LOOKBACK),
            ],
            "staged_customers": [
                customer("B", **PROCESSED_FIELDS),
                *map(customer, "CDEE"),
            ],
            "staged_establishments": [establishment("F")],
        },
        [
            ("A", 0, 0, 1, MONDAY, "unregistered"),
            ("B", 0, 0, 1, MONDAY, "settled"),
            ("C", 1, 0, 1, None, "never_requested"),
            ("D", 1, 0, 2, MONDAY, "answered"),
            ("E", 2, 0, 2, at("01-24"), "waiting"),
            ("F", 0, 1, 1, at(JUST_BEFORE_LOOKBACK), "expired"),
        ],
    ),
    "request_id_mismatches": (
        {
            "request_tracking": [
                request("A", 1, "01-02"),
                request("A", 2),
                request("A", 3),
                request("B", 4),
            ],
            "staged_customers": [
                customer(request_id=request_id) for request_id in (None, 1, 1, 2, 3, 4)
            ],
            "staged_establishments": [establishment("C", request_id=404)],
        },
        [
            ("CLIENTE", 10, "A", None, "missing", 3),
            ("CLIENTE", 10, "A", 1, "superseded", 3),
            ("CLIENTE", 10, "A", 4, "other_number", 3),
            ("ESTABELECIMENTO", 10, "C", 404, "unknown", None),
        ],
    ),
    "requests_around_update": (
        {
            "request_tracking": [
                request("A", 9, "01-02"),
                request("A", 2),
                request("A", 3),
                request("B", date=None),
            ],
            "staged_customers": [
                customer(),
                customer(),
                customer(**updated("01-29 10:00:01")),
                customer("B", 11),
            ],
        },
        [
            (10, "A", MONDAY, at("01-02"), MONDAY, 3),
            (10, "A", at("01-29 10:00:01"), MONDAY, None, None),
            (11, "B", MONDAY, None, None, None),
        ],
    ),
    "pending_spells": (
        {
            "customer_feed": [
                *[change(9, "01-01")] * 2,
                change(2, "01-02"),
                change(3, "01-03", "X"),
                change(4, "01-04", "D"),
                change(5, "01-05"),
                change(6, "01-05", **PROCESSED_FIELDS),
                change(7, "01-06"),
            ]
        },
        [
            (5, 10, "TEP", 1, at("01-05"), at("01-05"), 1),
            (7, 10, "TEP", 1, at("01-06"), None, 1),
            (9, 10, "TEP", 1, at("01-01"), at("01-04"), 2),
        ],
    ),
    "backlog_aging": (
        {
            "staged_customers": [
                customer("A", **updated("01-24 00:00"), **stamp_fields("01-30")),
                customer("B", **updated("02-02")),
                customer("A", **updated(JUST_BEFORE_LOOKBACK)),
                customer("A", **updated("01-01 00:00")),
                customer(None, last_update_date=datetime(2023, 12, 31, 23, 59)),
            ],
            "staged_establishments": [
                establishment(sistema_origem="", **updated(None)),
                establishment(**PROCESSED_FIELDS),
            ],
        },
        [
            (0, None, None, None, 6, 2, 5),
            (1, "CLIENTE", None, None, 5, 2, 4),
            (1, "ESTABELECIMENTO", None, None, 1, 1, 1),
            (2, "CLIENTE", "TEP", None, 5, 2, 4),
            (2, "ESTABELECIMENTO", None, None, 1, 1, 1),
            (3, "CLIENTE", "TEP", "0-7", 2, 2, 1),
            (3, "CLIENTE", "TEP", "31+", 1, 0, 1),
            (3, "CLIENTE", "TEP", "8-30", 2, 1, 2),
            (3, "ESTABELECIMENTO", None, "unknown", 1, 1, 1),
        ],
    ),
    "customer_clusters": (
        {
            "staged_customers": [
                customer("00000000012", 1),
                customer("00000000012", 2, sistema_origem=None),
                customer("00000000000034", 2, sistema_origem=""),
                customer("00000000000034", 3, **PROCESSED_FIELDS),
                *(
                    customer(tax_number, entity_id)
                    for tax_number in ("11111111111", "12")
                    for entity_id in (3, 4)
                ),
            ]
        },
        [
            (1, "TEP", "00000000000034", 3, 3, 2),
            (2, None, "00000000000034", 3, 3, 2),
            (3, "TEP", "00000000000034", 3, 3, 2),
            (4, "TEP", None, 4, 1, 0),
        ],
    ),
    "customer_resend_queue": (
        {
            "request_tracking": [
                request("A", 1),
                request("B", 2, "01-24"),
                request("P", 3, third_party_type="CPF"),
            ],
            "staged_customers": [
                customer("A", 9),
                *(customer("A", org_id=org_id) for org_id in (None, 1, 1)),
                *(
                    customer(tax_number, 11, sistema_origem="NGAT")
                    for tax_number in "AB"
                ),
                customer("P", tipo_inscr=1),
            ],
        },
        [
            ("customer_cnpj", 10, None, "A", 1, MONDAY, 4),
            ("customer_cnpj", 10, 1, "A", 1, MONDAY, 2),
            ("customer_cnpj", 10, 1, "A", 1, MONDAY, 2),
            ("customer_cnpj", 11, 1, "B", 2, at("01-24"), 1),
            ("customer_cpf", 10, 1, "P", 3, MONDAY, 1),
        ],
    ),
    "establishment_resend_queue": (
        {
            "request_tracking": [request("A", None)],
            "staged_establishments": [
                establishment("A", 1, **stamp_fields("01-30 23:59:59")),
                establishment("A", 2),
                establishment("A", 3, tipo_inscr=1),
                establishment("A", 4, **PROCESSED_FIELDS),
                establishment("A", None),
            ],
        },
        [(1, 1, "A", None, MONDAY, 1), (2, 1, "A", None, MONDAY, 2)],
    ),
    "sweep_dry_run": (
        {
            "request_tracking": [
                *map(request, "AABC"),
                request("P", third_party_type="CPF"),
            ],
            "staged_customers": [customer("A", 1), customer("B", 2), customer("C", 3)],
            "staged_establishments": [
                establishment("A", 1),
                establishment("A", 2, **PROCESSED_FIELDS),
            ],
            "worklist": [cap(1.5)],
        },
        [
            ("customer_cnpj", 3, 4, 3, 2, 1),
            ("customer_cpf", 1, 0, 0, 0, 0),
            ("establishment", 3, 0, 1, 0, 1),
        ],
    ),
    "stream_request_rates": (
        {
            "request_tracking": [
                request(date="01-29 10:00", subsystem_source=""),
                request(date="01-29 09:59:59.999999", subsystem_source=None, **OK),
                request(date=None),
            ]
        },
        [
            (at("01-29 09:00"), None, 1, 0),
            (at("01-29 09:15"), None, 2, 1),
            (at("01-29 09:30"), None, 2, 1),
            (at("01-29 09:45"), None, 2, 1),
            (MONDAY, None, 1, 1),
        ],
    ),
    "follow_up_replays": (
        {
            "support_commands": [
                make_submitted_command("01-29 10:00", 1, 2, case="CASE-1"),
                make_submitted_command(None, 2, 2, 11, "TEP"),
            ],
            "worklist": [listing()],
            "staged_customers": [
                *(
                    customer(tax_number, request_id=request_id)
                    for tax_number, request_id in zip("ABCD", (1, 2, 3, None))
                ),
                customer("E", 11, request_id=1),
            ],
            "bureau_answers": [
                *[answer(1, 1, "01-29 10:00")] * 2,
                answer(2, 2, "01-29 09:59:59"),
                answer(3, 2, "01-30"),
                answer(4, 3, status_higienizacao=""),
                answer(5, 3, None),
            ],
        },
        [
            (1, "customer_cnpj", "A", 1, 1, MONDAY, "answered"),
            (1, "customer_cnpj", "B", 1, 2, at("01-30"), "needless"),
            (1, "customer_cnpj", "C", 1, 3, None, "unanswered"),
            (1, "customer_cnpj", "D", 1, None, None, "untraceable"),
            (2, "customer_cnpj", "E", 1, 1, None, "untraceable"),
        ],
    ),
    "tax_number_timeline": (
        {
            "customer_feed": [change(7, "01-02", "X")] * 2,
            "staged_customers": [customer(**stamp_fields("01-02")), customer()],
            "staged_establishments": [establishment(**stamp_fields("01-05"))],
            "request_tracking": [
                request("A", None, "01-02"),
                request("A", 1, "01-02"),
                request("A", 2, "01-04"),
                request("A", 3, "01-06"),
                request("B", 1, None),
            ],
            "bureau_answers": [answer(50, 1, "01-04")] * 2,
        },
        [
            ("A", 1, at("01-02"), "change", 7, None),
            ("A", 2, at("01-02"), "customer_stamp", 10, None),
            ("A", 3, at("01-02"), "request", 1, at("01-02")),
            ("A", 4, at("01-02"), "request", None, at("01-02")),
            ("A", 5, at("01-04"), "request", 2, at("01-02")),
            ("A", 6, at("01-04"), "answer", 50, None),
            ("A", 7, at("01-05"), "establishment_stamp", 10, None),
            ("A", 8, at("01-06"), "request", 3, at("01-06")),
            ("B", 1, at("01-04"), "answer", 50, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected report, submitted up front to run concurrently since each mostly waits on Spark."""
    report_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **REPORT_TEST_CASES[name][0])
        for name in report_names
    }
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(
            lambda name: rows(get_all_jobs()[name](spark, input_dirs[name])), name
        )
        for name in report_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORT_TEST_CASES)
def test_report_edge_cases(results, name):
    assert results[name].result() == REPORT_TEST_CASES[name][1]
