"""Small synthetic tables with low-cardinality values to force duplicate keys, timestamp ties and other edge cases."""

import random
from datetime import datetime

from tests.support import PENDING, at, cap

# Synthetic tax numbers: well-formed, placeholder and deliberately malformed values.
TAX_NUMBERS = [
    *(f"{n:014d}" for n in range(101, 116)),
    *(f"{n:011d}" for n in range(111, 121)),
    "00000000000000",
    "11111111111",
    "101",
    "00.000.000/0001-01",
    "00000000000102 ",
    "00000000000103\n",
    "٠٠٠٠٠٠٠٠١١١",
    "ISENTO",
]
ORIGINS = (
    ["TEP"] * 4
    + ["NGAT"] * 3
    + ["TICKETSHOP", "SIMULADOR", "SALESFORCE", "REPOM", "tep", " "]
)
SENDERS = ["STAGING-CUSTOMERS"] * 6 + ["REPOM", "repom", "INTEGRAÇÃO"]
CASE_IDS = ["CASE-1"] * 6 + [
    *(f"CASE-{n}" for n in range(2, 25)),
    "case-1",
    "CASE-1 ",
    "Ｃ",
    "😀",
]
RETRY_TIMESTAMPS = [None] * 8 + [
    at(text)
    for text in (
        "01-29 23:59:59.999999",
        "01-30 00:00",
        "01-30 23:59:59.999999",
        "01-31 00:00",
        "01-31 12:00",
    )
]
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 50, 0, 1),
    datetime(2023, 10, 30, 8),
    datetime(2023, 11, 5, 0, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 11, 5, 2, 0),
    datetime(2023, 11, 6, 0, 30),
    datetime(2023, 12, 31, 23, 59),
    *map(
        at,
        (
            "01-01 00:00",
            "01-14 10:00",
            "01-16 10:00",
            "01-23 23:59:59.999999",
            "01-24 00:00",
            "01-25 00:00",
        ),
    ),
    *map(
        at,
        (
            "01-29 10:00",
            "01-29 10:30",
            "01-29 11:00:00.000001",
            "01-29 11:15",
            "01-30 10:00",
        )
        * 2,
    ),
    *map(
        at,
        (
            "01-30 10:00:00.5",
            "01-30 12:00",
            "01-30 12:00:01",
            "01-31 12:00",
            "02-02 09:00",
        ),
    ),
]
# A mix of valid and deliberately malformed upload fields.
ID_FIELDS = ["7", " 007 ", "", "9" * 18] * 3 + [
    "9" * 19,
    "3,0E+09",
    "-1",
    "١٢",
    "7\n",
    "\t7",
    " 7",
    "1 2",
]
CAP_FIELDS = ["", " ", "25", "-0", " -1.5 ", "9" * 28 + "." + "9" * 10] * 2 + [
    "9" * 29,
    "2,5",
    ".5",
    "1.",
    "+1",
    "1\n",
]
RAW_LINES = [
    None,
    "",
    " ; ;",
    "VALOR1;Sistema_Pedido;comentario;valor40",
    "valor1;ſistema_pedido;comentario;valor40",
]


def generate_edge_case_tables(seed):
    """Return rows for every input table, keyed by table name. Only IDs declared unique are free of nulls and collisions."""
    rng = random.Random(seed)

    def random_value(values):
        return None if rng.random() < 0.05 else rng.choice(values)

    def random_string(values):
        return "" if rng.random() < 0.03 else random_value(values)

    def make_statuses(null_weight):
        options = [None] * null_weight + ["", " ", "OK", "DIVERGENTE"]
        return {
            "status_higienizacao": random_value(options),
            "status_receita_federal": random_value(options),
        }

    def make_registration(id_column, ids=range(30)):
        return {
            id_column: random_value(ids),
            "cnpj": random_string(TAX_NUMBERS),
            "tipo_inscr": random_value([1, 1, 1, 2, 2, 2, 2, 3]),
            "org_id": random_value([1, 1, 2]),
            "request_id": random_value(range(70)),
            "status_processamento": random_string(
                [PENDING] * 7 + ["PROCESSADO", PENDING.lower()]
            ),
            "sistema_origem": random_string(ORIGINS),
            "last_update_date": random_value(TIMESTAMPS),
        }

    def make_request():
        return {
            "request_id": random_value(range(60)),
            "third_party_number": random_string(TAX_NUMBERS),
            "third_party_type": random_string(["CNPJ"] * 5 + ["CPF"] * 4 + ["cnpj"]),
            "request_date": random_value(TIMESTAMPS),
            "subsystem_source": random_string(SENDERS),
            **make_statuses(null_weight=24),
        }

    def make_command(command_id):
        return {
            "command_id": command_id,
            "opcao": random_value([0, 0, 1, 1, 2, 2, 2, 3, -1]),
            "correlation": random_value(range(30)),
            "origem": random_string(ORIGINS),
            "tipo": random_string(["CLIENTE", "ESTABELECIMENTO", "CONTRATO", "FATURA"]),
            "chamado": random_string([None] * 40 + CASE_IDS + ["CASE-404"]),
            "submitted_at": random_value(TIMESTAMPS),
        }

    def make_upload_line():
        fields = [
            rng.choice(values)
            for values in (
                ID_FIELDS,
                [*ORIGINS, ""],
                [*CASE_IDS, ""],
                CAP_FIELDS,
                ["x"],
            )
        ]
        return rng.choice(
            [";".join(fields[:count]) for count in [4] * 24 + [1, 3, 5]] + RAW_LINES
        )

    def shuffle_with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    commands = [make_command(command_id) for command_id in range(90)]
    resubmitted_commands = [
        {
            **rng.choice(commands[:8]),
            "command_id": 200 - n,
            "submitted_at": random_value(TIMESTAMPS),
        }
        for n in range(50)
    ]
    return {
        "request_tracking": shuffle_with_duplicates(
            [make_request() for _ in range(260)]
        ),
        "staged_customers": shuffle_with_duplicates(
            [
                {
                    **make_registration("cliente_id"),
                    "program_update_date": random_value(RETRY_TIMESTAMPS),
                }
                for _ in range(300)
            ]
        ),
        "staged_establishments": shuffle_with_duplicates(
            [
                {
                    **make_registration("estabelecimento_id"),
                    "program_update_date": random_value(RETRY_TIMESTAMPS),
                }
                for _ in range(200)
            ]
        ),
        "worklist": [cap(6.25)]
        + shuffle_with_duplicates(
            [
                {
                    "valor1": random_value(range(36)),
                    "sistema_pedido": random_string(ORIGINS),
                    "comentario": random_string(CASE_IDS),
                }
                for _ in range(80)
            ]
        ),
        "support_commands": commands + resubmitted_commands,
        "bureau_answers": shuffle_with_duplicates(
            [
                {
                    "answer_id": answer_id,
                    "request_id": random_value(range(66)),
                    "answered_at": random_value(TIMESTAMPS),
                    "remark": random_string([None, "made-up remark"]),
                    **make_statuses(null_weight=2),
                }
                for answer_id in range(240)
            ]
        ),
        "customer_feed": shuffle_with_duplicates(
            [
                {
                    "change_id": n,
                    "change_type": random_string(["U"] * 5 + ["D", "u"]),
                    **make_registration("cliente_id", range(6)),
                }
                for n in range(160)
            ]
        ),
        "worklist_uploads": [
            {
                "line_id": n,
                "file_name": random_string(["a.csv"]),
                "line_text": make_upload_line(),
            }
            for n in range(200)
        ],
    }
