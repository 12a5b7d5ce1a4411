"""Schema definitions for the tables shared across jobs. All columns are nullable."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from unstick.functions import codes


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its name, columns with their Spark types, and partition columns."""

    name: str
    columns: Mapping[str, str]
    split_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast `df` to this table's schema, filling missing columns with null."""
        existing_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name if name in existing_columns else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )

    def empty_as_null(self, df: DataFrame) -> DataFrame:
        """Convert empty strings to null, as the registration system does. Whitespace-only strings are preserved."""
        return df.selectExpr(
            *(
                f"nullif({name}, '') AS {name}" if dtype == "string" else name
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(0).limit(0))


@dataclass(frozen=True, eq=False, kw_only=True)
class StagedTable(Table):
    """A staging table of registrations. The first column is the entity ID."""

    entity_type: str

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))


_REGISTRATION_COLUMNS = {
    "cnpj": "string",
    "tipo_inscr": "int",
    "org_id": "bigint",
    "request_id": "bigint",
    "status_processamento": "string",
    "sistema_origem": "string",
    "last_update_date": "timestamp_ntz",
}
_STAMP_COLUMNS = {"program_update_date": "timestamp_ntz"}
_STATUS_COLUMN_TYPES = {
    "status_higienizacao": "string",
    "status_receita_federal": "string",
}

STATUS_COLUMNS = tuple(_STATUS_COLUMN_TYPES)

# Composite key of a customer registration in both the change feed and the staging table.
REGISTRATION_KEY = ("cliente_id", "sistema_origem", "org_id")

# Input tables.

CUSTOMERS = StagedTable(
    "staged_customers",
    {"cliente_id": "bigint", **_REGISTRATION_COLUMNS, **_STAMP_COLUMNS},
    entity_type=codes.CUSTOMER,
)
ESTABLISHMENTS = StagedTable(
    "staged_establishments",
    {"estabelecimento_id": "bigint", **_REGISTRATION_COLUMNS, **_STAMP_COLUMNS},
    entity_type=codes.ESTABLISHMENT,
)
TRACKING = Table(
    "request_tracking",
    {
        "request_id": "bigint",
        "third_party_number": "string",
        "third_party_type": "string",
        "request_date": "timestamp_ntz",
        "subsystem_source": "string",
        **_STATUS_COLUMN_TYPES,
    },
)
WORKLIST = Table(
    "worklist",
    {
        "valor1": "bigint",
        "sistema_pedido": "string",
        "comentario": "string",
        "valor40": "decimal(38,10)",
    },
)
COMMANDS = Table(
    "support_commands",
    {
        "command_id": "bigint",
        "opcao": "int",
        "correlation": "bigint",
        "origem": "string",
        "tipo": "string",
        "chamado": "string",
        "submitted_at": "timestamp_ntz",
    },
)
ANSWERS = Table(
    "bureau_answers",
    {
        "answer_id": "bigint",
        "request_id": "bigint",
        "answered_at": "timestamp_ntz",
        **_STATUS_COLUMN_TYPES,
        "remark": "string",
    },
)
FEED = Table(
    "customer_feed",
    {
        "change_id": "bigint",
        "change_type": "string",
        "cliente_id": "bigint",
        **_REGISTRATION_COLUMNS,
    },
)
UPLOADS = Table(
    "worklist_uploads",
    {"line_id": "bigint", "file_name": "string", "line_text": "string"},
)

STAGED_TABLES = (CUSTOMERS, ESTABLISHMENTS)
INPUT_TABLES = (*STAGED_TABLES, TRACKING, WORKLIST, COMMANDS, ANSWERS, FEED, UPLOADS)

# Output tables. `command_id`, `case_tag` and a bureau request's `entity_id` record row lineage, where known.

BUREAU_PAYLOAD = {
    "branch": "string",
    "system_source": "string",
    "subsystem_source": "string",
    "org_id": "bigint",
    "request_type": "string",
    "third_party_type": "string",
    "third_party_number": "string",
    "third_party_id": "bigint",
    "person_birth_date": "date",
    "request_id": "bigint",
}
_LINEAGE_COLUMNS = {"command_id": "bigint", "case_tag": "string"}

MESSAGE_OUTBOX = Table(
    "messages",
    {**_LINEAGE_COLUMNS, "route": "string", "origin": "string", "entity_id": "bigint"},
    ("route",),
)
CONTRACT_OUTBOX = Table(
    "contracts",
    {
        **_LINEAGE_COLUMNS,
        "route": "string",
        "origin": "string",
        "contract_id": "bigint",
    },
    ("route",),
)
BUREAU_OUTBOX = Table(
    "bureau", {**_LINEAGE_COLUMNS, **BUREAU_PAYLOAD, "entity_id": "bigint"}, ("branch",)
)
REJECTS = Table(
    "rejects",
    {
        "command_id": "bigint",
        "job": "string",
        "error_code": "string",
        "detail": "string",
    },
)
RUN_LOG = Table(
    "run_log",
    {"command_id": "bigint", "job": "string", "kind": "string", "message": "string"},
)
STAMPED_IDS = Table(
    "stamped_ids",
    {
        "entity_type": "string",
        "entity_id": "bigint",
        "stamped_rows": "bigint",
        **_STAMP_COLUMNS,
    },
    ("entity_type",),
)
STAMPED_REGISTRATIONS = Table(
    "stamped_registrations",
    {
        "entity_type": "string",
        "entity_id": "bigint",
        "sistema_origem": "string",
        "org_id": "bigint",
        **_STAMP_COLUMNS,
    },
)
CUSTOMER_CHANGES = Table("customer_changes", FEED.columns)
UPLOADED_WORKLIST = Table("uploaded_worklist", WORKLIST.columns)
RECOVERY_ROWS = Table("recovery_rows", WORKLIST.columns)
PROCESSED_COMMANDS = Table("taken_commands", {"command_id": "bigint"})
QUARANTINED_ANSWERS = Table(
    "quarantined_answers", {**ANSWERS.columns, "reason": "string"}
)

OUTBOXES = (MESSAGE_OUTBOX, CONTRACT_OUTBOX, BUREAU_OUTBOX)
