"""Row builders and DataFrame comparison helpers. All IDs and tax numbers in the tests are synthetic."""

import importlib
import importlib.util
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from unstick.sources.schemas import INPUT_TABLES

PENDING = "SOLICITADA HIGIENIZACAO"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(38,10)": pa.decimal128(38, 10),
}


def at(text):
    """Parse a month, day and optional time as a datetime in 2024, e.g. `at("01-29 10:00")`."""
    return datetime.fromisoformat(f"2024-{text}")


RUN_TIME = at("01-31 12:00")


def request(number="A", request_id=1, date="01-29 10:00", **changes):
    """Build a request row that a company (CNPJ) sweep would resend by default."""
    return {
        "request_id": request_id,
        "third_party_number": number,
        "third_party_type": "CNPJ",
        "request_date": date and at(date),
        "subsystem_source": "STAGING-CUSTOMERS",
        **changes,
    }


def _make_registration(number, changes):
    return {
        "cnpj": number,
        "tipo_inscr": 2,
        "org_id": 1,
        "status_processamento": PENDING,
        "sistema_origem": "TEP",
        "last_update_date": at("01-29 10:00"),
        **changes,
    }


def customer(number="A", entity_id=10, **changes):
    """Build a company (CNPJ) customer row that is due for a resend by default."""
    return {"cliente_id": entity_id, **_make_registration(number, changes)}


def establishment(number="A", entity_id=10, **changes):
    return {"estabelecimento_id": entity_id, **_make_registration(number, changes)}


def change(change_id, date, kind="U", **changes):
    return {
        "change_id": change_id,
        "change_type": kind,
        **customer(last_update_date=date and at(date), **changes),
    }


def answer(answer_id, request_id=1, date="01-29 11:00", **changes):
    return {
        "answer_id": answer_id,
        "request_id": request_id,
        "answered_at": date and at(date),
        "status_higienizacao": "OK",
        **changes,
    }


def listing(entity_id=10, origin="TEP", case="CASE-1"):
    return {"valor1": entity_id, "sistema_pedido": origin, "comentario": case}


def cap(value):
    return {"valor40": Decimal(str(value))}


def make_command(
    command_id, option, entity_id=None, origin=None, entity_type=None, case=None
):
    return {
        "command_id": command_id,
        "opcao": option,
        "correlation": entity_id,
        "origem": origin,
        "tipo": entity_type,
        "chamado": case,
    }


def write_rows(path, table, records):
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_tables(folder, **rows_by_table):
    """Write every input table as Parquet and return the directory. Omitted tables are written empty."""
    assert set(rows_by_table) <= {table.name for table in INPUT_TABLES}
    for table in INPUT_TABLES:
        write_rows(
            folder / f"{table.name}.parquet", table, rows_by_table.get(table.name, [])
        )
    return str(folder)


def _arrow_row_counts(table):
    records = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in records
    )


def row_counts(df, *columns):
    """Return a Counter of the DataFrame's rows as tuples."""
    return _arrow_row_counts((df.select(*columns) if columns else df).toArrow())


def rows(df, *columns):
    """Collect the DataFrame's rows as a sorted list of tuples, nulls first."""
    return sorted(
        row_counts(df, *columns).elements(),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def get_reference_sql(job):
    """Return the job's reference SQL from its sibling `_sql` module, or None if that module does not exist."""
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper()
    )


def assert_matches_sql(df, sql, folder):
    expected_table = run_sql(sql, folder)
    assert df.columns == expected_table.column_names
    actual = row_counts(df)
    expected = _arrow_row_counts(expected_table)
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"
