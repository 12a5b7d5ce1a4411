"""The three bureau request branches and their payload columns."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from unstick.functions import codes
from unstick.functions.text import concat_as_text
from unstick.sources.schemas import CUSTOMERS, ESTABLISHMENTS, StagedTable


@dataclass(frozen=True)
class Branch:
    """A category of bureau request, defined by a staging table and a tax number type."""

    name: str
    staged: StagedTable
    number_type: str
    log_label: str

    @property
    def sweep_job(self) -> str:
        return f"sweep_{self.name}"

    @property
    def type_code(self) -> int:
        return codes.TAX_ID_TYPE_CODES[self.number_type]


# Support staff search the run log for these labels.
CUSTOMER_CNPJ = Branch("customer_cnpj", CUSTOMERS, codes.CNPJ, "R_CURSOR_C_CNPJ")
CUSTOMER_CPF = Branch("customer_cpf", CUSTOMERS, codes.CPF, "R_CURSOR_C_CPF")
ESTABLISHMENT = Branch("establishment", ESTABLISHMENTS, codes.CNPJ, "R_CURSOR_ESTAB")

# Listed in the order the daily sweeps run.
CUSTOMER_BRANCHES = (CUSTOMER_CNPJ, CUSTOMER_CPF)
BRANCHES = (*CUSTOMER_BRANCHES, ESTABLISHMENT)


def branch_attribute(getter: Callable[[Branch], str]) -> Column:
    """Map the `branch` column to an attribute of the corresponding `Branch`."""
    cases = " ".join(
        f"WHEN '{branch.name}' THEN '{getter(branch)}'" for branch in BRANCHES
    )
    return F.expr(f"CASE branch {cases} END")


def sweep_branch() -> Column:
    """Return the sweep branch for a registration's `entity_type` and type code, or null if none matches."""
    cases = " ".join(
        f"WHEN entity_type = '{branch.staged.entity_type}' AND tipo_inscr = {branch.type_code}"
        f" THEN '{branch.name}'"
        for branch in BRANCHES
    )
    return F.expr(f"CASE {cases} END")


def replay_branch() -> Column:
    """Like `sweep_branch`, but treat every establishment as a company, regardless of its type code."""
    is_establishment = F.expr(f"entity_type = '{codes.ESTABLISHMENT}'")
    return F.when(is_establishment, ESTABLISHMENT.name).otherwise(sweep_branch())


def number_type() -> Column:
    """Return the tax number type (CPF or CNPJ) for the row's branch."""
    return branch_attribute(lambda branch: branch.number_type)


def birth_date(placeholder: date = codes.PLACEHOLDER_BIRTH_DATE) -> Column:
    """Return a placeholder birth date for individuals, as the bureau requires one, and null for companies."""
    return F.expr(
        f"CASE branch WHEN '{CUSTOMER_CPF.name}' THEN DATE '{placeholder}' END"
    )


def payload_fields() -> dict[str, Column]:
    """Return the columns a request needs in addition to its branch, tax number, organisation and request id."""
    return {
        "system_source": F.lit(codes.SYSTEM_SOURCE),
        "subsystem_source": F.lit(codes.SUBSYSTEM_SOURCE),
        "request_type": F.lit(codes.REQUEST_TYPE),
        "third_party_type": number_type(),
        "third_party_id": F.lit(codes.THIRD_PARTY_ID).cast("bigint"),
        "person_birth_date": birth_date(),
    }


def request_log_message() -> Column:
    """Build the log message for a replayed request."""
    return concat_as_text(
        branch_attribute(lambda branch: f"{branch.log_label}.REQUEST: "), "request_id"
    )
