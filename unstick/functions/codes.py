"""Codes shared with the registration system, its queues and the bureau. All require an exact match."""

from datetime import date

# Status of a registration awaiting a bureau response ("cleansing requested").
PENDING = "SOLICITADA HIGIENIZACAO"

# Tax number types and their codes in a registration's `tipo_inscr` column.
CPF = "CPF"
CNPJ = "CNPJ"
TAX_ID_TYPE_CODES = {CPF: 1, CNPJ: 2}

# Entity types that have a message queue.
CUSTOMER = "CLIENTE"
ESTABLISHMENT = "ESTABELECIMENTO"
CONTRACT = "CONTRATO"
ENTITY_TYPES = (CUSTOMER, ESTABLISHMENT, CONTRACT)

# Origin systems served by each contract handler, and the handler that accepts single-key calls.
CONTRACT_HANDLERS = {
    "TEP": ("TEP", "TICKETSHOP"),
    "CN": ("SIMULADOR", "SALESFORCE"),
    "NGAT": ("NGAT",),
}
SINGLE_KEY_HANDLER = "NGAT"

# Option number for each job in the support entry point.
JOB_OPTIONS = {"messages": 0, "contracts": 1, "bureau": 2}

# Sweep settings: the source system whose registrations and requests are skipped, and the lookback window.
EXCLUDED_SOURCE = "REPOM"
LOOKBACK_DAYS = 7

# Constant bureau request fields. Registrations have no birth date, so all individuals get a placeholder.
SYSTEM_SOURCE = "ERP"
SUBSYSTEM_SOURCE = "STAGING-CUSTOMERS"
REQUEST_TYPE = "C"
THIRD_PARTY_ID = 1
PLACEHOLDER_BIRTH_DATE = date(1969, 10, 29)

# Error codes for an unroutable call, an unparseable id, a missing cap and a duplicate cap.
ERROR_NO_ROUTE = "CASE_NOT_FOUND"
ERROR_INVALID_ID = "INVALID_NUMBER"
ERROR_CAP_MISSING = "NO_DATA_FOUND"
ERROR_CAP_DUPLICATED = "TOO_MANY_ROWS"

# Change types in the customer change feed.
UPSERT = "U"
DELETE = "D"
