"""The payments preset: the three feeds, how to type them and their rules.

Everything feed-specific lives here as data (column lists, catalogues,
messages) plus small typing projections built from ``lakeledger.functions``.
The generic operators take a :class:`Feed` and never name a payments column.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeledger.functions import cleaning as C
from lakeledger.operators.quality import Rule, matches, one_of

# Catalogues the validation rules check against.
CHANNELS = ("web", "app", "pos")
TRANSACTION_TYPES = ("pago", "reversa", "retiro")
CURRENCIES = ("PEN", "USD", "COP", "MXN", "CLP", "ARS")
TRANSACTION_STATUSES = ("aprobado", "rechazado", "pendiente")
MERCHANT_CATEGORIES = ("retail", "restaurante", "farmacia", "supermercado", "tecnologia",
                       "transporte", "educacion", "salud", "entretenimiento", "moda")
MERCHANT_STATUSES = ("activo", "inactivo", "suspendido")
RISK_LEVELS = ("bajo", "medio", "alto")
# Catalogues without a rule: other values are reported and never rejected.
COUNTRIES = ("PE", "CO", "MX", "CL", "AR", "EC", "BR")
SEGMENTS = ("premium", "estandar", "nuevo")

CATALOGUES = {
    "transactions": {"channel": CHANNELS, "transaction_type": TRANSACTION_TYPES, "currency": CURRENCIES,
                     "status": TRANSACTION_STATUSES},
    "merchants": {"category": MERCHANT_CATEGORIES, "country": COUNTRIES, "status": MERCHANT_STATUSES,
                  "risk_level": RISK_LEVELS},
    "users": {"country": COUNTRIES, "segment": SEGMENTS},
}

# Identifier layouts.
TRANSACTION_ID_PATTERN = r"^TXN-\d{8}-\d{5}$"
USER_ID_PATTERN = r"^USR-\d{6}$"
MERCHANT_ID_PATTERN = r"^MCH-\d{5}$"

REVERSAL_TYPE = "reversa"


@dataclass(frozen=True)
class Feed:
    """One landing feed and everything the generic operators need about it."""

    name: str                       # source name used by descriptors and reports
    key: str                        # business key of the current-state table
    columns: tuple[str, ...]        # raw business columns, all text, in order
    typed_columns: tuple[str, ...]  # business columns after typing, in order
    typing: Callable[[], dict[str, Column]]   # over columns already through clean_string
    rules: tuple[Rule, ...]
    landing_table: str              # name of the landing table of the feed

    @property
    def raw_table(self) -> str:
        return f"bronze.{self.name}"

    @property
    def changes_table(self) -> str:
        return f"bronze.{self.name}_changes"

    @property
    def valid_table(self) -> str:
        return f"bronze.{self.name}_valid_changes"

    @property
    def invalid_table(self) -> str:
        return f"bronze.{self.name}_invalid_changes"

    @property
    def current_table(self) -> str:
        return f"silver.{self.name}"


def _transaction_typing() -> dict[str, Column]:
    """Typed transaction columns from already-cleaned text columns."""
    c = F.col
    ttype = F.lower(c("transaction_type"))
    return {
        "transaction_id": c("transaction_id"),
        "user_id": c("user_id"),
        "merchant_id": c("merchant_id"),
        "channel": F.lower(c("channel")),
        "transaction_type": ttype,
        "amount": C.parse_clean_amount(c("amount")),
        "currency": F.upper(c("currency")),
        "transaction_date": C.parse_clean_date(c("transaction_date")),
        "status": F.lower(c("status")),
        "reference_id": c("reference_id"),
        "is_reverse": ttype == F.lit(REVERSAL_TYPE),
    }


def _merchant_typing() -> dict[str, Column]:
    """Typed merchant columns from already-cleaned text columns."""
    c = F.col
    return {
        "merchant_id": c("merchant_id"),
        "merchant_name": c("merchant_name"),
        "category": F.lower(c("category")),
        "country": C.normalize_country("country", cleaned=True),
        "affiliation_date": C.parse_clean_date(c("affiliation_date")),
        "status": C.normalize_status("status", cleaned=True),
        "risk_level": C.normalize_risk("risk_level", cleaned=True),
    }


def _user_typing() -> dict[str, Column]:
    """Typed user columns from already-cleaned text columns."""
    c = F.col
    return {
        "user_id": c("user_id"),
        "full_name": c("full_name"),
        "document_id": c("document_id"),
        "email": C.normalize_email("email", cleaned=True),
        "phone": C.normalize_phone("phone", cleaned=True),
        "country": C.normalize_country("country", cleaned=True),
        "segment": C.normalize_segment("segment", cleaned=True),
        "registration_date": C.parse_clean_date(c("registration_date")),
    }


def _is_null(c: str) -> Callable[[], Column]:
    return lambda: F.col(c).isNull()


def _not_matching(c: str, pattern: str) -> Callable[[], Column]:
    return lambda: ~matches(c, pattern)


def _not_in(c: str, values) -> Callable[[], Column]:
    return lambda: ~one_of(c, values)


# Transaction rules in message order; a null value breaks rules 1 to 9.
TRANSACTION_RULES = (
    Rule("transaction_id inválido o nulo", _not_matching("transaction_id", TRANSACTION_ID_PATTERN)),
    Rule("user_id inválido o nulo", _not_matching("user_id", USER_ID_PATTERN)),
    Rule("merchant_id inválido o nulo", _not_matching("merchant_id", MERCHANT_ID_PATTERN)),
    Rule("channel fuera de catálogo", _not_in("channel", CHANNELS)),
    Rule("transaction_type fuera de catálogo", _not_in("transaction_type", TRANSACTION_TYPES)),
    Rule("amount inválido", lambda: ~F.coalesce(F.col("amount") > 0, F.lit(False))),
    Rule("currency fuera de catálogo", _not_in("currency", CURRENCIES)),
    Rule("transaction_date inválida", _is_null("transaction_date")),
    Rule("status fuera de catálogo", _not_in("status", TRANSACTION_STATUSES)),
    Rule("reference_id obligatorio para reversa",
         lambda: (F.col("transaction_type") == REVERSAL_TYPE) & F.col("reference_id").isNull()),
    Rule("reference_id debe ser nulo si no es reversa",
         lambda: F.col("transaction_type").isNotNull()
         & (F.col("transaction_type") != REVERSAL_TYPE)
         & F.col("reference_id").isNotNull()),
)

# Merchant rules in message order; an unclassified risk level passes.
MERCHANT_RULES = (
    Rule("merchant_id inválido o nulo", _not_matching("merchant_id", MERCHANT_ID_PATTERN)),
    Rule("merchant_name vacío o nulo", _is_null("merchant_name")),
    Rule("category fuera de catálogo", _not_in("category", MERCHANT_CATEGORIES)),
    Rule("affiliation_date inválida", _is_null("affiliation_date")),
    Rule("status fuera de catálogo", _not_in("status", MERCHANT_STATUSES)),
    Rule("risk_level fuera de catálogo",
         lambda: F.col("risk_level").isNotNull() & ~F.col("risk_level").isin(list(RISK_LEVELS))),
)

# User rules; country, segment and contact data never block a user.
USER_RULES = (
    Rule("user_id nulo", _is_null("user_id")),
    Rule("full_name vacío o nulo", _is_null("full_name")),
    Rule("registration_date inválida", _is_null("registration_date")),
)

TRANSACTIONS = Feed(
    name="transactions",
    key="transaction_id",
    columns=("transaction_id", "user_id", "merchant_id", "channel", "transaction_type",
             "amount", "currency", "transaction_date", "status", "reference_id"),
    typed_columns=("transaction_id", "user_id", "merchant_id", "channel", "transaction_type",
                   "amount", "currency", "transaction_date", "status", "reference_id",
                   "is_reverse"),
    typing=_transaction_typing,
    rules=TRANSACTION_RULES,
    landing_table="txn_landing",
)

MERCHANTS = Feed(
    name="merchants",
    key="merchant_id",
    columns=("merchant_id", "merchant_name", "category", "country", "affiliation_date",
             "status", "risk_level"),
    typed_columns=("merchant_id", "merchant_name", "category", "country", "affiliation_date",
                   "status", "risk_level"),
    typing=_merchant_typing,
    rules=MERCHANT_RULES,
    landing_table="merchant_landing",
)

USERS = Feed(
    name="users",
    key="user_id",
    columns=("user_id", "full_name", "document_id", "email", "phone", "country", "segment",
             "registration_date"),
    typed_columns=("user_id", "full_name", "document_id", "email", "phone", "country",
                   "segment", "registration_date"),
    typing=_user_typing,
    rules=USER_RULES,
    landing_table="user_landing",
)

FEEDS = {f.name: f for f in (TRANSACTIONS, MERCHANTS, USERS)}
