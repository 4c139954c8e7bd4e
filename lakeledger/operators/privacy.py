"""Access policies applied on every read: row filters and column masks.

Stock Spark has no per-column masks or group directory, so the caller's
groups are an explicit argument and a policy is a projection (and filter)
added to the read plan.  Nothing is stored masked: each read re-applies the
policy to the current table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.masking import mask_email, mask_phone, mask_string

PRIVILEGED_GROUP = "ingenieria"

# Personal-data columns and the mask each one goes through.
PERSONAL_DATA_MASKS = {
    "full_name": mask_string,
    "document_id": mask_string,
    "email": mask_email,
    "phone": mask_phone,
}


@dataclass(frozen=True)
class AccessPolicy:
    """Masks per column plus an optional row filter, lifted for one group."""

    privileged_group: str = PRIVILEGED_GROUP
    masks: Mapping[str, object] = field(default_factory=lambda: dict(PERSONAL_DATA_MASKS))
    row_filter: bool = True

    def is_privileged(self, caller_groups: Iterable[str]) -> bool:
        return self.privileged_group in set(caller_groups)


def masked_columns(df: DataFrame, masks: Mapping[str, object]) -> list[Column]:
    return [masks[c](F.col(c)).alias(c) if c in masks else F.col(c) for c in df.columns]


def secured_view(df: DataFrame, caller_groups: Iterable[str], policy: AccessPolicy) -> DataFrame:
    """Apply the policy for a caller: privileged callers see clear values.

    With the row filter on, only the privileged group sees rows at all (the
    filter ignores the country); otherwise other callers see every row with
    the personal-data columns masked.
    """
    if policy.is_privileged(caller_groups):
        return df
    if policy.row_filter:
        return df.filter(F.lit(False))
    return df.select(*masked_columns(df, policy.masks))


def preview(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows in key order (a top-n, not a full sort)."""
    return df.orderBy(F.col(key).asc_nulls_first()).limit(n)
