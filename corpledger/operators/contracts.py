"""Data contracts for JSON documents that validate declared fields and allow additional ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, when

from corpledger.functions.documents import (
    as_date,
    as_text,
    is_missing,
    is_json_string,
    exceeds_max_nesting,
    with_column_evaluated_once,
    with_document,
)


@dataclass(frozen=True)
class ContractField:
    """A top-level JSON field that must be a string, or a date in yyyy-MM-dd format.

    Attributes:
        name: Case-sensitive field name in the document.
        required: Whether the field is required. Optional fields may be null or absent.
        is_date: Whether the string must be a valid calendar date.
        alias: Output column name. Defaults to ``name``.
    """

    name: str
    required: bool = False
    is_date: bool = False
    alias: str | None = None

    @cache
    def value(self) -> Column:
        """Return the field's typed value from the ``document`` column, or null if it has none."""
        return (as_date if self.is_date else as_text)(self._raw())

    @cache
    def passes(self) -> Column:
        """Return whether the field in the ``document`` column is valid. Never null."""
        matches_type = (
            self.value().isNotNull() if self.is_date else is_json_string(self._raw())
        )
        return matches_type if self.required else matches_type | is_missing(self._raw())

    def _raw(self) -> Column:
        return col(f"document.`{self.name}`")


@dataclass(frozen=True)
class Contract:
    """The fields to validate for a document type.

    Methods read the ``document`` column that `with_document` adds for the contract's `names`.
    Their expressions are cached because building them takes hundreds of JVM calls.
    """

    members: tuple[ContractField, ...]

    @property
    def names(self) -> list[str]:
        """The field names in the source document."""
        return [field.name for field in self.members]

    @property
    def columns(self) -> list[str]:
        """The output column names."""
        return [field.alias or field.name for field in self.members]

    @cache
    def holds(self) -> Column:
        """Return whether the document is non-null and all declared fields are valid."""
        return reduce(
            and_, (field.passes() for field in self.members), isnotnull("document")
        )

    @cache
    def violations(self) -> Column:
        """Return the invalid field names, sorted and comma-separated, or ``not_object``."""
        sorted_fields = sorted(self.members, key=lambda field: field.name)
        failing = (when(~field.passes(), field.name) for field in sorted_fields)
        return when(isnull("document"), "not_object").otherwise(
            concat_ws(",", *failing)
        )

    def fields(self) -> dict[str, Column]:
        """Return the typed field expressions, keyed by output column name."""
        return {name: field.value() for name, field in zip(self.columns, self.members)}

    def check(self, df: DataFrame) -> DataFrame:
        """Replace ``document`` with ``violations``, ``valid`` and the fields (null if invalid)."""
        is_valid = col("violations") == ""
        fields = {name: when(is_valid, value) for name, value in self.fields().items()}
        validated = with_column_evaluated_once(df, "violations", self.violations())
        return validated.withColumns({"valid": is_valid, **fields}).drop("document")


# The company profile and search result fields that downstream steps depend on.
PROFILE_CONTRACT = Contract(
    (
        ContractField("company_number", required=True, alias="payload_number"),
        ContractField("company_name", required=True),
        ContractField("company_status"),
        ContractField("type", alias="company_type"),
        ContractField("date_of_creation", is_date=True),
    )
)
SEARCH_RESULT_CONTRACT = Contract(
    (
        ContractField("company_number", required=True),
        ContractField("title", required=True),
        ContractField("company_status"),
        ContractField("company_type"),
    )
)


def check_profiles(df: DataFrame, json_column: str) -> DataFrame:
    """Validate ``json_column`` against the profile contract; see `Contract.check`.

    JSON nested too deeply to parse is not validated and gets the violation ``too_deep``.
    """
    violations = col("violations")
    reason = when(
        (violations == "not_object") & exceeds_max_nesting(json_column), "too_deep"
    )
    validated = PROFILE_CONTRACT.check(
        with_document(df, json_column, PROFILE_CONTRACT.names)
    )
    return validated.withColumn("violations", reason.otherwise(violations))


def parse_valid_profiles(
    df: DataFrame, json_column: str, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Return rows with a valid profile, adding its fields and ``extra_fields`` (as variants)."""
    valid_df = with_document(
        df, json_column, [*PROFILE_CONTRACT.names, *extra_fields]
    ).filter(PROFILE_CONTRACT.holds())
    extra_columns = {name: col("document")[name] for name in extra_fields}
    return valid_df.withColumns({**PROFILE_CONTRACT.fields(), **extra_columns}).drop(
        "document"
    )
