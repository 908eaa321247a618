"""Streaming jobs over officer and controller records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from corpledger.jobs.exposure import ExposureTable
from corpledger.operators.ownership import derive_control_facts
from corpledger.operators.verification import (
    ROLE_KEY,
    compute_company_compliance,
    get_latest_records,
    role_records,
    get_active_roles,
)
from corpledger.streaming.job import StreamJob, build_derived_job


def live_compliance(
    officers: DataFrame, controllers: DataFrame, output_dir: str, as_of: date
) -> StreamJob:
    """Maintain verification counts per company, omitting companies with no active roles."""
    return build_derived_job(
        get_latest_records(role_records(officers, controllers)),
        output_dir,
        fact_key=ROLE_KEY,
        key=["company_number"],
        group=["company_number"],
        derive=lambda roles_df: compute_company_compliance(
            get_active_roles(roles_df, lit(as_of))
        ),
    )


def live_exposure(controllers: DataFrame, output_dir: str, as_of: date) -> StreamJob:
    """Track companies with a direct or indirect unverified controller, clearing resolved ones."""
    table = ExposureTable(controllers.sparkSession, output_dir)
    return StreamJob(
        derive_control_facts(controllers, as_of), output_dir, table.merge, table.read
    )
