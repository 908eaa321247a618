"""Auditable company-register history and identity-verification reporting on Apache Spark."""

from corpledger.policy import FetchPolicy
from corpledger.session import configure, get_spark

__all__ = ["FetchPolicy", "configure", "get_spark"]
