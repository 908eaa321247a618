"""Retry, rate-limit and pagination policy for clients of the register's API."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, fields

ENV_PREFIX = "CORPLEDGER_"


@dataclass(frozen=True)
class FetchPolicy:
    """Retry, quota and pagination limits. The defaults match the register's API.

    Attributes:
        max_attempts: Maximum attempts per request, including the first.
        max_requests: Maximum attempts per credential within ``window_seconds``.
        window_seconds: Length of the sliding quota window.
        safety_margin: Server-reported remaining request count at which a cooldown starts.
        initial_backoff_seconds: Delay after the first failure; doubles with each further failure.
        max_backoff_seconds: Upper bound on the backoff delay.
        page_size: Search page size used when the request does not specify one.
    """

    max_attempts: int = 5
    max_requests: int = 600
    window_seconds: float = 300.0
    safety_margin: int = 1
    initial_backoff_seconds: float = 1.0
    max_backoff_seconds: float = 30.0
    page_size: int = 100

    def __post_init__(self) -> None:
        for name in ("max_attempts", "max_requests", "window_seconds", "page_size"):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive, got {getattr(self, name)}")

    @property
    def window_micros(self) -> int:
        """Length of the quota window in microseconds."""
        return round(self.window_seconds * 1_000_000)

    @classmethod
    def from_env(cls, environ: Mapping[str, str] = os.environ) -> FetchPolicy:
        """Build a policy, overriding defaults with env vars such as ``CORPLEDGER_MAX_ATTEMPTS``."""
        overrides = {}
        for setting in fields(cls):
            env_var = ENV_PREFIX + setting.name.upper()
            if env_var in environ:
                overrides[setting.name] = type(setting.default)(environ[env_var])
        return cls(**overrides)


DEFAULT_POLICY = FetchPolicy()
