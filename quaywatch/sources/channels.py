"""Alert delivery from executors via webhook or email."""

from __future__ import annotations

import smtplib
import ssl
import sys
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, suppress
from dataclasses import dataclass, field
from email.headerregistry import BaseHeader, HeaderRegistry
from email.message import EmailMessage
from email.policy import EmailPolicy
from functools import lru_cache
from http.client import HTTPException
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from quaywatch.schemas import to_ddl

TIMEOUT_SECONDS = 10
HEADER_CACHE_SIZE = 32

DELIVERY_ATTEMPT_SCHEMA = {
    "alert_id": "string",
    "attempt": "int",
    "channel": "string",
    "delivered": "boolean",
    "detail": "string",
}

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Channel(Protocol):
    """Interface for delivering an alert from the outbox."""

    name: str

    def send(self, alert: Mapping[str, str]) -> None:
        """Deliver one alert. Raise `OSError` or `HTTPException` on failure, or `ValueError` if it is unsendable."""

    def close(self) -> None:
        """Release any resources held between alerts."""


@dataclass(frozen=True)
class Webhook:
    """Posts the JSON body with the alert ID as an idempotency key, so the receiver can deduplicate."""

    url: str = field(repr=False)
    open_url: Callable = urllib.request.urlopen
    name: str = "webhook"

    def send(self, alert: Mapping[str, str]) -> None:
        """Post one alert, raising on a non-2xx response."""
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": alert["alert_id"],
        }
        request = urllib.request.Request(
            self.url, alert["webhook_body"].encode(), headers
        )
        self.open_url(request, timeout=TIMEOUT_SECONDS).close()

    def close(self) -> None:
        """Do nothing, as this channel has no persistent connection."""


class _CachedHeaderFactory(HeaderRegistry):
    """Caches parsed headers across emails, since parsing dominates the cost of building a message."""

    def __init__(self):
        super().__init__()
        self._kind = lru_cache(HEADER_CACHE_SIZE)(super().__getitem__)
        self._parsed = lru_cache(HEADER_CACHE_SIZE)(super().__call__)

    def __getitem__(self, name: str) -> type[BaseHeader]:
        return self._kind(name)

    def __call__(self, name: str, value: str) -> BaseHeader:
        return self._parsed(name, value)

    def __reduce__(self) -> tuple:
        """Exclude the unpicklable caches, so each task starts with empty ones."""
        return type(self), ()


@dataclass
class Email:
    """Sends messages to an SMTP relay over a single connection, using STARTTLS when `login` is set."""

    host: str
    sender: str
    recipient: str
    port: int = 587
    login: tuple[str, str] | None = field(default=None, repr=False)
    connect: Callable = smtplib.SMTP
    name: str = "email"
    _relay: smtplib.SMTP | None = field(default=None, init=False, repr=False)

    def __post_init__(self) -> None:
        self._policy = EmailPolicy(header_factory=_CachedHeaderFactory())

    def send(self, alert: Mapping[str, str]) -> None:
        """Send one alert by email."""
        message = EmailMessage(self._policy)
        message["From"], message["To"] = self.sender, self.recipient
        message["Subject"] = " ".join(alert["email_subject"].splitlines())
        message.set_content(alert["email_body"], cte="quoted-printable")
        try:
            if self._relay is None:
                self._relay = self.connect(
                    self.host, self.port, timeout=TIMEOUT_SECONDS
                )
                if self.login:
                    self._relay.starttls(context=ssl.create_default_context())
                    self._relay.login(*self.login)
            self._relay.send_message(message)
        except Exception:
            self.close()
            raise

    def close(self) -> None:
        """Close the SMTP connection. The next send reconnects and logs in again."""
        relay, self._relay = self._relay, None
        if relay is not None:
            with closing(relay), suppress(OSError):
                relay.quit()


def _send_with_fallback(
    alert: Mapping[str, str], channels: Sequence[Channel]
) -> Iterator[tuple]:
    for attempt, channel in enumerate(channels, start=1):
        try:
            channel.send(alert)
        except (OSError, HTTPException, ValueError) as error:
            yield alert["alert_id"], attempt, channel.name, False, str(error)
        else:
            yield alert["alert_id"], attempt, channel.name, True, None
            return


def send_alerts(
    outbox: DataFrame, channels: Sequence[Channel], senders: int | None = None
) -> DataFrame:
    """Send each outbox alert, trying channels in order until one succeeds, and return one row per attempt.

    Alerts are sent whenever the result is evaluated, so write it once and read it back. `senders` is the
    number of concurrent sending tasks and defaults to one per core.
    """

    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ExitStack() as stack:
            open_channels = [
                stack.enter_context(closing(channel)) for channel in channels
            ]
            for batch in batches:
                attempts = [
                    row
                    for alert in batch.to_dict("records")
                    for row in _send_with_fallback(alert, open_channels)
                ]
                yield pd.DataFrame(attempts, columns=list(DELIVERY_ATTEMPT_SCHEMA))

    senders = senders or outbox.sparkSession.sparkContext.defaultParallelism
    messages = outbox.select(
        "alert_id", "port_code", "email_subject", "email_body", "webhook_body"
    )
    return messages.repartition(senders, "alert_id").mapInPandas(
        send_partition, to_ddl(DELIVERY_ATTEMPT_SCHEMA)
    )
