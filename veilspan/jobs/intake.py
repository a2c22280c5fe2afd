"""Split an incoming load into valid sessions to store and invalid rows to quarantine."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from veilspan.domain import TimeDomain
from veilspan.operators.messages import (
    decode_messages,
    rejected_messages,
    valid_messages,
)
from veilspan.operators.sessions import select_invalid_sessions, valid_sessions
from veilspan.sources.reports import ReportTables


@contextmanager
def accepting_messages(
    messages: DataFrame, domain: TimeDomain, reports: ReportTables
) -> Iterator[DataFrame]:
    """Yield the valid messages, decoded and mapped onto the time domain.

    Invalid messages are written to the ``rejected_messages`` report with a rejection reason.
    """
    decoded_df = decode_messages(messages)
    with reports.adding("rejected_messages", rejected_messages(decoded_df, domain)):
        yield valid_messages(decoded_df, domain)


@contextmanager
def accepting_sessions(
    sessions: DataFrame, domain: TimeDomain, reports: ReportTables
) -> Iterator[DataFrame]:
    """Yield the valid sessions, mapped onto the time domain.

    Invalid sessions are written to the ``invalid_sessions`` report with a rejection reason.
    """
    with reports.adding("invalid_sessions", select_invalid_sessions(sessions, domain)):
        yield valid_sessions(sessions, domain)
