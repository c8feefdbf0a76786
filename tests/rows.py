"""Small payment tables built inside tests; every value is made up for the test."""

from __future__ import annotations

import datetime as dt

from paysentry.schemas import PAYMENT

NOON = dt.datetime(2026, 3, 4, 12, 0, tzinfo=dt.timezone.utc)


def payment(i: int, **kw) -> dict:
    row = {f.name: None for f in PAYMENT.fields}
    at = kw.pop("at", NOON)
    row.update(transaction_id=f"T{i:04d}", account_id="ACC1", amount=100.0,
               timestamp=at.isoformat(), received_at=at)
    row.update(kw)
    return row


def frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[f.name] for f in PAYMENT.fields) for r in rows], PAYMENT)
