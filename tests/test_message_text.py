"""Messages must be one whole JSON value, and numbers in text plain decimals.

All messages here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from paysentry.sources.messages import decode_for_enrichment, decode_transactions

GOOD = '{"account_id": "a", "amount": 5}'
CASES = [
    (GOOD, None),
    (f"  {GOOD}\n", None),
    (f"{GOOD} junk", "NOT_JSON"),
    (GOOD + '{"x": 1}', "NOT_JSON"),
    (GOOD + ',{"x": 1}', "NOT_JSON"),
    (GOOD + ',"x": 1', "NOT_JSON"),
    (GOOD + "],[{}", "NOT_JSON"),
    ("", "NOT_JSON"),
    (None, "NOT_JSON"),
    ("[1]", "NOT_OBJECT"),
    *[(f'{{"account_id": "a", "amount": "{n}"}}', None) for n in ("12.5", "-3", "1e3", " 7 ", ".5", "5.")],
    *[(f'{{"account_id": "a", "amount": "{n}"}}', "BAD_FIELD:amount") for n in ("100d", "12.5F", "0x1p3", "12,50", "", "NaN", "1e999")],
]


@pytest.fixture(scope="module")
def messages(spark):
    return spark.createDataFrame([(0, i, value) for i, (value, _) in enumerate(CASES)], "partition int, offset long, value string")


def test_reasons(messages):
    got = {r.offset: r.reason for r in decode_transactions(messages).collect()}
    assert [(CASES[i][0], got[i]) for i in range(len(CASES))] == CASES


def test_enrichment_leaves_out_broken_text(messages):
    broken = [i for i, (_, reason) in enumerate(CASES) if reason in ("NOT_JSON", "NOT_OBJECT")]
    assert decode_for_enrichment(messages).filter("enrichable").filter(F.col("offset").isin(broken)).count() == 0
