"""The rule set: named predicates with weights, two of which stop evaluation.

Rules are data: a name, a predicate Column, a weight in hundredths and a stop
flag.  The first firing stopping rule decides alone; otherwise the weights
of the firing additive rules are summed in integer hundredths and capped at
1.  A null input means the rule does not fire.  Rules read the columns of
the history (``txn_velocity_1h``, ``prev_lat``, ``prev_lon``,
``minutes_since_prev``) and the local clock (``hour``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.functions import dims
from paysentry.operators.history import located, travel_distance


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column
    hundredths: int
    stops: bool = False


AMOUNT_LIMIT = 50_000  # above it a payment is blocked, whatever the currency


def sanctioned_country() -> Column:
    return dims.destination_code().isin(dims.SANCTIONED_COUNTRIES)


def amount_limit(limit: float = AMOUNT_LIMIT) -> Column:
    return F.col("amount") > F.lit(limit)


def high_velocity(threshold: int = 10) -> Column:
    return F.col("txn_velocity_1h") > threshold


def impossible_travel(km: float = 800.0, minutes: float = 120.0) -> Column:
    here = located(F.col("latitude"), F.col("longitude")) & (F.col("longitude") != 0)
    return (here & F.col("prev_lat").isNotNull() & F.col("prev_lon").isNotNull()
            & F.col("minutes_since_prev").isNotNull() & (F.col("minutes_since_prev") < minutes)
            & (travel_distance() > km))


def new_merchant_high_amount(amount: float = 2_000.0) -> Column:
    return F.coalesce(F.col("new_merchant_flag"), F.lit(False)) & (F.col("amount") > amount)


def high_risk_mcc(amount: float = 500.0) -> Column:
    return dims.mcc_code().isin(dims.HIGH_RISK_MCC) & (F.col("amount") > amount)


def night_transaction(amount: float = 500.0) -> Column:
    return F.col("hour").between(1, 5) & (F.col("amount") > amount)


def round_amount() -> Column:
    return F.col("amount").isin(dims.ROUND_AMOUNTS)


def default_rules() -> list[Rule]:
    """The rule set in evaluation order."""
    return [
        Rule("P0_SANCTIONED_COUNTRY", sanctioned_country(), 100, stops=True),
        Rule("P0_AMOUNT_LIMIT", amount_limit(), 97, stops=True),
        Rule("P1_HIGH_VELOCITY", high_velocity(), 40),
        Rule("P1_IMPOSSIBLE_TRAVEL", impossible_travel(), 50),
        Rule("P2_NEW_MERCHANT_HIGH_AMOUNT", new_merchant_high_amount(), 25),
        Rule("P2_HIGH_RISK_MCC", high_risk_mcc(), 20),
        Rule("P2_NIGHT_TRANSACTION", night_transaction(), 15),
        Rule("P3_ROUND_AMOUNT", round_amount(), 5),
    ]


def apply_rules(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add ``rule_score`` (double) and ``rules_triggered`` (ordered names)."""
    rules = default_rules() if rules is None else rules
    stopping = [r for r in rules if r.stops]
    additive = [r for r in rules if not r.stops]
    fired = {r.name: F.coalesce(r.predicate, F.lit(False)) for r in rules}
    hundredths = F.lit(0)
    for r in additive:
        hundredths = hundredths + F.when(fired[r.name], F.lit(r.hundredths)).otherwise(F.lit(0))
    names = F.array_compact(F.array(*[F.when(fired[r.name], F.lit(r.name)) for r in additive])) \
        if additive else F.array().cast("array<string>")
    score = F.least(hundredths, F.lit(100)) / F.lit(100.0)
    for r in reversed(stopping):
        score = F.when(fired[r.name], F.lit(r.hundredths / 100.0)).otherwise(score)
        names = F.when(fired[r.name], F.array(F.lit(r.name))).otherwise(names)
    return df.withColumns({"rule_score": score.cast("double"), "rules_triggered": names})
