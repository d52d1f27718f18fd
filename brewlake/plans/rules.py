"""The directory's quality rules, and silver that is built only where they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brewlake.operators.history import DATE
from brewlake.operators.rules import Rule, check_rules, filled, link, listed, number, require_rules, same, trimmed, unique
from brewlake.plans.layers import LayerStore, build_silver
from brewlake.schemas import DOCUMENTED_TYPES
from brewlake.sources import tables

DIRECTORY_RULES = [
    filled("id", stops=True), unique("id", stops=True),
    *[filled(c) for c in ("name", "brewery_type", "city", "state_province", "country", "postal_code")],
    *[trimmed(c) for c in ("name", "brewery_type", "city", "state_province", "country", "postal_code")],
    listed("brewery_type", DOCUMENTED_TYPES), number("longitude", -180, 180), number("latitude", -90, 90), link("website_url"),
    same("street", "address_1"), same("state", "state_province"),
]


def build_checked_silver(spark: SparkSession, bronze_rows: DataFrame, store: LayerStore, day,
                         rules: list[Rule] = DIRECTORY_RULES, require_address_2: bool = True) -> DataFrame:
    """Silver of one date, unless a rule that stops is broken; warnings don't stop it.

    Nothing is written when the check raises, so an earlier silver of the date stays.
    """
    require_rules(bronze_rows, rules)
    keys_checked = {"filled:id", "unique:id"} <= {r.name for r in rules if r.stops}
    return build_silver(spark, bronze_rows, store, day, require_address_2, gate=not keys_checked, dedup=False)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rows checked, rows that break it, and a verdict for each rule and snapshot date."""
    return check_rules(tables.bronze(spark, folder), DIRECTORY_RULES, by=[DATE])
