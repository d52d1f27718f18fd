"""Operators on small made-up rows: the golden silver rows, the gate cases and
the page rules, plus properties that hold for any input."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brewlake.functions.values import merge_address_lines, to_coordinate
from brewlake.operators.quality import IdGateError, check_ids, key_report
from brewlake.operators.transforms import project_silver, silver_rows
from brewlake.plans.layers import LayerStore, build_gold, build_silver
from brewlake.schemas import BRONZE_TEXT_COLUMNS

# Made-up bronze rows covering the alias fallbacks, '' values and the
# address merge; unlisted columns are null.
GOLDEN = [
    dict(id="a", brewery_type="micro", country="US", state_province="Ohio", state="OH",
         address_1="1 Elm", street="One Elm", address_2="Unit 1", address_3="Rear"),
    dict(id="b", brewery_type="micro", country="US", state_province=None, state="Ohio",
         address_1=None, street="2 Oak", address_2="Unit 2", address_3=None),
    dict(id="c", brewery_type="micro", country="US", state_province="Ohio", state="Ohio",
         address_1="3 Ash", street="3 Ash", address_2=None, address_3=None),
    dict(id="d", brewery_type="large", country="AT", state_province="Kärnten", state=None,
         address_1=None, street=None, address_2=None, address_3="Hof"),
    dict(id="e", brewery_type=None, country="IE", state_province=None, state=None,
         address_1="5 Yew", street=None, address_2="", address_3=None),
    dict(id="f", brewery_type="nano", country="IE", state_province="", state="Cork",
         address_1="6 Fir", street=None, address_2="Unit 6", address_3=None),
]


def _bronze(spark, rows):
    full = [tuple(r.get(c) for c in BRONZE_TEXT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in BRONZE_TEXT_COLUMNS))


def test_golden_silver_rows(spark):
    out = {r["id"]: r for r in project_silver(_bronze(spark, GOLDEN)).collect()}
    assert (out["a"]["region"], out["a"]["address_1"], out["a"]["address_2"]) == ("Ohio", "1 Elm", "Unit 1 Rear")
    assert (out["b"]["region"], out["b"]["address_1"], out["b"]["address_2"]) == ("Ohio", "2 Oak", "Unit 2 ")
    assert out["c"]["address_2"] is None
    assert (out["d"]["region"], out["d"]["address_1"], out["d"]["address_2"]) == ("Kärnten", None, " Hof")
    assert (out["e"]["region"], out["e"]["address_2"]) == (None, " ")
    assert (out["f"]["region"], out["f"]["address_2"]) == ("", "Unit 6 ")
    kept = {r["id"] for r in silver_rows(_bronze(spark, GOLDEN)).collect()}
    assert kept == {"a", "b", "e", "f"}


def test_golden_gold_from_stored_silver(spark):
    store = LayerStore.under(tempfile.mkdtemp(prefix="golden-"))
    day = dt.date(2026, 11, 1)
    silver = build_silver(spark, _bronze(spark, GOLDEN), store, day)
    got = {tuple(r[:3]): r[3] for r in build_gold(spark, silver, store, day).collect()}
    assert got == {("micro", "US", "Ohio"): 2, (None, "IE", None): 1, ("nano", "IE", None): 1}
    silver_all = build_silver(spark, _bronze(spark, GOLDEN), store, day, require_address_2=False)
    got = {tuple(r[:3]): r[3] for r in build_gold(spark, silver_all, store, day).collect()}
    assert got[("micro", "US", "Ohio")] == 3 and got[("large", "AT", "Kärnten")] == 1


def test_rerun_replaces_the_date_and_leaves_no_stale_location(spark):
    store = LayerStore.under(tempfile.mkdtemp(prefix="rerun-"))
    day, other = dt.date(2026, 11, 1), dt.date(2026, 11, 2)
    build_silver(spark, _bronze(spark, GOLDEN), store, day)
    build_silver(spark, _bronze(spark, GOLDEN[:1]), store, other)
    build_silver(spark, _bronze(spark, GOLDEN[4:5]), store, day)
    from brewlake.plans.layers import read_silver

    assert [r["id"] for r in read_silver(spark, store, day).collect()] == ["e"]
    assert [r["id"] for r in read_silver(spark, store, other).collect()] == ["a"]
    import os

    folders = os.listdir(f"{store.silver}/snapshot_date={day}")
    assert sorted(f for f in folders if f.startswith("country=")) == ["country=IE"]


def test_failed_gate_writes_nothing(spark):
    store = LayerStore.under(tempfile.mkdtemp(prefix="failed-"))
    rows = GOLDEN + [dict(GOLDEN[0])]
    with pytest.raises(IdGateError) as err:
        build_silver(spark, _bronze(spark, rows), store, dt.date(2026, 11, 1))
    assert err.value.verdict == "non_unique"
    import os

    assert not os.path.exists(store.silver)


@pytest.mark.parametrize("ids,expected", [
    (["a", "b"], (2, 2, 0, "ok")),
    ([], (0, 0, 0, "ok")),
    (["a", "a"], (2, 1, 0, "non_unique")),
    (["a", None], (2, 2, 1, "has_null")),
    (["a", None, None], (3, 2, 2, "non_unique")),
    (["a", "a", None], (3, 2, 1, "non_unique")),
])
def test_gate_cases(spark, ids, expected):
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    assert tuple(key_report(df).first()) == expected
    if expected[3] == "ok":
        check_ids(df)
    else:
        with pytest.raises(IdGateError):
            check_ids(df)


def test_coordinates_from_text(spark):
    values = ["1", "2.25", " -1.5 ", "", "N/A", None, "NaN", "1e3"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(to_coordinate("v")).collect()]
    assert got == [1.0, 2.25, -1.5, None, None, None, None, 1000.0]


TEXT = st.one_of(st.none(), st.sampled_from(["", " ", "x", "y z"]))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=6))
def test_address_merge_matches_its_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(merge_address_lines("a", "b")).collect()]
    want = [None if a is None and b is None else f"{a or ''} {b or ''}" for a, b in pairs]
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["micro", "nano", None]),
                          st.sampled_from(["US", "", None])), min_size=0, max_size=12))
def test_gold_counts_sum_to_silver_and_dedup_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "id string, brewery_type string, country string")
    once = df.dropDuplicates()
    assert once.dropDuplicates().count() == once.count()
    gold = once.groupBy("brewery_type", "country").agg(F.count("id").alias("n"))
    assert (gold.agg(F.sum("n")).first()[0] or 0) == once.where(F.col("id").isNotNull()).count()


def test_empty_silver_reads_back_with_its_schema(spark):
    from brewlake.schemas import SILVER

    store = LayerStore.under(tempfile.mkdtemp(prefix="empty-"))
    no_complement = [dict(r, address_2=None) for r in GOLDEN]
    silver = build_silver(spark, _bronze(spark, no_complement), store, dt.date(2026, 11, 1))
    assert silver.schema == SILVER and silver.count() == 0


def test_failed_rerun_leaves_earlier_output_alone(spark):
    from brewlake.plans.layers import read_gold

    store = LayerStore.under(tempfile.mkdtemp(prefix="keep-"))
    day = dt.date(2026, 11, 1)
    build_gold(spark, build_silver(spark, _bronze(spark, GOLDEN), store, day), store, day)
    with pytest.raises(IdGateError):
        build_silver(spark, _bronze(spark, GOLDEN + [dict(id=None)]), store, day)
    assert read_gold(spark, store, day).count() == 3


def test_object_store_settings_are_opt_in_session_options():
    from brewlake.session import object_store_settings

    conf = object_store_settings(endpoint="http://store.example:9000", path_style=True)
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store.example:9000"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert all(k.startswith("spark.hadoop.fs.s3a.") for k in conf)
    assert "spark.jars.packages" not in conf
