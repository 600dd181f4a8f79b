"""The bitmap that spares rows a shuffle: it never misses a match and lets few other rows through."""

from __future__ import annotations

from retailcycle.operators import normalize, quality, upkeep
from retailcycle.operators.prefilter import key_hash, repeated_hashes, with_possible_match


def test_rows_that_repeat_are_all_found_and_few_others(spark):
    once = spark.range(20_000).selectExpr("nullif(id, 7) as a", "cast(id % 2 as string) as b")
    rows = once.unionByName(once.filter("a is null or a in (3, 12000)"))
    marked = with_possible_match(rows, ["a", "b"], repeated_hashes(rows, ["a", "b"]), "maybe")
    assert marked.columns == ["a", "b", "maybe"] and marked.count() == 20_003
    found = marked.filter("maybe").collect()
    assert sorted(str(row.a) for row in found if row.a in (None, 3, 12000)) == ["12000", "12000", "3", "3", "None", "None"] and len(found) < 50


def test_no_hashes_match_nothing(spark):
    rows = spark.range(10).selectExpr("id as a")
    assert with_possible_match(rows, ["a"], rows.filter("a < 0").select(key_hash(["a"])), "maybe").filter("maybe").count() == 0


def test_lines_that_do_not_repeat_are_not_joined(spark):
    lines = spark.range(3000).selectExpr(
        "id + 1 as row_id", "cast(id div 2 as string) as invoice", "if(id < 10, 'A', cast(id as string)) as stock_code",
        "1 as quantity", "cast(1 as decimal(10,3)) as price", "nullif(id % 5, 4) as customer_id",
    )
    labelled = quality.label_cleaning_steps(lines)
    assert "_repeats" in labelled._jdf.queryExecution().analyzed().toString()
    steps = {row.row_id: row.step for row in labelled.collect()}
    assert len(steps) == 3000 and [steps[i] for i in range(1, 11)] == ["kept", "duplicate", "kept", "duplicate", "guest", "kept", "kept", "duplicate", "kept", "guest"]


def test_orphans_are_counted_per_row_though_only_keys_are_joined(spark):
    child = spark.range(100).selectExpr("nullif(id % 10, 9) as parent")
    found = quality._fk_violations(child, "parent", spark.range(7), "id", "fk")
    assert found.collect()[0].violations == 20
    assert "_n" in found._jdf.queryExecution().analyzed().toString()


def test_changed_rows_are_replaced_and_the_others_pass_through(spark):
    table = spark.range(1000).selectExpr("id", "'old' as value")
    changes = spark.createDataFrame([(3, "new", False), (2000, "new", True)], "id long, value string, added boolean")
    after = upkeep.with_changes(table, changes, ["id"])
    assert "_possible" in after._jdf.queryExecution().analyzed().toString()
    rows = after.collect()
    assert len(rows) == 1001 and sorted(row.id for row in rows if row.value == "new") == [3, 2000]


def test_price_repair_joins_only_lines_that_may_share_a_key(spark):
    lines = spark.range(1000).selectExpr(
        "id as order_item_id", "cast(id div 2 as string) as invoice", "nullif('A', if(id = 5, 'A', '')) as stock_code", "1 as quantity",
        "cast(if(id in (5, 8), 0.004, 2) as decimal(10,3)) as price",
    )
    repaired = normalize.repair_prices(normalize._as_items(lines, 2), lines)
    assert "_possible" in repaired._jdf.queryExecution().analyzed().toString()
    rows = {row.order_item_id: str(row.price) for row in repaired.collect()}
    assert len(rows) == 1000 and (rows.pop(5), rows.pop(8)) == ("0.004", "0.004") and set(rows.values()) == {"2.000"}
