"""Whole jobs: the normalisation job, the churn report bundle and the sales exploration report.

Each job reads its inputs once, writes every result through a
:class:`~retailcycle.sources.warehouse.TableStore` (one folder per run, then the
catalog table is repointed, so a re-run replaces rather than appends) and
returns a small summary DataFrame of what it wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcycle.operators import baskets, churn, cohorts, constraints, demand, normalize, prediction, quality, reports, rfm, sales, staging, upkeep
from retailcycle.sources.tables import StoreTables, read_csv
from retailcycle.sources.warehouse import TableStore
from retailcycle.sources.workbooks import decode_workbooks


def _summary(spark: SparkSession, rows: list[tuple[str, int]], name_col: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{name_col} string, row_count bigint")


def stage_and_save(raw: DataFrame, store: TableStore) -> DataFrame:
    """Stage raw invoice lines and write the staging table; returns the written table."""
    return store.save(staging.stage_invoice_lines(raw), "invoice_lines_staged")


def load_workbooks(spark: SparkSession, path: str, store: TableStore) -> DataFrame:
    """Decode all workbooks under ``path`` once; return the invoice lines that can be read.

    Lines with a cell that cannot be read are written to the table ``workbook_quarantine``,
    with the text of that cell.
    """
    decoded = store.save(decode_workbooks(spark, path), "workbook_lines")
    store.save(decoded.filter("unreadable is not null"), "workbook_quarantine")
    return decoded.filter("unreadable is null").drop("unreadable")


def clean_and_save(staged: DataFrame, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Clean staged lines; write the lines by rule, the cleaned lines, the quarantine and the audit.

    Returns the written cleaned table and the written audit.
    """
    by_rule = store.save(quality.label_cleaning_steps(staged), "invoice_lines_by_rule", partition_by=["step"])
    # Written once: the other two tables are partitions of the first.
    clean = store.publish_partitions("invoice_lines_by_rule", "step", ["kept"], "invoice_lines_clean")
    removed = [step for step in quality.CLEANING_STEPS if step != "kept"]
    store.publish_partitions("invoice_lines_by_rule", "step", removed, "invoice_lines_quarantine")
    audit = store.save(quality.audit_of_labelled(by_rule), "cleaning_audit")
    return clean, audit


def normalize_store_tables(raw: DataFrame, store: TableStore) -> DataFrame:
    """Stage, clean, split, check and write; returns ``table_name, row_count`` of the four tables."""
    staged = stage_and_save(raw, store)
    clean, _ = clean_and_save(staged, store)
    tables = {
        "customers": store.save(normalize.build_customers(clean), "customers"),
        "products": store.save(normalize.build_products(clean), "products"),
        "orders": store.save(normalize.build_orders(clean), "orders"),
        "order_items": store.save(normalize.build_order_items(clean), "order_items"),
    }
    _save_constraint_report(tables, store)
    store.save(_load_progress(raw, 0), "load_progress")
    counts = [(name, df.count()) for name, df in tables.items()]
    return _summary(raw.sparkSession, counts, "table_name")


def _save_constraint_report(tables: dict[str, DataFrame], store: TableStore) -> None:
    store.save(
        quality.check_constraints(tables["customers"], tables["products"], tables["orders"], tables["order_items"]),
        "constraint_report",
    )


def _load_progress(raw: DataFrame, staged_before: int) -> DataFrame:
    """How far the tables are: the latest load time of their lines, and how many lines were staged."""
    return raw.agg(F.max("loaded_at").alias("loaded_until"), (F.count(F.lit(1)) + staged_before).alias("staged_lines"))


def refresh_store_tables(raw: DataFrame, store: TableStore) -> DataFrame:
    """Bring the four store tables up to date with the lines of ``raw`` loaded since they were written.

    The result equals what :func:`normalize_store_tables` builds from all lines, but only the
    new lines are staged and cleaned, and of the tables only rows that they touch are worked
    out again.  Lines count as new when they were loaded later than every line seen so far,
    so a repeated refresh finds nothing.  Returns ``table_name, rows_before, rows_added,
    rows_changed, rows_after``.
    """
    progress = store.read("load_progress").first()
    new = raw if progress.loaded_until is None else raw.filter(F.col("loaded_at") > F.lit(progress.loaded_until).cast("timestamp_ntz"))
    staged = staging.stage_invoice_lines(new).withColumn("row_id", F.col("row_id") + progress.staged_lines)
    seen = store.read("invoice_lines_clean")
    clean = quality.clean_lines(quality.label_cleaning_steps(staged))
    lines = store.save(upkeep.unseen_lines(clean, seen), "invoice_lines_added")

    before = {name: store.read(name) for name in upkeep.TABLE_KEYS}
    changes = {name: store.save(df, f"{name}_changes") for name, df in upkeep.table_changes(before, lines).items()}
    after = {name: store.save(upkeep.with_changes(before[name], changes[name], keys), name) for name, keys in upkeep.TABLE_KEYS.items()}
    _save_constraint_report(after, store)
    store.save(seen.unionByName(lines), "invoice_lines_clean")
    loaded = _load_progress(new, progress.staged_lines)
    store.save(loaded.withColumn("loaded_until", F.coalesce("loaded_until", F.lit(progress.loaded_until).cast("timestamp_ntz"))), "load_progress")

    rows = []
    for name, changed in changes.items():
        counts = changed.agg(F.count_if("added").alias("added"), F.count_if(~F.col("added")).alias("changed")).first()
        rows.append((name, before[name].count(), counts.added, counts.changed, after[name].count()))
    return raw.sparkSession.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_added bigint, rows_changed bigint, rows_after bigint"
    )


def predict_customer_churn(orders: DataFrame, items: DataFrame, store: TableStore, horizon: int = prediction.HORIZON) -> DataFrame:
    """Learn who stops ordering, save the model, and score all customers as of ``horizon`` days before the data ends.

    Returns ``customer_id, churn_probability, churned``; the last column is what happened in
    those days and has no part in the others.
    """
    end = orders.agg(F.to_date(F.max("order_date"))).first()[0] or dt.date(1970, 1, 1) + dt.timedelta(days=2 * horizon)
    as_of = end - dt.timedelta(days=horizon)
    model = prediction.fit_churn_model(orders, items, as_of, horizon)
    model.write().save(store.path("churn_model"))
    scored = prediction.score_churn(model, prediction.customer_features(orders, items, as_of))
    result = prediction.with_outcome(scored, orders, as_of).select("customer_id", "churn_probability", "churned")
    return store.save(result, "churn_scores")


def enforce_constraints(tables: StoreTables, store: TableStore) -> DataFrame:
    """Write the store tables without the rows that break a key, and those rows with the reason.

    Returns ``table_name, row_key, reason, row_count`` of the rows set aside.
    """
    judged = constraints.judge_rows(tables.customers, tables.products, tables.orders, tables.items)
    kept, counts = {}, []
    for name, df in judged.items():
        rows = store.save(df, f"{name}_judged")
        kept[name] = store.save(rows.filter("reason is null").drop("reason"), f"{name}_kept")
        removed = store.save(rows.filter("reason is not null"), f"{name}_quarantine")
        key = F.col(constraints.PRIMARY_KEYS[name]).cast("string").alias("row_key")
        counts.append(removed.groupBy(F.lit(name).alias("table_name"), key, "reason").agg(F.count("*").alias("row_count")))
    store.save(quality.check_constraints(kept["customers"], kept["products"], kept["orders"], kept["order_items"]), "kept_constraint_report")
    return reduce(DataFrame.unionByName, counts)


def recommend_products(tables: StoreTables, store: TableStore, n: int = 5) -> DataFrame:
    """Find products bought together, and write up to ``n`` recommendations for every customer."""
    together = store.save(baskets.products_bought_together(tables.items), "products_bought_together")
    return store.save(baskets.recommend_products(tables.orders, tables.items, together, n), "recommendations")


def forecast_product_demand(tables: StoreTables, store: TableStore, first_month: dt.date | None = None) -> DataFrame:
    """Write the demand forecast of every product."""
    return store.save(demand.forecast_product_demand(tables.orders, tables.items, first_month), "demand_forecast")


def retention_campaigns(tables: StoreTables, store: TableStore) -> DataFrame:
    """Write the customer lists of the five retention campaigns, one folder each, with what each customer is worth."""
    o, i, p = tables.orders, tables.items, tables.products
    tiers = store.save(churn.customer_value_tiers(o, i), "customer_value_tiers")
    scores = rfm.rfm_scores(rfm.rfm_metrics(o, i), recent_is_best=True)
    lists = {
        "second_purchase": churn.second_purchase_targets(o),
        "early_warning": churn.early_warning_customers(o),
        "vip": tiers.filter(F.col("customer_value_segment") == churn.VALUE_TIERS[-1]),
        "win_back": rfm.rfm_segments(scores).filter("rfm_segment = 'At Risk'"),
        "onboarding": churn.first_purchase_risk(p, o, i),
    }
    members = reduce(DataFrame.unionByName, (df.select("customer_id", F.lit(name).alias("campaign")) for name, df in lists.items()))
    known = churn.customer_churn_status(o).select("customer_id", "last_order_date")
    worth = members.join(known, "customer_id", "left").join(tiers.select("customer_id", "customer_revenue"), "customer_id", "left")
    columns = ("customer_id", "campaign", "last_order_date", "customer_revenue")
    return store.save(worth.select(*columns), "retention_campaigns", partition_by=["campaign"]).select(*columns)


def export_invoice_lines_csv(staged: DataFrame, store: TableStore) -> DataFrame:
    """Write all staged lines that have a customer as headed CSV files; returns the rows read back from them."""
    lines = quality.drop_guest_rows(staged).drop("row_id")
    return store.export_csv(lines, "invoice_lines_export")


def churn_reports_bundle(tables: StoreTables, store: TableStore, inactive_days: int = 90) -> DataFrame:
    """Compute and write every churn, value, RFM, cohort and product-churn result.

    Returns ``report, row_count`` for each written table.
    """
    o, i, c, p = tables.orders, tables.items, tables.customers, tables.products
    activity = cohorts.cohort_activity(o)
    retention = store.save(cohorts.cohort_retention(activity), "cohort_retention")
    metrics = rfm.rfm_metrics(o, i)
    segments = store.save(rfm.rfm_segments(rfm.rfm_scores(metrics)), "rfm_segments")
    summary = store.save(rfm.rfm_summary(segments), "rfm_summary")
    by_orders = store.save(churn.churn_by_order_count(o, inactive_days=inactive_days), "churn_by_order_count")
    churned_revenue = store.save(
        churn.churned_customer_revenue(o, i, inactive_days=inactive_days), "churned_customer_revenue"
    )
    product_rows = store.save(churn.product_churn(p, o, i, inactive_days=inactive_days), "product_churn")
    outputs = {
        "customer_churn_status": churn.customer_churn_status(o, inactive_days),
        "churn_rate": churn.churn_rate(c, o, inactive_days),
        "customers_without_orders": churn.customers_without_orders(c, o),
        "repeat_purchase_rate": churn.repeat_purchase_rate(c, o),
        "purchase_intervals": churn.purchase_intervals(o),
        "customer_cadence": churn.customer_cadence(o),
        "cadence_segments": churn.cadence_segments(o),
        "average_purchase_interval": churn.average_purchase_interval(o),
        "churn_segment_ranking": churn.churn_segment_ranking(by_orders),
        "customer_value_tiers": churn.customer_value_tiers(o, i),
        "churn_by_value": churn.churn_by_value(o, i, inactive_days),
        "churned_revenue_segments": churn.churned_revenue_segments(churned_revenue),
        "churned_revenue_histogram": reports.churned_revenue_histogram(churned_revenue),
        "top_churn_products": churn.top_churn_products(product_rows),
        "rfm_revenue_share": rfm.rfm_revenue_share(summary),
        "cohort_activity": activity,
        "cohort_matrix": cohorts.cohort_matrix(retention),
        "first_month_attrition": cohorts.first_month_attrition(retention),
        "early_warning_customers": churn.early_warning_customers(o),
        "second_purchase_targets": churn.second_purchase_targets(o, inactive_days),
    }
    written = {
        "cohort_retention": retention,
        "rfm_segments": segments,
        "rfm_summary": summary,
        "churn_by_order_count": by_orders,
        "churned_customer_revenue": churned_revenue,
        "product_churn": product_rows,
    }
    for name, df in outputs.items():
        written[name] = store.save(df, name)
    counts = [(name, df.count()) for name, df in sorted(written.items())]
    return _summary(o.sparkSession, counts, "report")


def sales_exploration_report(tables: StoreTables, store: TableStore) -> DataFrame:
    """Write the sales exploration results as headed CSV reports; returns ``report, row_count``."""
    o, i, c, p = tables.orders, tables.items, tables.customers, tables.products
    monthly = store.save(sales.monthly_sales(o, i), "monthly_sales")
    values = store.save(sales.order_values(i), "order_values")
    countries = store.save(sales.country_revenue(c, o, i), "country_revenue")
    distribution = sales.order_count_distribution(c, o)
    month_order = [F.to_date(F.concat(F.lit("01-"), F.col("order_month")), "dd-MM-yyyy")]
    results: dict[str, tuple[DataFrame, list | None]] = {
        "table_counts": (sales.table_counts(c, o, p, i), None),
        "total_revenue": (sales.total_revenue(i), None),
        "monthly_sales": (monthly, month_order),
        "monthly_trend": (reports.monthly_trend(monthly), month_order),
        "monthly_seasonality": (reports.monthly_seasonality(monthly), month_order),
        "order_count_distribution": (distribution, None),
        "order_count_long": (reports.order_count_long(distribution), None),
        "top_customers": (sales.top_customers(o, i), [F.col("total_customer_revenue").desc_nulls_last(), "customer_id"]),
        "lowest_revenue_products": (sales.lowest_revenue_products(p, i), None),
        "top_products_by_quantity": (sales.top_products_by_quantity(p, i), None),
        "top_products_by_revenue": (sales.top_products_by_revenue(p, i), ["position"]),
        "order_value_stats": (sales.order_value_stats(o, i), None),
        "order_value_segments": (sales.order_value_segments(i), None),
        "order_value_outliers": (reports.order_value_outliers(values), None),
        "order_value_histogram": (reports.order_value_histogram(values), ["bin"]),
        "country_revenue": (countries, [F.col("country_revenue").desc_nulls_last(), "country"]),
        "top_country_share": (reports.top_country_share(countries), None),
        "average_basket_size": (sales.average_basket_size(i), None),
        "basket_size_distribution": (sales.basket_size_distribution(i), None),
        "large_orders": (sales.large_orders(i), [F.col("items_in_order").desc(), "order_id"]),
    }
    counts = []
    spark = o.sparkSession
    for name, (df, order) in results.items():
        path = store.save_csv(df, name, order)
        counts.append((name, read_csv(spark, path).count()))
    return _summary(o.sparkSession, counts, "report")
