"""Jobs that store tables beside their answer: what they store, and the laws
that models and approximate answers keep."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rentalytics.operators import audit, price_model, segments, summaries
from rentalytics.plans import inputs, report_jobs, stored_jobs


def _folder() -> str:
    return tempfile.mkdtemp(prefix="stored-") + "/out"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_holds_every_failed_row(spark, data_dir, scale):
    dst = _folder()
    report = stored_jobs.raw_data_audit(spark, f"{data_dir}/{scale}", dst).collect()
    assert len(report) == 11
    for table in ("listings", "calendar", "reviews"):
        kept = spark.read.parquet(f"{dst}/{table}")
        counts = {r.check_name: r["count"] for r in kept.groupBy("check_name").count().collect()}
        assert counts == {r.check_name: r.failed_rows for r in report
                          if r.table_name == table and r.failed_rows}
        raw = inputs.read_table(spark, f"{data_dir}/{scale}", table)
        assert kept.drop("check_name").columns == raw.columns
        assert kept.drop("check_name").subtract(raw).isEmpty()


def test_audit_of_clean_rows_reports_zeros(spark):
    root = _folder()
    tables = {"listings": ("1 id, 's' space, 't' host_is_superhost, '$1.00' price", "id long"),
              "calendar": ("1L listing_id, '2024-01-01' date, 'f' available, '$1,000.50' price", ""),
              "reviews": ("1L listing_id, 1L id, '2024-02-29' date, 1L reviewer_id, 'A' reviewer_name, "
                          "'fine' comments", "")}
    for name, (row, _) in tables.items():
        spark.sql(f"SELECT {row}").write.parquet(f"{root}/{name}.parquet")
    report = stored_jobs.raw_data_audit(spark, root).collect()
    assert len(report) == 11 and {r.failed_rows for r in report} == {0} == {r.total_rows - 1 for r in report}


def test_audited_rows_are_shuffled_once_into_tasks_of_a_fixed_size(spark, monkeypatch):
    """Counting rows before their shuffle, or shuffling them again for the
    join, would hold nearly the whole table in memory once more."""
    monkeypatch.setitem(audit.ROWS_PER_TASK, "calendar", 10)
    rows = [(i % 3 or None, f"2024-01-{i % 28 + 1:02}", "t", "$1.00") for i in range(90)] + [(1, None, None, None)] * 5
    calendar = spark.createDataFrame(rows, "listing_id long, date string, available string, price string")
    listings = spark.createDataFrame([(1, "s"), (2, None)], "id long, space string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        failed = audit.audit_calendar(calendar, listings)
        plan = failed._jdf.queryExecution().executedPlan().toString()
        got = Counter(map(tuple, failed.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2 == plan.count(", 10), REPARTITION_BY_NUM")
    want = Counter()
    for row, n in Counter(rows).items():
        want[("orphan", *row)] += n * (row[0] != 1)
        want[("repeated_row", *row)] += n - 1
        for check in ("unknown_flag", "invalid_date"):
            want[(check, *row)] += n * (row[1] is None)
    assert got == +want


@pytest.mark.parametrize("text, misread", [
    ("$85.00", False), ("$1,250.00", False), ("$0.00", False), ("$85", True), ("85.00", True),
    ("$,.00", True), ("$85.00\n", True), ("$21474836.47", False), ("$21474836.48", True), ("", True)])
def test_misread_price(spark, text, misread):
    from rentalytics.operators.audit import misread_price

    row = spark.createDataFrame([(text,)], "price string").select(misread_price().alias("m")).first()
    assert row.m is misread


@pytest.mark.parametrize("size", [1000, 200])
def test_price_quantiles_are_within_their_error(spark, sf001, size):
    """A small sketch stands for what a large one does with more rows."""
    calendar, listings = inputs.calendar(spark, sf001), inputs.listings(spark, sf001)
    answer = summaries.price_quantiles(summaries.summarise_prices(calendar, listings, size), size)
    got = {(r.level, r.property_type, r.month): r for r in answer.collect()}
    rows = (calendar.where("available AND price IS NOT NULL AND date IS NOT NULL")
            .join(listings.select(F.col("id").alias("listing_id"), "property_type"), "listing_id")
            .select("property_type", F.month("date"), "price").collect())
    groups = {}
    for kind, month, price in rows:
        for key in (("type_month", kind, month), ("type", kind, None), ("month", None, month), ("all", None, None)):
            groups.setdefault(key, []).append(price)
    assert set(groups) == set(got)
    slack = 0.01 if size == 1000 else 0.03
    for key, prices in groups.items():
        r, n = got[key], len(prices)
        assert r.nights == n and r.p10 <= r.p50 <= r.p90
        for p, q in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert q in prices
            assert sum(x < q for x in prices) <= (p + slack) * n + 1e-9
            assert sum(x <= q for x in prices) >= (p - slack) * n - 1e-9


def test_guest_summaries_beyond_their_size(spark):
    """60,000 guests in summaries that keep 16,384; one guest reviews often."""
    month = F.make_date(F.lit(2020), (F.col("id") % 6 + 1).cast("int"), F.lit(3)).cast("string")
    reviews = spark.range(120_000).select((F.col("id") * 7919 % 60_000).alias("reviewer_id"), month.alias("date"))
    reviews = reviews.union(spark.range(50_000).select(F.lit(5).cast("long"), F.lit("2020-06-09")))
    reviews = reviews.union(spark.createDataFrame([(1, "2020-13-01"), (2, None)], "reviewer_id long, date string"))
    seen, want = set(), {}
    for m in range(1, 7):
        guests = {i * 7919 % 60_000 for i in range(m - 1, 120_000, 6)} | ({5} if m == 6 else set())
        want[m] = (len(guests), len(guests & seen), len(seen | guests))
        seen |= guests
    got = {r.month.month: tuple(r)[1:] for r in
           summaries.returning_guests(summaries.summarise_guests(reviews, 14), 14).collect()}
    assert set(got) == set(want)
    for m, (guests, returning, so_far) in want.items():
        assert abs(got[m][0] - guests) <= 0.03 * guests and abs(got[m][2] - so_far) <= 0.03 * so_far
        assert abs(got[m][1] - returning) <= 0.05 * guests


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_model_halves_the_error_of_the_mean(spark, data_dir, scale):
    dst = _folder()
    predicted = stored_jobs.nightly_price_model(spark, f"{data_dir}/{scale}", dst)
    calendar = inputs.calendar(spark, f"{data_dir}/{scale}").drop("available")
    assert predicted.drop("predicted_price").exceptAll(calendar).isEmpty() and predicted.count() == calendar.count()
    assert predicted.where("predicted_price IS NULL OR isnan(predicted_price) OR predicted_price < 0").isEmpty()
    assert predicted.groupBy("listing_id", "date").agg(F.count_distinct("predicted_price").alias("n")).where("n > 1").isEmpty()
    error = spark.read.parquet(f"{dst}/held_out_error").first()
    assert error.nights > 1000 and error.model_error <= 0.5 * error.mean_error


def test_held_out_prices_change_no_prediction(spark, sf001):
    calendar = inputs.calendar(spark, sf001)
    other = calendar.withColumn("price", F.when(price_model.held_out(F.col("date")), 1).otherwise(F.col("price")))
    key = calendar.select("listing_id", "date").distinct()
    a, b = (price_model.fit(c).predict(key).withColumn("p", F.round("predicted_price", 6)) for c in (calendar, other))
    assert a.select("listing_id", "date", "p").exceptAll(b.select("listing_id", "date", "p")).isEmpty()


def test_price_model_reads_the_calendar_once(spark):
    nights = spark.range(300).selectExpr("id % 3 AS listing_id", "date_add(DATE'2024-01-01', int(id)) AS date",
                                         "true AS available", "int(100 + id % 7) AS price")
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    model = price_model.fit(nights.mapInArrow(counted, nights.schema))
    model.save(_folder())
    assert rows_read.value == 300
    assert not model.counts.is_cached


def test_price_model_of_no_and_of_free_nights(spark):
    schema = "listing_id long, date date, available boolean, price int"
    nights = spark.sql("SELECT 1L listing_id, DATE'2024-01-02' date, true available, 0 price UNION ALL "
                       "SELECT 2L, NULL, false, NULL")
    for learn in (spark.createDataFrame([], schema), nights):
        assert {r.predicted_price for r in price_model.fit(learn).predict(nights).collect()} == {0.0}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_segments_are_compact(spark, data_dir, scale):
    listings = inputs.listings(spark, f"{data_dir}/{scale}")
    found, profiles = segments.market_segments(listings)
    rows = found.join(listings.select("id", *segments.MEASURES), "id").toPandas()
    assert len(rows) == listings.count() and set(rows.segment.dropna()) == {1, 2, 3, 4, 5}
    points = rows.dropna()
    assert rows.segment.isna().sum() == len(rows) - len(points)
    x = points[list(segments.MEASURES)].astype(float)
    x = (x - x.mean()) / x.std(ddof=0)
    centres = x.groupby(points.segment).mean()
    away = ((x.to_numpy()[:, None] - centres.to_numpy()[None]) ** 2).sum(-1)
    own = away[range(len(x)), points.segment.astype(int) - 1]
    assert (own <= away.min(1) + 1e-9).mean() >= 0.99 and own.sum() <= 0.6 * (x ** 2).to_numpy().sum()
    prices = [r.average_price for r in profiles.orderBy("segment").collect()]
    assert prices == sorted(prices)


def test_segments_of_few_listings(spark):
    schema = "id long, price int, bathrooms double, number_of_reviews int"
    rows = [(1, None, 1.0, 1), (2, 5, float("nan"), 1), (3, 7, 1.0, 2), (4, 7, 1.0, 2)]
    assert {tuple(r) for r in segments.market_segments(spark.createDataFrame(rows[:2], schema))[0].collect()} == {
        (1, None), (2, None)}
    got = dict(map(tuple, segments.market_segments(spark.createDataFrame(rows, schema))[0].collect()))
    assert got == {1: None, 2: None, 3: 1, 4: 1}


def test_report_answers_equal_their_own_jobs(spark, odd):
    dst = _folder()
    first = report_jobs.market_report(spark, odd, dst).collect()
    second = report_jobs.market_report(spark, odd, dst, mode="overwrite").collect()
    assert first == second and [r.question for r in first] == list(range(1, 16))
    jobs = {name: fn for module in (report_jobs.demand_jobs, report_jobs.pricing_jobs, report_jobs.review_jobs,
                                    report_jobs.supply_jobs) for name, fn in vars(module).items()}
    for row in first:
        written, own = spark.read.parquet(f"{dst}/{row.answer}"), jobs[row.answer](spark, odd)
        assert written.dtypes == own.dtypes and written.count() == row.result_rows
        assert written.exceptAll(own).isEmpty() and own.exceptAll(written).isEmpty()


def test_prices_of_many_listings_are_not_broadcast(spark):
    """The levels are below the limit for broadcasts, their copies for hot
    listings are not."""
    path = _folder()
    season = spark.range(85).selectExpr("int(id % 12) AS month", "int(id / 12) AS weekday", "1D AS factor")
    levels = spark.range(500_000).selectExpr("id AS listing_id", "100D AS level")
    price_model.PriceModel(season, levels).save(path)
    calendar = spark.range(10**8).selectExpr("id % 500000 AS listing_id", "date_from_unix_date(int(id % 365)) AS date")
    predicted = price_model.PriceModel.load(spark, path).predict(calendar)
    plan = predicted._jdf.queryExecution().executedPlan().toString()
    # The season's few rows are the one broadcast.
    assert "SortMergeJoin" in plan and plan.count("BroadcastHashJoin") == 1
