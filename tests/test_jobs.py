"""End-to-end tests for each job, from small hand-written inputs to published tables.

All people, places and records in these tests are fictional.
"""

from datetime import date, datetime
from textwrap import dedent

import pytest
from pyspark.errors import PySparkException

from tallyworks import cli, workspace
from tallyworks.jobs import (
    airline,
    books,
    borrowers,
    calls,
    experiment,
    feed,
    games,
    gym,
    listings,
    music,
    site,
)
from tallyworks.sources import schemas
from tallyworks.sources.csv_files import read_csv, write_csv
from tallyworks.sources.stored import read_published
from tallyworks.sources.tables import load_table
from tests.comparison import assert_rows
from tests.events import make_event, minute

CALLS_CSV = """
    user_id,call_date,direction,internal,operator_id,is_missed_call,calls_count,call_duration,\
total_call_duration
    1,2019-08-09 00:00:00+03:00,in,false,7,true,1,0,30
    1,2019-08-09 00:00:00+03:00,in,false,7,true,1,0,30
    1,n/a,out,true,8,false,20,900,1000
    1,2019-08-10 00:00:00+03:00,in,false,,true,1,0,5
"""


@pytest.fixture
def file(tmp_path):
    def write(name, text):
        (tmp_path / name).write_text(dedent(text).lstrip("\n"), encoding="utf-8")
        return str(tmp_path / name)

    return write


@pytest.fixture
def parquet(table, tmp_path):
    def write(name, rows, schema):
        table(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return f"{tmp_path}/{name}.parquet"

    return write


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def published(spark, output):
    return lambda name, *columns: read_published(spark, output, name).select(
        *columns or "*"
    )


def test_unit_economics(spark, file, output, published):
    visits = """
        ,Uid,Device,Source Id,Start Ts,End Ts,Test Group
        0,01,touch,3,2019-01-05 10:00:00,,
    """
    orders = """
        ,Transaction Id,Uid,Buy Ts,Revenue,Test Group
        0,1,01,2019-01-06 10:00:00,10.5,
        1,1,01,2019-01-06 10:00:00,10.5,
        2,2,1,2019-01-07 10:00:00,1.5,
    """
    costs = ",source_id,dt,costs\n0,3,2019-01-02,8\n"
    paths = file("visits", visits), file("orders", orders), file("costs", costs)
    result = site.unit_economics_report(spark, *paths, output)
    assert_rows(result, [(date(2019, 1, 1), 0, 2, 12.0, 6.0, 4.0, 1.5)])
    assert_rows(published("source_economics"), [(3, 1, 10.5, 8.0, 8.0, 10.5)])
    assert (published("active_users").count(), published("retention").count()) == (3, 1)


def test_late_arriving_earlier_visit_updates_cohort(spark, parquet, output):
    january = datetime(2019, 1, 5)
    march = datetime(2019, 3, 5)
    recent = parquet(
        "recent", [("u", "touch", 1, march, None, None)], schemas.SITE_VISITS_SCHEMA
    )
    late = parquet(
        "late", [("u", None, 2, january, None, None)], schemas.SITE_VISITS_SCHEMA
    )
    for batch_path in (recent, late, recent):
        result = site.merge_first_seen(spark, batch_path, output)
    assert_rows(result, [("u", january, 2, None, date(2019, 1, 1), march)])


def test_first_seen_merge_writes_incrementally(spark, parquet, output):
    def merge_batch(name, user_ids, month, **options):
        rows = [
            (str(uid), None, 1, datetime(2019, month, 5), None, None)
            for uid in user_ids
        ]
        batch_path = parquet(name, rows, schemas.SITE_VISITS_SCHEMA)
        return site.merge_first_seen(spark, batch_path, output, **options)

    def count_written_rows():
        return spark.read.parquet(f"{output}/first_seen_parts/data-*").count()

    merge_batch("large", range(5_000), 3)
    merged = merge_batch("small", range(4_995, 5_005), 1)
    assert count_written_rows() == 5_010
    expected = [(date(2019, 3, 1), 4_995), (date(2019, 1, 1), 10)]
    assert_rows(merged.groupBy("cohort_month").count(), expected)
    merge_batch("none", [], 1, compact=True)
    assert_rows(site.get_first_seen_table(spark, output).parts.read(), merged.collect())


def test_integrity_audit(spark, file, output, published):
    orders = """
        transaction_id,uid,buy_ts,revenue,test_group
        1,both,2019-03-01 10:00:00,10.5,A
        1,both,2019-03-01 10:00:00,10.5,A
        2,both,2019-03-05 10:00:00,7,B
        3,prompt,2019-03-03 10:00:00,1,A
        4,other,2019-03-03 10:00:00,1,a
    """
    visits = """
        uid,device,source_id,start_ts,end_ts,test_group
        both,,,2019-03-02 09:00:00,,A
        prompt,,,2019-03-03 10:00:00,,A
        ,,,2019-03-04 09:00:00,,A
        ,,,2019-03-04 09:00:00,,A
        ,,,2019-03-06 09:00:00,,B
        prompt,,,2019-02-01 09:00:00,,
    """
    assert_rows(
        experiment.integrity_audit(spark, file("o", orders), file("v", visits), output),
        [
            ("A", 4, 1, 3, 1, 2, 2, 1, 10.5, 0, 1, date(2019, 3, 1), date(2019, 3, 4)),
            ("B", 1, 0, 1, 0, 0, 1, 1, 7.0, 1, 0, date(2019, 3, 5), date(2019, 3, 6)),
        ],
    )
    assert_rows(published("shared_users"), [("both",)])
    assert_rows(published("outside_rows"), [("orders", 0, 1), ("visits", 1, 0)])


def test_idea_priorities(spark, file, output, published):
    ideas = (
        "Hypothesis,Reach,Impact,Confidence,Efforts\nBanner,10,7,8,5\nVague,3,,2,11\n"
    )
    result = experiment.idea_priorities(spark, file("ideas", ideas), output)
    assert_rows(result, [("Banner", 11.2, 112.0, 1, 1, 0)])
    assert_rows(published("invalid_ideas", "hypothesis"), [("Vague",)])


def test_experiment_report(spark, file, output, published):
    orders = """
        transaction_id,uid,buy_ts,revenue,test_group
        1,a,2019-03-01 10:00:00,100,A
        1,a,2019-03-01 10:00:00,100,A
        2,b,2019-03-02 10:00:00,150,B
        3,rich,2019-03-03 10:00:00,29850,B
    """
    visits = (
        "uid,device,source_id,start_ts,end_ts,test_group\nc,,,2019-03-01 09:00:00,,C\n"
    )
    result = experiment.experiment_report(
        spark, file("o", orders), file("v", visits), output
    )
    lifts = result.filter("metric = 'order_value'").select("variant", "lift")
    assert_rows(lifts, [("raw", 149.0), ("filtered", 0.5)])
    assert_rows(published("abnormal_buyers", "uid"), [("rich",)])
    assert_rows(
        published("inputs", "input", "test_group", "repeats", "last_date"),
        [
            ("orders", "A", 1, date(2019, 3, 1)),
            ("orders", "B", 0, date(2019, 3, 3)),
            ("visits", "C", 0, date(2019, 3, 1)),
        ],
    )
    assert (published("cumulative").count(), published("percentiles").count()) == (3, 2)


def test_ingest_rerun_overwrites_previous_output(spark, file, output, published):
    for _ in range(2):
        calls.clean_ingest(spark, file("calls", CALLS_CSV), output)
    clean_calls = published("clean_calls", "operator_id", "call_date")
    assert_rows(clean_calls, [(7, datetime(2019, 8, 9)), (8, None)])
    assert_rows(published("set_aside", "stage"), [("distinct",), ("has_operator",)])


def test_operator_scorecard(spark, file, output, published):
    result = calls.operator_scorecard(spark, file("calls", CALLS_CSV), output)
    assert_rows(result.select("operator_id", "penalty"), [(7, 3), (8, 0)])
    assert_rows(published("penalties"), [(0, 1, 0.5), (3, 1, 0.5)])


def test_cli_forwards_list_options(spark, file, output, published, capsys):
    path_args = ["--calls-csv", file("calls", CALLS_CSV), "--output-dir", output]
    cli.main(
        ["calls-dashboard", *path_args, "--directions", "--internal", "true", "false"]
    )
    assert_rows(
        published("panels"),
        [("daily_rows", "false", "2019-08-09", 1), ("direction_split", "in", "all", 1)],
    )
    assert_rows(published("unreadable_dates", "call_date"), [("n/a",)])
    assert "direction_split" in capsys.readouterr().out


@pytest.mark.parametrize(
    "times",
    [
        ["--start", "2019-09-24"],
        ["--start", "yesterday", "--end", "2019-09-24"],
        ["--start", "2019-09-25", "--end", "2019-09-24"],
    ],
)
def test_cli_rejects_invalid_time_range(times):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            ["feed-refresh", "--log-parquet", "log", "--store-dir", "store", *times]
        )
    assert exc_info.value.code == 2


def test_cli_runs_query_by_name(spark, tiny_dir, output, published, capsys):
    command = ["query", "--data-dir", tiny_dir, "--output-dir", output, "--name"]
    cli.main([*command, "feed.product_funnel"])
    assert_rows(published("feed.product_funnel", "step_no"), [(1,), (2,), (3,)])

    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, "feed.load_table"])
    assert exc_info.value.code == 1
    assert "site.payback_curve" in capsys.readouterr().err


def test_failed_job_cleans_up_scratch_data(spark, file, output, tmp_path, monkeypatch):
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(workspace, "shared_folder", lambda _spark: str(shared_dir))
    with pytest.raises(PySparkException, match="calls_count"):
        calls.dashboard_panels(
            spark, file("calls", CALLS_CSV.replace(",20,", ",many,")), output
        )
    assert shared_dir.is_dir() and not list(shared_dir.glob("scratch*"))


def test_feed_jobs_share_one_store(spark, parquet, output, published):
    log = parquet(
        "log", [make_event(1, 3_600), make_event(2, 0)], schemas.FEED_LOG_SCHEMA
    )
    time_range = ("2019-09-24 01:00",) * 2
    feed.refresh_rollups(spark, log, output, *time_range)
    feed.extract_range(spark, log, output, *time_range)
    assert_rows(published("extracts", "load_no", "event_id"), [(1, 1)])
    assert_rows(
        feed.backfill_late_events(spark, log, output).select("dt"), [(minute(0),)]
    )
    panels = feed.dashboard_panels(
        spark, output, ["pets"], ["18-25"], "2019-09-24", "2019-09-25"
    )
    assert_rows(
        panels.filter("panel = 'sources'").select("label", "amount"), [("news", 2.0)]
    )


def test_backfill_reads_only_events_since_last_run(spark, parquet, output):
    def run_backfill(name, *events):
        log = parquet(name, events, schemas.FEED_LOG_SCHEMA)
        return feed.backfill_late_events(spark, log, output).select(
            "dt", "visits_after"
        )

    assert_rows(
        run_backfill("first", make_event(1, 3_600), make_event(3, 0)), [(minute(0), 1)]
    )
    # Event 2 would be late if read; event 4 is late only because of the stored high-water mark.
    assert_rows(
        run_backfill("second", make_event(2, 60), make_event(4, 120)), [(minute(2), 1)]
    )
    assert run_backfill("third").isEmpty()


def test_cli_splits_large_csv_into_partitions(
    spark, file, output, small_splits, monkeypatch
):
    def read_csv_spy(*args):
        partition_counts.append((df := read_csv(*args)).rdd.getNumPartitions())
        return df

    partition_counts = []
    csv_path = file(
        "calls", CALLS_CSV + "    2,n/a,out,true,8,false,20,900,1000\n" * 500
    )
    monkeypatch.setattr(calls, "read_csv", read_csv_spy)
    for line_breaks in ("true", "false", "detect"):
        path_args = ["--calls-csv", csv_path, "--output-dir", output]
        cli.main(["--csv-line-breaks", line_breaks, "calls-dashboard", *path_args])
    assert partition_counts[0] == 1 < partition_counts[1] == partition_counts[2]


def test_churn_models_use_same_test_set(spark, tiny_dir, tmp_path, output, published):
    members = load_table(spark, tiny_dir, "gym_members")
    write_csv(members, f"{tmp_path}/members")
    metrics = gym.churn_model_report(spark, f"{tmp_path}/members", output).collect()
    test_ids = published("logistic_predictions", "member_id").collect()
    assert_rows(published("forest_predictions", "member_id"), test_ids)
    for row in metrics:
        assert row.tp + row.fp + row.fn + row.tn == row.test_rows == len(test_ids)
        assert row.accuracy > 0.7
    assert published("left_out").count() == members.count() - members.dropna().count()


def test_games_market_report(spark, file, output, published):
    catalog = """
        Row_No,Game_Name,Platform,Year_of_Release,Genre,NA_sales,EU_sales,JP_sales,Other_sales,\
Critic_Score,User_Score,Rating
        0,"Quest, Part 2",New,2016,Action,1.5,,0,0,,tbd,teen
        1,Racer,Old,2015,Sports,9,9,9,9,80,7.5,kids
        2,Unsold,Old,2016,Sports,0,0,0,0,,,
    """
    result = games.market_report(spark, file("games", catalog), output)
    platforms = result.filter("dimension = 'platform'").select(
        "region", "label", "total_sales"
    )
    assert_rows(platforms, [("na", "New", 1.5), ("eu", "New", 0.0), ("jp", "New", 0.0)])
    assert_rows(
        published("catalogue", "user_score", "sales_total"), [(None, 1.5), (7.5, 36.0)]
    )
    assert_rows(published("genre_sales"), [("Action", 1, 1.5)])


def test_malformed_listing_lines_are_quarantined(spark, file, output, published):
    input_path = file("lines", "1,5.0\t2\t1\tX\t\n2,5\t2\t1\tX, Y\t3\n")
    result = listings.import_listings(spark, input_path, output)
    assert_rows(result.select("row_no", "status"), [(1, "ok"), (2, "broken")])
    assert_rows(published("broken_lines"), [(2, "2,5\t2\t1\tX, Y\t3")])


def test_floor_factor_covers_all_non_outlier_listings(
    spark, tiny_dir, tmp_path, output, published
):
    flats = load_table(spark, tiny_dir, "flat_listings")
    write_csv(flats, f"{tmp_path}/flats", separator="\t")
    floors = listings.price_report(spark, f"{tmp_path}/flats", output).filter(
        "factor = 'floor'"
    )
    raw_stage, *_, final_stage = (
        published("outlier_stages").orderBy("stage_no").collect()
    )
    assert sum(row.listings for row in floors.collect()) == final_stage.n_rows > 0
    assert (
        raw_stage.n_rows
        == published("listings").filter("balcony IS NOT NULL").count()
        == flats.count()
    )
    assert published("missing_values").count() == len(flats.columns)


def test_default_report(spark, file, output, published):
    applications = """
        row_no,children,days_employed,dob_years,education,education_id,family_status,\
family_status_id,gender,income_type,debt,total_income,purpose
        0,-1,-5.5,30,ШКОЛА,0,,0,F,x,1,1000000,"на
        свадьбу"
        1,0,5,30,школа,0,,0,XNA,x,1,1000000,"на
        свадьбу"
        2,0,5,40,школа,0,,0,M,x,0,24999.994,ремонт
    """
    result = borrowers.default_report(spark, file("applications", applications), output)
    assert_rows(
        result,
        [
            ("children", "0", 2, 1, 50.0),
            ("income", "1000000", 1, 1, 100.0),
            ("income", "0", 1, 0, 0.0),
            ("purpose", "свадьба", 1, 1, 100.0),
        ],
    )
    income_rates = published("ranked_rates").filter("factor = 'income'")
    assert_rows(
        income_rates.select("place", "default_rate"), [(1, "100.0%"), (2, "0.0%")]
    )
    assert_rows(published("repeats", "stage", "removed"), [("raw", 0), ("distinct", 1)])
    expected_repairs = [
        (name, 1) for name in ("children", "days_employed", "education", "gender")
    ]
    assert_rows(published("repairs").filter("repaired > 0"), expected_repairs)


def test_genres_are_normalized_after_deduplication(spark, file, output, published):
    plays = """
        ,who,song,by,style,town,clock,day
        0,u,,a,hip,X,08:00:00,Monday
        1,u,unknown,a,hip,X,08:00:00,Monday
        2,u,unknown,a,hop,X,08:00:00,Monday
        3,u,t,a,,X,08:00:00,Monday
    """
    result = music.city_taste_report(spark, file("plays", plays), output)
    assert_rows(
        result, [("X", slot, 1, "hiphop", 2) for slot in ("all", "monday_morning")]
    )
    assert_rows(
        published("nulls").filter("n_null > 0").select("stage").distinct(), [("raw",)]
    )


def test_bookstore_report(spark, parquet, tmp_path, output):
    book_rows = [
        (1, 1, "Long", 51, date(2000, 1, 2), 1),
        (2, 1, "Short", 50, date(2000, 1, 1), 2),
    ]
    base_schema = (
        "book_id int, author_id int, title string, num_pages int, publication_date date"
    )
    parquet("books", book_rows, f"{base_schema}, publisher_id int")
    parquet("authors", [(1, "Writer")], "author_id int, author string")
    parquet(
        "publishers", [(1, "Zed"), (2, "Abe")], "publisher_id int, publisher string"
    )
    parquet(
        "ratings", [(1, "reader", 4)] * 50, "book_id int, username string, rating int"
    )
    parquet(
        "reviews", [(1, "reader", "Fine.")], "book_id int, username string, text string"
    )
    assert_rows(
        books.bookstore_report(spark, str(tmp_path), output),
        [
            ("recent_books", None, 1.0),
            ("top_publisher", "Zed", 1.0),
            ("top_author", "Writer", 4.0),
            ("power_user_reviews", None, None),
        ],
    )


def test_festival_jobs(spark, file, parquet, output):
    html = "<table id=list><tr><th>Festival<tr><td>Frost</table>"
    cells = airline.festival_table(
        spark, parquet("p", [(1, html)], airline.PAGES_SCHEMA), output, "list"
    )
    assert_rows(cells, [(1, 1, "Festival", "Frost")])

    weeks = """
        week_start,ticket_amount,festival_name
        2018-07-02,10,
        2018-07-09,14,
        2018-07-16,12,Frost
    """
    result = airline.festival_demand(spark, file("weeks", weeks), output)
    assert_rows(result, [(2, 1, 12.0, 12.0, 0.0, 1.0, False)])
