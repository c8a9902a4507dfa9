from datetime import datetime, timezone

from tarmac.plans import ledger, quality, reports
from tarmac.schemas import AIRPORT_SCHEMA, ENVELOPE_SCHEMA, LEDGER_SCHEMA, QUALITY_REPORT_SCHEMA

T0 = datetime(2026, 4, 2, tzinfo=timezone.utc)


def at(hour):
    return datetime(2026, 4, 2, hour, tzinfo=timezone.utc)


def test_fold_ledger(spark):
    rows = [
        # retried run: failed after completing; counts of the completion stay
        ("r1", "a1", "pending", at(1), 10, None, None, None, None, None),
        ("r1", "a1", "completed", at(2), 10, 10, 8, 1, 1, None),
        ("r1", "a2", "pending", at(3), 10, None, None, None, None, None),
        ("r1", "a2", "failed", at(4), 10, None, None, None, None, "boom " * 400),
        # tie on time: completed wins over pending
        ("r2", "b1", "pending", at(5), 3, None, None, None, None, None),
        ("r2", "b1", "completed", at(5), 3, 3, 3, 0, 0, None),
        ("r3", "c1", "pending", at(6), 4, None, None, None, None, None),
    ]
    runs = {r["run_id"]: r for r in ledger.fold_ledger(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()}
    assert runs["r1"]["status"] == "failed" and len(runs["r1"]["error"]) == 1000
    assert runs["r1"]["valid_count"] == 8 and runs["r1"]["transformed_at"] == at(2).replace(tzinfo=None)
    assert runs["r1"]["created_at"] == at(1).replace(tzinfo=None)
    assert runs["r2"]["status"] == "completed" and runs["r2"]["error"] is None
    assert runs["r3"]["status"] == "pending" and runs["r3"]["raw_count"] == 0
    assert runs["r3"]["transformed_at"] is None
    folded = ledger.fold_ledger(spark.createDataFrame(rows, LEDGER_SCHEMA))
    assert [r["run_id"] for r in ledger.recent_runs(folded, 2).collect()] == ["r3", "r2"]
    assert ledger.latest_completed_run(folded).collect()[0]["run_id"] == "r2"
    assert ledger.select_run(folded, "r1").collect()[0]["chosen"] is True
    assert ledger.select_run(folded, "nope").collect()[0]["run_id"] == "r3"


def test_pass_rate_rounds_half_up(spark):
    report = [(i, "v1", "r1", f"t{i}", i < 7, "ok", T0) for i in range(8)]  # 7 of 8 pass -> 87.5%
    report += [(20 + i, "v2", "r2", f"t{i}", i < 1, "ok", T0) for i in range(3)]
    frame = spark.createDataFrame(report, QUALITY_REPORT_SCHEMA)
    runs = spark.createDataFrame([("r1",), ("r2",), ("r3",)], "run_id string")
    out = {r["run_id"]: r for r in quality.quality_pass_rate(runs, quality.latest_validation(frame)).collect()}
    assert (out["r1"]["percent"], out["r1"]["verdict"]) == (88, "exceptions")
    assert out["r2"]["percent"] == 33
    assert (out["r3"]["total"], out["r3"]["percent"], out["r3"]["verdict"]) == (0, 0, "awaiting")


def test_record_quality_keeps_and_assigns_ids(spark):
    stored = spark.createDataFrame(
        [(5, "v1", "r1", "a", False, "bad", T0), (9, "v1", "r1", "b", True, "ok", T0)],
        QUALITY_REPORT_SCHEMA,
    )
    results = spark.createDataFrame(
        [("v1", "r1", "a", True, "x" * 9000), ("v1", "r1", "c", False, "new")],
        "validation_id string, run_id string, test_name string, passed boolean, details string",
    )
    out = {r["test_name"]: r for r in quality.record_quality(stored, results, at(9)).collect()}
    assert out["a"]["report_id"] == 5 and out["a"]["passed"] is True
    assert len(out["a"]["details"]) == 8000
    assert out["b"]["checked_at"] == T0.replace(tzinfo=None)
    assert out["c"]["report_id"] == 10


def _lake(spark, payloads):
    rows = [
        (f"k{i}", p, None, "t", 0, i, 0, T0, T0.date()) for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_browse_is_strict(spark):
    payloads = [
        '{"run_id": "r", "event_type": "gate_change", "delay_min": 5, "gate": " B1 "}',
        '{"gate": "x"}   ',
        "{'gate': 'x'}",
        '{"gate": "x"} junk',
        '{"gate": "x", "gate": "y"}',
        '[{"gate": "x"}]',
        "5",
        None,
        '{"gate": "x"},{"gate": "y"}',
    ]
    got = {r["raw_key"]: r for r in reports.browse_raw_events(_lake(spark, payloads)).collect()}
    assert sorted(got) == ["k0", "k1", "k4"]
    assert got["k0"]["delay_min"] == "5" and got["k0"]["gate"] == " B1 "
    assert got["k4"]["gate"] == "y"


def test_timeline_labels_and_order(spark):
    def doc(eid, kind, ts, **extra):
        import json

        return json.dumps({"flight_id": "F1", "event_id": eid, "event_type": kind, "timestamp": ts, **extra})

    payloads = [
        doc("e1", "flight_scheduled", "2026-04-02T10:00:00Z"),
        doc("e2", "gate_change", "2026-04-02T09:00:00+00:00", gate="B7"),
        doc("e3", "flight_delay", "2026-04-02T11:00:00Z", delay_min="0"),
        doc("e4", "flight_delay", "not a time", delay_min=15),
        doc("e5", "passenger_checkin", "2026-04-02T10:30:00Z", pax_id="F1-P007"),
        doc("e6", "mystery", "2026-04-02T10:45:00Z"),
    ]
    rows = reports.flight_timeline(reports.browse_raw_events(_lake(spark, payloads))).collect()
    ordered = sorted(rows, key=lambda r: r["seq"])
    assert [r["event_id"] for r in ordered] == ["e2", "e1", "e5", "e6", "e3", "e4"]
    detail = {r["event_id"]: (r["label"], r["detail"]) for r in rows}
    assert detail["e2"] == ("Gate updated", "Gate B7")
    assert detail["e3"] == ("Delay reported", "Operational event")
    assert detail["e4"] == ("Delay reported", "+15 minutes")
    assert detail["e5"] == ("Passenger checked in", "Booking P007")
    assert detail["e6"] == ("mystery", "Operational event")


def test_search_and_departure_board(spark):
    flights = spark.createDataFrame(
        [("r", "F1", "QK100", "AAA", "BBB", datetime(2026, 3, 4, 9, 5, tzinfo=timezone.utc), None,
          "scheduled", None, None, None)],
        "source_run_id string, flight_id string, flight_number string, origin string, dest string, "
        "scheduled_dep timestamp, actual_dep timestamp, status string, gate string, delay_min int, "
        "delay_reason string",
    )
    airports = spark.createDataFrame(
        [("AAA", "Alpha", "Springfield", 1.0, 2.0), ("BBB", "Beta", None, None, None)], AIRPORT_SCHEMA
    )
    assert reports.search_flights(flights, airports, "SPRING").count() == 1
    assert reports.search_flights(flights, airports, "qk100 aaa").count() == 1
    assert reports.search_flights(flights, airports, "undefined").count() == 0
    assert reports.search_flights(flights, airports, "").count() == 1
    board = reports.departure_board(flights).collect()[0]
    assert (board["time_utc"], board["date_utc"], board["gate_text"], board["delay_min"]) == (
        "09:05", "Mar 4, 2026", "—", 0
    )


def test_run_health_combines_the_run_views(spark, data_dir):
    from tarmac import jobs

    tables = f"{data_dir}/sf0.01"
    health = {r["run_id"]: r for r in jobs.run_health(spark, tables).collect()}
    accounting = {r["run_id"]: r for r in jobs.run_accounting(spark, tables).collect()}
    runs = {r["run_id"]: r for r in jobs.run_ledger(spark, tables).collect()}
    rates = {r["run_id"]: r for r in jobs.quality_pass_rate(spark, tables).collect()}
    assert set(health) == set(accounting)
    for run, row in health.items():
        assert row["valid_count"] == accounting[run]["valid_count"]
        assert row["balanced"] == accounting[run]["balanced"]
        assert row["load_status"] == (runs[run]["status"] if run in runs else "never loaded")
        assert row["verdict"] == (rates[run]["verdict"] if run in rates else "awaiting")


def test_text_behind_an_object_is_not_browsed(spark):
    from tarmac.plans.reports import browse_raw_events

    fine = ['{"gate":"a","gate":"x"}', ' {"gate":"x"} \n']
    odd = ['{"gate":"x"}]', '{"gate":"x"}] junk', '{"gate":"x"}] {}', '{"gate":"x"}, {}', '{"gate":"x"}, {}]', "[]", ""]
    rows = [(str(i), i, text) for i, text in enumerate(fine + odd)]
    lake = spark.createDataFrame(rows, "raw_key string, ingested_at long, payload string")
    assert sorted((r["raw_key"], r["gate"]) for r in browse_raw_events(lake).collect()) == [("0", "x"), ("1", "x")]
