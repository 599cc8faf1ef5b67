"""Silence alerts: raised while a vessel is silent, withdrawn by late reports, the same as over the whole table."""

from __future__ import annotations

from pyspark.sql import functions as F

from nearpass.operators.filters import valid_positions
from nearpass.operators.sequence import with_neighbours
from nearpass.session import read_table
from nearpass.streaming import silence_alerts
from nearpass.streaming.silence_alerts import SilenceAlerts


def _plain(reports):
    """The rules applied to all positions at once."""
    found = valid_positions(reports).withColumn(
        "km", F.expr("2 * 6371 * asin(sqrt(pow(sin(radians(latitude - 55.225) / 2), 2) + cos(radians(latitude)) * cos(radians(55.225)) * pow(sin(radians(longitude - 14.245) / 2), 2)))")
    )
    rows = sorted(found.collect(), key=lambda r: (r.mmsi, r.epoch_s))
    latest = max(r.epoch_s for r in rows)
    out = []
    for r, after in zip(rows, [*rows[1:], None], strict=True):
        after = after if after and after.mmsi == r.mmsi else None
        if r.sog is not None and 1 <= r.sog <= 40 and r.km <= 92.6 and (after.epoch_s if after else latest) - r.epoch_s > 1800:
            out.append((r.mmsi, r.ts, r.latitude, r.longitude, r.sog, after and after.ts))
    return out


def test_alerts_equal_the_whole_table_in_any_order(spark, sf0001, tmp_path):
    pings = read_table(spark, sf0001, "pings")
    alerts = SilenceAlerts(spark, str(tmp_path))
    for number in (2, 0, 1, 1):
        alerts.handle(pings.filter(F.col("file_id") % 3 == number), number)
    assert sorted(map(tuple, alerts.alerts().collect()), key=str) == sorted(_plain(pings), key=str)


def test_a_late_report_cancels_an_alert(spark, tmp_path):
    """Made-up reports: vessel 1 is silent over midnight while vessel 2 sends on; a late report fills the gap."""
    kind = "timestamp string, mmsi long, latitude double, longitude double, sog double, cog double, type_of_mobile string, navigational_status string, name string, file_id long"

    def reports(*rows):
        return spark.createDataFrame([(t, 219000000 + m, 55.2, 14.2, 8.0, 90.0, "Class A", None, None, 1) for t, m in rows], kind)

    alerts = SilenceAlerts(spark, str(tmp_path))
    found = lambda: sorted((r.mmsi - 219000000, str(r.silent_since)[8:16], r.heard_again and str(r.heard_again)[8:16]) for r in alerts.alerts().collect())
    alerts.handle(reports(("2025-11-03 23:40:00", 1), ("2025-11-04 00:10:00", 2)), 0)
    assert found() == []  # exactly half an hour is in time
    alerts.handle(reports(("2025-11-04 00:30:00", 2)), 1)
    assert found() == [(1, "03 23:40", None)]
    alerts.handle(reports(("2025-11-04 00:50:00", 1)), 2)
    assert found() == [(1, "03 23:40", "04 00:50")]
    alerts.handle(reports(("2025-11-04 00:10:00", 1), ("2025-11-04 00:20:00", 1)), 3)
    assert found() == []


def test_positions_are_worked_out_once(spark, tmp_path, monkeypatch):
    """The search for a vessel's next report reads the positions twice, so they are stored before it. The report is made up."""
    kind = "timestamp string, mmsi long, latitude double, longitude double, sog double, cog double, type_of_mobile string, navigational_status string, name string, file_id long"
    plans = []

    def neighbours(positions, *rest, **options):
        plans.append(positions._jdf.queryExecution().executedPlan().toString())
        return with_neighbours(positions, *rest, **options)

    monkeypatch.setattr(silence_alerts, "with_neighbours", neighbours)
    report = ("2025-11-03 23:40:00", 219000001, 55.2, 14.2, 8.0, 90.0, "Class A", None, None, 1)
    SilenceAlerts(spark, str(tmp_path)).handle(spark.createDataFrame([report], kind), 0)
    assert len(plans) == 1 and "Exchange" not in plans[0] and "Scan parquet" not in plans[0]
