"""Jobs over a small made-up folder, and models that must find what the data was made from."""

import datetime as dt
import json
import os

import numpy as np
import pytest

from smogcast import schemas
from smogcast.catalog import Sources
from smogcast.constants import TARGETS
from smogcast.ml.explain import explain_local_surrogate
from smogcast.ml.mlp import fit_per_series, predict
from smogcast.ml.registry import LinearModel
from smogcast.plans import jobs
from smogcast.session import require_checkpoint_dir

UTC = dt.timezone.utc


DAY = dt.datetime(2024, 3, 1, tzinfo=UTC)


def land(spark, root, name, rows):
    full = [tuple(r.get(f.name) for f in schemas.SOURCES[name]) for r in rows]
    spark.createDataFrame(full, schemas.SOURCES[name]).write.parquet(os.path.join(root, f"{name}.parquet"))


def poll(number, hour, readings, status="ok"):
    """A made-up poll of the location at +05:00, an hour after the local ``hour`` that it reports."""
    iso = f"2024-03-01T{hour:02}:00:00+05:00"
    data = {"aqi": "9", "dominentpol": "pm25", "city": {"name": "Town"}, "iaqi": {k: {"v": v} for k, v in readings.items()},
            "time": {"iso": iso, "s": iso[:19].replace("T", " "), "tz": "+05:00"}}
    return {"snapshot_id": number, "series_id": "a", "ingested_at": DAY + dt.timedelta(hours=hour - 4), "body": json.dumps({"status": status, "data": data})}


def land_station_and_history(spark, root, hours, factor):
    land(spark, root, "stations", [{"series_id": "a", "station_name": "A", "city": "Town", "country_code": "XX", "latitude": 0.0, "longitude": 0.0,
                                    "utc_offset_min": 300, "tz_label": "+05:00", "commissioned_at": DAY}])
    land(spark, root, "air_hourly", [{"series_id": "a", "timestamp": f"2024-03-01 {h:02}:00:00", "pm2_5": factor * (h - 5), "pm10": 20.0 * (h - 5),
                                      "carbon_monoxide": 1.0, "nitrogen_dioxide": 1.0, "sulphur_dioxide": 1.0, "ozone": None if h == 8 else 1.0,
                                      "loaded_at": DAY + dt.timedelta(days=factor)} for h in hours])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Six hours of one location at +05:00, two polls for later hours, and no weather or forecasts."""
    root = str(tmp_path_factory.mktemp("landed"))
    land_station_and_history(spark, root, range(6, 12), 10.0)
    land(spark, root, "snapshot_log", [poll(1, 12, {"pm25": 30, "t": 20, "h": 50}), poll(2, 13, {"pm25": 6, "o3": 1})])
    return root


def test_later_runs_add_to_the_stored_tables(spark, folder, tmp_path):
    second, out = str(tmp_path / "second"), str(tmp_path / "out")
    land_station_and_history(spark, second, (11, 12), 11.0)
    land(spark, second, "snapshot_log", [poll(2, 13, {"pm25": 99}), poll(3, 14, {"pm25": 7}), poll(4, 15, {}, "error")])
    for root in (folder, second):
        land(spark, root, "air_payloads", [])
    for root in (folder, second, second):
        polls = {r.snapshot_id: r.pm25 for r in jobs.ingest_snapshots(spark, root, out).collect()}
        hours = sorted(r.pm2_5 for r in jobs.ingest_air_payloads(spark, root, out).collect())
    assert polls == {1: 30, 2: 6, 3: 7}
    assert [r.snapshot_id for r in spark.read.parquet(f"{out}/snapshot_quarantine").collect()] == [4]
    assert hours == [10, 20, 30, 40, 50, 66, 77]


def test_a_folder_without_weather_has_empty_tables_for_it(spark, folder):
    source = Sources(spark, folder)
    for name in ("weather_payloads", "forecast_payloads"):
        table = getattr(source, name)
        assert table.isEmpty() and table.columns == schemas.SOURCES[name].fieldNames()


def test_offsets_of_source_times_are_taken_off(spark, folder):
    found = {r.snapshot_id: r.source_time_utc for r in jobs.normalize_timezone(spark, folder).collect()}
    assert found == {1: dt.datetime(2024, 3, 1, 7), 2: dt.datetime(2024, 3, 1, 8)}


def test_ratios_and_interactions(spark, folder):
    found = {r.timestamp.hour: r for r in jobs.ratio_interaction_features(spark, folder).collect()}
    # Hours 7 and 8 come from polls; gaps take the last earlier value, else the first one.
    assert [found[h].aqi_proxy for h in range(1, 9)] == [10, 20, 30, 40, 50, 60, 30, 6]
    assert [found[h].pm2_5_to_pm10_ratio for h in range(1, 9)] == pytest.approx([0.5] * 6 + [0.25, 0.05])
    assert {r.temp_humidity_interaction for r in found.values()} == {1000}


def test_exploratory_report(spark, folder):
    found = {(r.section, r.item, r.metric): (r.value, r.text) for r in jobs.eda_report(spark, folder).collect()}
    assert found["numeric_summary", "pm2_5", "mean"][0] == 35 and found["missing_values", "ozone", "nulls_before"][0] == 1
    assert found["text_summary", "city", "freq"] == (2, "Town")
    assert {(m, v[0]) for (section, item, m), v in found.items() if section == "daily_trend" and item == "pm2_5"} == {("mean", 35), ("n", 6)}
    (r,) = {v[0] for (section, item, m), v in found.items() if section == "correlation" and m == "r" and set(item.split("|")) == {"pm2_5", "pm10"}}
    assert r == pytest.approx(1)


def test_network_learns_a_plain_relation(spark):
    rnd = np.random.default_rng(1)
    x = rnd.normal(size=(2000, 2))
    y = np.stack([x[:, 0], x[:, 1], x.sum(axis=1)], axis=1)
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [("a", start + dt.timedelta(hours=i), "train" if i < 1600 else "test", *map(float, (*x[i], *y[i]))) for i in range(2000)]
    names = ", ".join(f"{c} double" for c in ["u", "v", *TARGETS])
    found = fit_per_series(spark.createDataFrame(rows, f"series_id string, timestamp timestamp, split string, {names}"), ["u", "v"]).first()
    assert (found.n_fit, found.n_holdout, found.n_test) == (1440, 160, 400)
    assert max(found.test_rmse_24h, found.test_rmse_48h, found.test_rmse_72h) < 0.25
    sizes, flat, params = found.layer_sizes, np.array(found.weights), []
    for a, b in zip(sizes, sizes[1:]):
        params += [flat[:a * b].reshape(a, b), flat[a * b:a * b + b]]
        flat = flat[a * b + b:]
    errors = predict(params, x[1600:]) - y[1600:]
    assert not len(flat) and np.sqrt((errors[:, 0] ** 2).mean()) == pytest.approx(found.test_rmse_24h)


def test_surrogate_recovers_a_linear_model(spark):
    rnd = np.random.default_rng(2)
    x, names, weights = rnd.normal(size=(900, 5)), list("abcde"), [4.0, -3.0, 2.0, 0.0, 0.0]
    x[-1] = [2, 2, -2, 2, 2]  # the newest row lies in outer quartiles
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [("s", start + dt.timedelta(hours=i), *map(float, r)) for i, r in enumerate(x)]
    model = LinearModel(1, names, {24: 7.0}, {24: list(zip(names, weights))})
    table = spark.createDataFrame(rows, "series_id string, timestamp timestamp, " + ", ".join(f"{c} double" for c in names))
    found = explain_local_surrogate(table, model, top=3).orderBy("rank").collect()
    assert [r.feature for r in found] == ["a", "b", "c"] and found[0].prediction == pytest.approx(7 + 8 - 6 - 4)
    # A feature's score is its weight times how far the mean of its quartile lies from the mean of the others.
    for r, w, j in zip(found, weights, range(3)):
        inside = x[:, j] > np.percentile(x[:, j], 75) if x[-1, j] > 0 else x[:, j] <= np.percentile(x[:, j], 25)
        assert r.explanation_score == pytest.approx(w * (x[inside, j].mean() - x[~inside, j].mean()), rel=0.1)
    assert found[0].condition.startswith("a > ") and found[2].condition.startswith("c <= ")
    assert explain_local_surrogate(table.repartition(3), model, top=3).orderBy("rank").collect() == found


def test_a_published_table_leaves_no_stages_behind(spark, folder, tmp_path):
    def stages():
        return {name for name in os.listdir(require_checkpoint_dir(spark)) if name.startswith("feature_stages")}

    before = stages()
    with jobs._table_to_publish(spark, folder, "2024-03-02 00:00:00") as table:
        table.write.parquet(str(tmp_path / "features"))
        assert len(stages() - before) == 1
    assert stages() == before
    assert spark.read.parquet(str(tmp_path / "features")).columns == table.columns
