"""Respiratory repair: chunk borders leave no trace, and single rules on made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from wardflow.operators import respiratory
from wardflow.plans.study import Study
from wardflow.sources.tables import read_table


def test_chunk_borders_leave_no_trace(spark, sf0001, monkeypatch):
    study = Study(spark, sf0001)
    keep = ["hospitalization_id", "recorded_dttm", "is_scaffold", "device_category", "mode_category", "fio2_set", "peep_set", "tracheostomy", "on_vent"]
    rows = []
    for hours in (5.0, 1e6):  # many chunks for each stay, and one
        monkeypatch.setattr(respiratory, "CHUNK_HOURS", hours)
        rows.append(sorted(map(str, respiratory.repair_log(study.resp_vent_raw, study.vent_stays).select(keep).collect())))
    assert rows[0] and rows[0] == rows[1]


def test_settings_fill_and_room_air_gets_its_oxygen(spark, sf0001):
    schema = read_table(spark, sf0001, "respiratory_support").schema
    start = datetime(2020, 1, 1, 10, 5)

    def row(hours, **values):
        values = {"hospitalization_id": 1, "recorded_dttm": start + timedelta(hours=hours)} | values
        return tuple(values.get(c) for c in schema.names)

    vent = {"device_category": "IMV", "device_name": "ventilator", "mode_category": "assist control", "mode_name": "ac"}
    raw = spark.createDataFrame([row(0, **vent, fio2_set=0.4), row(1, **vent, peep_set=5.0), row(3, device_category="Room Air", device_name="room air")], schema)
    log = {r.recorded_dttm: r for r in respiratory.repair_log(raw).where("not is_scaffold").collect()}
    first, second, last = (log[start + timedelta(hours=h)] for h in (0, 1, 3))
    assert (first.fio2_set, first.peep_set, first.on_vent) == (0.4, 5.0, 1)
    assert (second.fio2_set, second.peep_set, second.on_vent) == (0.4, 5.0, 1)
    assert (last.fio2_set, last.peep_set, last.on_vent) == (0.21, None, 0)


def log_of(spark, rows):
    """A cleaned log from made-up rows ``(hours, values)`` of stay 1."""
    start = datetime(2020, 1, 1, 10, 5)
    numbers = [c for c in respiratory.CHARTED if c not in (*respiratory.LABELS, "tracheostomy")] + ["pressure_control_set"]
    names = ["hospitalization_id", "recorded_dttm", *respiratory.LABELS, "tracheostomy", *numbers]
    kinds = ["bigint", "timestamp", *["string"] * len(respiratory.LABELS), "int", *["double"] * len(numbers)]
    data = [tuple(({"hospitalization_id": 1, "recorded_dttm": start + timedelta(hours=h)} | values).get(c) for c in names) for h, values in rows]
    return spark.createDataFrame(data, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


LABELS = [("imv_device_name", "vent", 3), ("nippv_device_name", "mask", 2), ("cmv_mode_name", "ac/vc", 1)]
VENT, MASK = {"device_category": "imv", "device_name": "v500"}, {"device_category": "nippv", "device_name": "bipap"}


def test_commonest_labels(spark):
    cmv = "assist control-volume control"
    rows = [{"device_category": "imv", "device_name": n} for n in ("b", "a", "b", "a", None, None, None)] + [{"mode_category": cmv, "mode_name": "x"}, {"mode_category": "simv", "mode_name": "y"}]
    found = {tuple(r) for r in respiratory.modal_labels(log_of(spark, list(enumerate(rows)))).collect()}
    assert found == {("imv_device_name", "a", 2), ("nippv_device_name", None, 0), ("cmv_mode_name", "x", 1)}


def test_missing_devices_are_inferred(spark):
    full = {"peep_set": 5.0, "resp_rate_set": 14.0, "tidal_volume_set": 400.0}
    cases = {
        "mode": ([{"mode_category": "simv"}], ("imv", "vent", "simv")),
        "name only": ([{"device_category": "imv"}], ("imv", "vent", None)),
        "mode with a device name": ([{"mode_category": "simv", "device_name": "x"}], (None, "x", "simv")),
        "between ventilator rows": ([full, VENT], ("imv", "vent", None)),
        "no neighbour": ([full], (None, None, None)),
        "beside a mask": ([{"peak_inspiratory_pressure_set": 12.0, "pressure_support_set": 8.0}, MASK], ("nippv", "mask", None)),
        "beside a mask, named": ([{"peak_inspiratory_pressure_set": 12.0, "pressure_support_set": 8.0, "device_name": "own"}, MASK], ("nippv", "own", None)),
        "beside a mask at the limit": ([{"peak_inspiratory_pressure_set": 1.0, "pressure_support_set": 8.0}, MASK], (None, None, None)),
        "volume and rate": ([full | {"peep_set": 1.0}, VENT], ("imv", "vent", "assist control-volume control")),
        "volume and rate on a trach device": ([full | {"peep_set": 1.0, "device_name": "trach mask"}, VENT], (None, "trach mask", None)),
    }
    logs = [log_of(spark, list(enumerate(rows))).drop("hospitalization_id").selectExpr(f"{i}L as hospitalization_id", "*") for i, (rows, _) in enumerate(cases.values())]
    union = logs[0]
    for other in logs[1:]:
        union = union.unionByName(other)
    found = respiratory.infer_device(union, spark.createDataFrame(LABELS, "label string, value string, n_rows bigint")).collect()
    first = {r.hospitalization_id: (r.device_category, r.device_name, r.mode_category) for r in found if r.recorded_dttm.hour == 10}
    assert {name: first[i] for i, name in enumerate(cases)} == {name: expected for name, (_, expected) in cases.items()}


def test_repeated_times_lose_masks_then_rows_without_device(spark):
    bare = {"fio2_set": 0.5}
    log = log_of(spark, [(0, VENT), (0, MASK), (1, MASK), (1, MASK), (2, MASK), (2, bare), (3, VENT), (3, bare), (4, bare), (4, bare), (5, MASK), (6, bare)])
    left = sorted((r.recorded_dttm.hour - 10, r.device_category or "") for r in respiratory.resolve_collisions(log).collect())
    assert left == [(0, "imv"), (2, ""), (3, "imv"), (5, "nippv"), (6, "")]


def test_artifacts_go(spark):
    collar = {"device_category": "trach collar"}
    log = log_of(spark, [(0, MASK), (1, collar), (2, MASK), (3, MASK), (4, collar), (5, {}), (6, {"pressure_control_set": 9.0}), (7, VENT | {"device_name": "b"}), (7, VENT | {"device_name": "a"})])
    left = sorted((r.recorded_dttm.hour - 10, r.device_category, r.device_name) for r in respiratory.drop_artifacts(log).collect())
    assert left == [(1, "trach collar", None), (2, "nippv", "bipap"), (3, "nippv", "bipap"), (4, "trach collar", None), (7, "imv", "a")]


def test_hour_markers_and_nested_episodes(spark):
    ac, ps = {"mode_category": "ac", "mode_name": "ac1"}, {"mode_category": "ps"}
    log = log_of(spark, [(0, {"device_category": "imv"}), (0.5, VENT | ac), (1, ps), (1.5, MASK), (3, VENT | ps)])
    marked = respiratory.add_hour_markers(log, log)
    assert sorted(r.recorded_dttm for r in marked.where("is_scaffold").collect()) == [datetime(2020, 1, 1, 10 + h, 59, 59) for h in range(4)]
    rows = respiratory.nested_episodes(marked).orderBy("recorded_dttm").collect()
    ids = [(r.device_category, r.device_name, r.mode_category, r.device_cat_id, r.device_id, r.mode_cat_id, r.mode_name_id) for r in rows if not r.is_scaffold]
    assert ids == [("imv", "v500", "ac", 1, 1, 1, 1), ("imv", "v500", "ac", 1, 1, 1, 1), ("imv", "v500", "ps", 1, 1, 2, 2), ("nippv", "bipap", None, 2, 2, 3, 3), ("imv", "v500", "ps", 3, 3, 4, 4)]


def test_meaningless_tidal_volumes_are_blanked(spark):
    ps, tv = {"mode_category": "pressure support/cpap"}, {"tidal_volume_set": 400.0}
    rows = [ps | tv | {"pressure_support_set": 8.0}, ps | tv, tv | {"device_name": "trach"}, tv | {"device_name": "trach", "mode_category": "simv"}, tv]
    found = respiratory.apply_setting_rules(log_of(spark, list(enumerate(rows)))).orderBy("recorded_dttm").collect()
    assert [r.tidal_volume_set for r in found] == [None, 400.0, None, 400.0, 400.0]


def test_inferred_devices_change_who_is_neighbour_to_whom(spark):
    pressures = {"device_name": "a", "peak_inspiratory_pressure_set": 12.0, "pressure_support_set": 8.0}
    full = {"peep_set": 5.0, "resp_rate_set": 14.0, "tidal_volume_set": 400.0}
    log = log_of(spark, [(0, MASK), (1, pressures), (1, full), (2, VENT)])
    # The row with full settings becomes a ventilator row and so moves between the mask and the other row of its time.
    found = respiratory.infer_device(log, spark.createDataFrame(LABELS, "label string, value string, n_rows bigint"))
    assert {(r.device_category, r.device_name) for r in found.collect() if r.recorded_dttm.hour == 11} == {("imv", "vent"), (None, "a")}


def test_devices_are_inferred_in_one_shuffle_of_the_log(spark):
    found = respiratory.infer_device(log_of(spark, [(0, VENT)]), spark.createDataFrame(LABELS, "label string, value string, n_rows bigint"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
