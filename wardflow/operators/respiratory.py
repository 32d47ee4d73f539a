"""Repair of the sparse respiratory state log.

Charting leaves the device or mode empty, duplicates timestamps and only
records settings when they change.  The passes below infer missing devices,
resolve collisions, add hourly marker rows, number nested device/mode
episodes and fill settings inside the finest episode.  Tests of neighbours,
episodes and fills each take one pass over each stay in order (see
:mod:`wardflow.operators.ordered`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import rules
from ..functions.timecols import MICROS_PER_HOUR, utc_hour_floor
from . import clean, ordered, scan
from .scan import CHUNK

ID = "hospitalization_id"
LABELS = ["device_category", "device_name", "mode_category", "mode_name"]
FILL_SETTINGS = [
    "fio2_set", "lpm_set", "peep_set", "tidal_volume_set", "pressure_support_set",
    "resp_rate_set", "resp_rate_obs", "peak_inspiratory_pressure_set",
]
# Columns whose all-null rows carry nothing.
CHARTED = LABELS + ["tracheostomy"] + FILL_SETTINGS
# Row order within a stay for neighbour tests: time, device (nulls last),
# name (nulls last), then every other column so ties are deterministic.
ROW_ORDER = [
    "recorded_dttm",
    ("device_category", "nulls_last"),
    ("device_name", "nulls_last"),
    ("mode_category", "nulls_last"),
    ("mode_name", "nulls_last"),
    ("tracheostomy", "nulls_last"),
    *[(c, "nulls_last") for c in clean.RESP_SETTINGS],
]
# Order of the repaired log: time, charted rows before the hour marker.
LOG_ORDER = ["recorded_dttm", "is_scaffold"]


def _is(c: str, value: str) -> Column:
    return F.coalesce(F.col(c) == value, F.lit(False))


def _contains(c: str, s: str) -> Column:
    return F.coalesce(F.col(c).contains(s), F.lit(False))


def modal_labels(resp: DataFrame) -> DataFrame:
    """Most frequent device name for IMV and NIPPV rows and mode name for
    assist control-volume control (ties: smallest name; null when absent)."""
    pairs = F.array(
        F.when(_is("device_category", "imv") & F.col("device_name").isNotNull(),
               F.struct(F.lit("imv_device_name").alias("label"), F.col("device_name").alias("value"))),
        F.when(_is("device_category", "nippv") & F.col("device_name").isNotNull(),
               F.struct(F.lit("nippv_device_name").alias("label"), F.col("device_name").alias("value"))),
        F.when(_is("mode_category", rules.ACVC) & F.col("mode_name").isNotNull(),
               F.struct(F.lit("cmv_mode_name").alias("label"), F.col("mode_name").alias("value"))),
    )
    counts = (
        resp.select(F.explode(pairs).alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy(F.col("p.label").alias("label"), F.col("p.value").alias("value"))
        .agg(F.count("*").alias("n_rows"))
    )
    best = counts.groupBy("label").agg(
        F.min_by(F.struct("value", "n_rows"), F.struct((-F.col("n_rows")).alias("c"), F.col("value").alias("v"))).alias("b")
    )
    names = resp.sparkSession.createDataFrame(
        [("imv_device_name",), ("nippv_device_name",), ("cmv_mode_name",)], "label string"
    )
    return names.join(best, "label", "left").select(
        "label", F.col("b.value").alias("value"), F.coalesce(F.col("b.n_rows"), F.lit(0)).alias("n_rows")
    )


CHUNK_HOURS = 24.0


def chunked(df: DataFrame, hours: float | None = None) -> DataFrame:
    """Add the time chunk of ``recorded_dttm`` (``CHUNK_HOURS`` wide) unless present."""
    return df if CHUNK in df.columns else scan.add_chunk(df, "recorded_dttm", hours or CHUNK_HOURS)


def _known(test: pa.Array) -> np.ndarray:
    """A test's results, false where a value is missing."""
    return test.fill_null(False).to_numpy(zero_copy_only=False)


def _device_beside(log: dict, new_stay: np.ndarray, value: str) -> tuple[np.ndarray, np.ndarray]:
    """Where the stay's previous row, and where its next row, has the device category ``value``."""
    found = _known(pc.equal(log["device_category"], value))
    before, after = np.zeros_like(found), np.zeros_like(found)
    before[1:] = found[:-1] & ~new_stay[1:]
    after[:-1] = found[1:] & ~new_stay[1:]
    return before, after


def _order_again(log: dict, new_stay: np.ndarray, changed: np.ndarray) -> None:
    """Put rows charted at the same time back into row order after some of them changed."""
    group = np.cumsum(new_stay | ordered.changes(log["recorded_dttm"])) - 1
    touched = np.zeros(len(group), dtype=bool)
    touched[group[changed]] = True
    rows = np.flatnonzero((touched[: group[-1] + 1] & (np.bincount(group) > 1))[group])
    if len(rows):
        labels = [name for name, _ in ROW_ORDER[1:]]
        ties = pa.table({"_group": group[rows], **{c: log[c].take(pa.array(rows)) for c in labels}})
        order = np.arange(len(group))
        order[rows] = rows[pc.sort_indices(ties, [(c, "ascending") for c in ("_group", *labels)], null_placement="at_end").to_numpy()]
        log.update({c: values.take(pa.array(order)) for c, values in log.items()})


def _infer_from_neighbours(log: dict, new_stay: np.ndarray) -> None:
    def above(c: str, x: float) -> np.ndarray:
        return _known(pc.greater(log[c], x))

    def missing_beside(value: str) -> np.ndarray:
        before, after = _device_beside(log, new_stay, value)
        return _known(log["device_category"].is_null()) & (before | after)

    def put(rows: np.ndarray, **labels) -> None:
        log.update({c: pc.if_else(pa.array(rows), value, log[c]) for c, value in labels.items()})

    # b) between IMV rows with full ventilator settings
    rows = missing_beside("imv") & above("peep_set", 1) & above("resp_rate_set", 1) & above("tidal_volume_set", 1)
    put(rows, device_category="imv", device_name=log["imv_device_name"])
    _order_again(log, new_stay, rows)
    # c) next to NIPPV rows with inspiratory and support pressures
    rows = missing_beside("nippv") & above("peak_inspiratory_pressure_set", 1) & above("pressure_support_set", 1)
    put(rows, device_category="nippv", device_name=pc.coalesce(log["device_name"], log["nippv_device_name"]))
    _order_again(log, new_stay, rows)
    # d) back to IMV: not a trach device, volume and rate set
    trach = _known(pc.match_substring(log["device_name"], "trach"))
    rows = missing_beside("imv") & ~trach & above("tidal_volume_set", 0) & above("resp_rate_set", 0)
    put(rows, device_category="imv", device_name=log["imv_device_name"])
    put(rows & _known(log["mode_category"].is_null()), mode_category=rules.ACVC, mode_name=log["cmv_mode_name"])


MODAL_LABELS = ["imv_device_name", "nippv_device_name", "cmv_mode_name"]


def infer_device(resp: DataFrame, labels: DataFrame) -> DataFrame:
    """Four ordered passes that fill a null device from the mode, the neighbouring
    rows and the settings; neighbours are looked up again before each pass."""
    cat, name = F.col("device_category"), F.col("device_name")
    modal = labels.agg(*[F.max(F.when(F.col("label") == n, F.col("value"))).alias(n) for n in MODAL_LABELS])
    df = resp.crossJoin(F.broadcast(modal))

    # a) ventilator modes on rows without any device label; IMV rows lacking a name
    a = cat.isNull() & name.isNull() & F.coalesce(
        F.col("mode_category").rlike("assist control-volume control|simv|pressure control"), F.lit(False)
    )
    df = df.withColumn("device_category", F.when(a, F.lit("imv")).otherwise(cat))
    df = df.withColumn("device_name", F.when(_is("device_category", "imv") & name.isNull(), F.col("imv_device_name")).otherwise(name))
    return ordered.by_entity(df, ID, ROW_ORDER, _infer_from_neighbours).drop(*MODAL_LABELS)


def resolve_collisions(resp: DataFrame) -> DataFrame:
    """At a (stay, time) charted more than once drop NIPPV rows, recount, then
    drop rows without a device.  This can remove every row at that time."""
    w = Window.partitionBy(ID, CHUNK, "recorded_dttm")
    df = chunked(resp).withColumn("_n", F.count("*").over(w)).where(~((F.col("_n") > 1) & _is("device_category", "nippv")))
    df = df.withColumn("_n", F.count("*").over(w)).where(~((F.col("_n") > 1) & F.col("device_category").isNull()))
    return df.drop("_n")


def _mark_kept(log: dict, new_stay: np.ndarray) -> None:
    collar_next = _device_beside(log, new_stay, "trach collar")[1]
    mask_before = _device_beside(log, new_stay, "nippv")[0]
    lone = _known(pc.equal(log["device_category"], "nippv")) & collar_next & ~mask_before
    charted = np.logical_or.reduce([_known(log[c].is_valid()) for c in CHARTED])
    kept = np.flatnonzero(charted & ~lone)
    time = np.cumsum(new_stay | ordered.changes(log["recorded_dttm"]))[kept]
    first = np.zeros(len(new_stay), dtype=bool)
    first[kept[np.diff(time, prepend=0) > 0]] = True
    log["_kept"] = pa.array(first)


def drop_artifacts(resp: DataFrame) -> DataFrame:
    """Drop a lone NIPPV row before a trach collar, rows with nothing charted,
    and keep the first row per (stay, time) in row order."""
    return ordered.by_entity(resp, ID, ROW_ORDER, _mark_kept, {"_kept": T.BooleanType()}).where("_kept").drop("_kept")


def hour_markers(raw: DataFrame, like: DataFrame) -> DataFrame:
    """One empty marker row at HH:59:59 for every UTC hour spanned by each
    stay's rows, with the columns of ``like`` (all null but id, time and flag)."""
    span = raw.groupBy(ID).agg(utc_hour_floor(F.min("recorded_dttm")).alias("_a"), utc_hour_floor(F.max("recorded_dttm")).alias("_b"))
    n = ((F.unix_micros("_b") - F.unix_micros("_a")) / F.lit(MICROS_PER_HOUR)).cast("long")
    hours = span.select(ID, "_a", F.explode(F.sequence(F.lit(0).cast("long"), n)).alias("_k"))
    marker_ts = F.timestamp_micros(F.unix_micros("_a") + F.col("_k") * F.lit(MICROS_PER_HOUR) + F.lit((59 * 60 + 59) * 1_000_000))
    out = hours.select(ID, marker_ts.alias("recorded_dttm"), F.lit(True).alias("is_scaffold"))
    return out.select(
        *[F.col(f.name) if f.name in out.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema.fields]
    )


def add_hour_markers(cleaned: DataFrame, raw: DataFrame) -> DataFrame:
    """Cleaned rows (``is_scaffold`` false) plus the hourly markers of the raw log."""
    charted = cleaned.withColumn("is_scaffold", F.lit(False))
    if CHUNK in charted.columns:
        charted = charted.drop(CHUNK)
    return charted.unionByName(hour_markers(raw, charted))


EPISODE_IDS = ["device_cat_id", "device_id", "mode_cat_id", "mode_name_id"]


def _number_episodes(log: dict, new_stay: np.ndarray) -> None:
    stay = ordered.run_starts(new_stay)

    def differs(label: str) -> np.ndarray:
        """Rows whose label is another than before; null is read as 'missing'."""
        return new_stay | ordered.changes(log[label].fill_null("missing"))

    log["device_category"] = ordered.fill(log["device_category"], stay)
    device_category = differs("device_category")
    log["device_name"] = ordered.fill_both(log["device_name"], device_category)
    device = differs("device_name")
    log["mode_category"] = ordered.fill_both(log["mode_category"], device)
    mode_category = device | differs("mode_category")
    log["mode_name"] = ordered.fill_both(log["mode_name"], mode_category)
    episodes = [device_category, device, mode_category, mode_category | differs("mode_name")]
    log.update({name: ordered.run_numbers(new, stay) for name, new in zip(EPISODE_IDS, episodes)})


def nested_episodes(log: DataFrame) -> DataFrame:
    """Fill labels into nested runs and number them: device category, device
    name, mode category, mode name.  Ids start at 1 per stay."""
    return ordered.by_entity(log, ID, LOG_ORDER, _number_episodes, {name: T.IntegerType() for name in EPISODE_IDS})


def apply_setting_rules(df: DataFrame) -> DataFrame:
    """Room-air FiO2 default and blanking of meaningless tidal volumes."""
    psv = "pressure support/cpap"
    blank_tv = (_is("mode_category", psv) & F.col("pressure_support_set").isNotNull()) | (
        _contains("device_name", "trach") & (_is("mode_category", psv) | F.col("mode_category").isNull())
    )
    return df.withColumns(
        {
            "fio2_set": F.when(_is("device_category", "room air") & F.col("fio2_set").isNull(), F.lit(0.21)).otherwise(F.col("fio2_set")),
            "tidal_volume_set": F.when(blank_tv, F.lit(None).cast("double")).otherwise(F.col("tidal_volume_set")),
        }
    )


def _fill_episodes(log: dict, new_stay: np.ndarray) -> None:
    collar = pc.equal(log["device_category"], "trach collar").fill_null(False).to_numpy(zero_copy_only=False)
    segment = new_stay | collar | ordered.changes(log["mode_name_id"])
    log.update({c: ordered.fill_both(log[c], segment) for c in FILL_SETTINGS})
    log["tracheostomy"] = ordered.fill(log["tracheostomy"], ordered.run_starts(new_stay))


def fill_settings(df: DataFrame) -> DataFrame:
    """Down-up fill of the settings inside each finest episode, restarting at
    every trach-collar row; tracheostomy carried forward per stay."""
    # Charted rows are unique per (stay, time) and markers per hour, so no
    # exact repeats remain and no de-duplication shuffle is needed.
    return ordered.by_entity(df, ID, LOG_ORDER, _fill_episodes).withColumn(
        "mode_category",
        F.when(F.col("mode_category").isNull() & _contains("device_name", "t-piece"), F.lit("blow by")).otherwise(F.col("mode_category")),
    )


def prepare(resp: DataFrame) -> DataFrame:
    """Lower-case labels, clean numbers and rescale percent FiO2."""
    return clean.rescale_fio2(clean.normalize_types(resp))


def repaired(episodes: DataFrame, id_map: DataFrame | None = None) -> DataFrame:
    """The finished log from its numbered episodes: settings filled and bounded, FiO2
    imputed from the flow, ``on_vent`` and, with an ``id_map``, ``encounter_block``."""
    log = fill_settings(apply_setting_rules(episodes))
    log = clean.impute_fio2_from_flow(clean.null_outliers(log))
    log = log.withColumn("on_vent", _is("device_category", "imv").cast("int"))
    if id_map is not None:
        log = log.join(id_map.select(ID, "encounter_block"), ID, "inner")
    return log


def repair_log(raw: DataFrame, id_map: DataFrame | None = None) -> DataFrame:
    """The respiratory log repaired end to end (see the module docstring).

    ``raw`` are the respiratory rows of the stays to repair; they also define
    the population for the FiO2 rescaling and the modal labels.  Output has one
    charted row per (stay, time) plus hourly markers.
    """
    prepared = prepare(raw)
    cleaned = drop_artifacts(resolve_collisions(infer_device(prepared, modal_labels(prepared))))
    return repaired(nested_episodes(add_hour_markers(cleaned, raw)), id_map)
