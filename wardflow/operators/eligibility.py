"""Mobilisation safety rules evaluated for every panel hour.

Each component is a 0/1 column.  Tests follow "missing compares false"
semantics, with an explicit value for a missing input where the rule states
one.  Gates add the barriers (tracheostomy, paralytics, cool-off), business
hours and weekdays.  All rules are one projection over the panel: no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import is_weekday

PATEL = ["patel_map_flag", "patel_sbp_flag", "patel_pulse_flag", "patel_resp_rate_flag", "patel_spo2_flag"]
PATEL_RESP = ["patel_resp_rate_flag", "patel_spo2_flag"]
PATEL_CARDIO = ["patel_map_flag", "patel_sbp_flag", "patel_pulse_flag"]
TEAM = ["team_pulse_flag", "team_lactate_flag", "team_ne_flag", "team_fio2_flag", "team_peep_flag", "team_resp_rate_flag"]
TEAM_RESP = ["team_fio2_flag", "team_peep_flag", "team_resp_rate_flag"]
TEAM_CARDIO = ["team_pulse_flag", "team_lactate_flag", "team_ne_flag"]
RED = ["red_resp_spo2_flag", "red_map_flag", "red_high_support_flag", "red_hypertensive_flag", "red_pulse_high_flag", "red_pulse_low_flag"]
YELLOW = ["yellow_resp_spo2_flag", "yellow_fio2_flag", "yellow_resp_rate_flag", "yellow_peep_flag", "yellow_map_flag", "yellow_pulse_flag", "yellow_lactate_flag"]
YELLOW_RESP = ["yellow_resp_spo2_flag", "yellow_fio2_flag", "yellow_resp_rate_flag", "yellow_peep_flag"]
YELLOW_CARDIO = ["yellow_map_flag", "yellow_pulse_flag", "yellow_lactate_flag"]
GREEN = ["green_resp_spo2_flag", "green_resp_rate_flag", "green_fio2_flag", "green_peep_flag", "green_map_flag", "green_pulse_flag", "green_lactate_flag", "green_hr_flag"]
GREEN_RESP = ["green_resp_spo2_flag", "green_resp_rate_flag", "green_fio2_flag", "green_peep_flag"]
GREEN_CARDIO = ["green_map_flag", "green_pulse_flag", "green_lactate_flag", "green_hr_flag"]

GATES = ["gate_all_hours", "gate_business", "gate_weekday"]
PATEL_OUT = PATEL + ["patel_resp_flag", "patel_cardio_flag", "patel_flag", "patel_flag_all_hours", "patel_flag_weekday"]
TEAM_OUT = TEAM + ["team_resp_flag", "team_cardio_flag", "team_flag", "team_flag_all_hours", "team_flag_weekday"]
GREEN_OUT = GREEN + ["green_resp_flag", "green_cardio_flag"]
CONSENSUS_OUT = [
    "any_red", "no_red", "any_yellow", "any_green", "all_green", "all_green_all_hours", "all_green_weekday",
    "all_green_no_red", "all_green_no_red_all_hours", "all_green_no_red_weekday",
    "all_green_no_red_yellow", "yellow_all_green", "all_yellow_no_red_green", "any_yellow_no_red_green",
    "any_yellow_or_green_no_red", "any_yellow_or_green_no_red_all_hours", "any_yellow_or_green_no_red_weekday",
    "yellow_not_all_green", "yellow_resp_flag", "yellow_cardio_flag",
]

#: Every column that :func:`flag_panel` adds, in order.
ALL_FLAGS = [
    *GATES, *PATEL, *TEAM, *RED, *YELLOW, *GREEN,
    *[c for group, parts in ((PATEL_OUT, PATEL), (TEAM_OUT, TEAM), (GREEN_OUT, GREEN)) for c in group if c not in parts], *CONSENSUS_OUT,
]
PACKED = {f"flags_{i // 60}": ALL_FLAGS[i : i + 60] for i in range(0, len(ALL_FLAGS), 60)}


def _f(c: str) -> Column:
    return F.col(c)


def _t(cond: Column) -> Column:
    """A comparison where a missing input makes it false."""
    return F.coalesce(cond, F.lit(False))


def _all(cols) -> Column:
    out = None
    for c in cols:
        e = _f(c) == 1
        out = e if out is None else out & e
    return out


def _any(cols) -> Column:
    out = None
    for c in cols:
        e = _f(c) == 1
        out = e if out is None else out | e
    return out


def _i(b: Column) -> Column:
    return F.coalesce(b, F.lit(False)).cast("int")


def eligibility_gates(panel: DataFrame, business_hours: tuple[int, int] = (8, 16)) -> DataFrame:
    """``gate_all_hours`` (no trach, no paralytic, past the cool-off), ``gate_business``
    (and local hour in the business range) and ``gate_weekday`` (and Monday to Friday)."""
    g = (_f("hourly_trach") == 0) & (_f("paralytics_flag") == 0) & (_f("time_from_vent_adjusted") != -1)
    b = g & _f("recorded_hour").between(*business_hours)
    w = b & is_weekday("recorded_date")
    return panel.withColumns({"gate_all_hours": _i(g), "gate_business": _i(b), "gate_weekday": _i(w)})


def component_flags(panel: DataFrame) -> DataFrame:
    """Patel, TEAM, red, yellow and green components (needs the gates for the organ-system flags)."""
    # Averages are rounded to 9 places so order-dependent last bits cannot flip a threshold;
    # a column of its own has each hour rounded once for all its tests.
    panel = panel.withColumn("_map", F.round("avg_map", 9))
    amap, ne, ne6 = _f("_map"), _f("ne_calc_last"), _f("last_ne_dose_last_6_hours")
    c = {
        "patel_map_flag": _t((amap >= 65) & (amap <= 110)),
        "patel_sbp_flag": _f("max_sbp").isNull() | _t(_f("max_sbp") <= 200),
        "patel_pulse_flag": _t((_f("min_heart_rate") >= 40) & (_f("max_heart_rate") <= 130)),
        "patel_resp_rate_flag": _t((_f("min_respiratory_rate") >= 5) & (_f("max_respiratory_rate") <= 40)),
        "patel_spo2_flag": _f("min_spo2").isNull() | _t(_f("min_spo2") >= 88),
        "team_pulse_flag": _f("max_heart_rate").isNull() | _t(_f("max_heart_rate") <= 150),
        "team_lactate_flag": _f("lactate").isNull() | _t(_f("lactate") <= 4),
        "team_ne_flag": (ne.isNull() | _t(ne <= 0.2)) & ~(_t(ne > F.lit(1.25) * ne6) & _t(ne > 0.1)),
        "team_fio2_flag": _f("min_fio2_set").isNull() | _t(_f("min_fio2_set") <= 0.6),
        "team_peep_flag": _f("max_peep_set").isNull() | _t(_f("max_peep_set") <= 16),
        "team_resp_rate_flag": _f("max_respiratory_rate").isNull() | _t(_f("max_respiratory_rate") <= 45),
        "red_resp_spo2_flag": _f("min_spo2").isNull() | _t(_f("min_spo2") < 90),
        "red_map_flag": amap.isNull() | _t(amap < 65),
        "red_high_support_flag": _t(ne > 0.3),
        "red_hypertensive_flag": (_t(_f("max_sbp") > 200) | _t(amap > 110)) & _t(_f("red_meds_flag") == 1),
        "red_pulse_high_flag": _t(_f("max_heart_rate") > 150),
        "red_pulse_low_flag": _f("min_heart_rate").isNull() | _t(_f("min_heart_rate") < 40),
        "yellow_resp_spo2_flag": _f("min_spo2").isNull() | _t(_f("min_spo2") >= 90),
        "yellow_fio2_flag": _t(_f("min_fio2_set") > 0.6),
        "yellow_resp_rate_flag": _t(_f("max_respiratory_rate") > 30),
        "yellow_peep_flag": _t(_f("min_peep_set") > 10),
        "yellow_map_flag": _t(amap >= 65) & _t(ne.between(0.1, 0.3)),
        "yellow_pulse_flag": _t(_f("min_heart_rate").between(120, 150)),
        "yellow_lactate_flag": _t(_f("lactate") > 4),
        "green_resp_spo2_flag": _f("min_spo2").isNull() | _t(_f("min_spo2") >= 90),
        "green_resp_rate_flag": _f("max_respiratory_rate").isNull() | _t(_f("max_respiratory_rate") <= 30),
        "green_fio2_flag": _f("min_fio2_set").isNull() | _t(_f("min_fio2_set") <= 0.6),
        "green_peep_flag": _f("min_peep_set").isNull() | _t(_f("min_peep_set") <= 10),
        "green_map_flag": (_t(amap >= 65) & _t(ne < 0.1)) | ne.isNull(),
        "green_pulse_flag": _f("min_heart_rate").isNull() | _t(_f("min_heart_rate") < 120),
        "green_lactate_flag": _f("lactate").isNull() | _t(_f("lactate") < 4),
        "green_hr_flag": _f("min_heart_rate").isNull() | _t(_f("min_heart_rate") > 40),
    }
    return panel.withColumns({k: _i(v) for k, v in c.items()}).drop("_map")


def overall_flags(df: DataFrame) -> DataFrame:
    """Organ-system, overall and consensus flags from the components and gates."""
    G, B, W = (_f(g) == 1 for g in GATES)
    R, Y, Gy = _any(RED), _any(YELLOW), _any(GREEN)
    Ga, Ya = _all(GREEN), _all(YELLOW)
    patel, team = _all(PATEL), _all(TEAM)
    yog_nr = (Y | Gy) & ~R
    out = {
        "patel_resp_flag": _all(PATEL_RESP) & B,
        "patel_cardio_flag": _all(PATEL_CARDIO) & B,
        "patel_flag": patel & B,
        "patel_flag_all_hours": patel & G,
        "patel_flag_weekday": patel & W,
        "team_resp_flag": _all(TEAM_RESP) & B,
        "team_cardio_flag": _all(TEAM_CARDIO) & B,
        "team_flag": team & B,
        "team_flag_all_hours": team & G,
        "team_flag_weekday": team & W,
        "green_resp_flag": _all(GREEN_RESP) & B,
        "green_cardio_flag": _all(GREEN_CARDIO) & B,
        "any_red": R & G,
        "no_red": ~R & B,
        "any_yellow": Y & B,
        "any_green": Gy & B,
        "all_green": Ga & B,
        "all_green_all_hours": Ga & G,
        "all_green_weekday": Ga & W,
        "all_green_no_red": Ga & ~R & B,
        "all_green_no_red_all_hours": Ga & ~R & G,
        "all_green_no_red_weekday": Ga & ~R & W,
        "all_green_no_red_yellow": Ga & ~R & ~Y & B,
        "yellow_all_green": Ga & ~R & ~Y & B,
        "all_yellow_no_red_green": Ya & ~R & ~Gy & B,
        "any_yellow_no_red_green": Y & ~R & ~Gy & B,
        "any_yellow_or_green_no_red": yog_nr & B,
        "any_yellow_or_green_no_red_all_hours": yog_nr & G,
        "any_yellow_or_green_no_red_weekday": yog_nr & W,
        "yellow_not_all_green": yog_nr & B & ~(Ga & ~R & B),
        "yellow_resp_flag": (_any(YELLOW_RESP) | _any(GREEN_RESP)) & ~R & B,
        "yellow_cardio_flag": (_any(YELLOW_CARDIO) | _any(GREEN_CARDIO)) & ~R & B,
    }
    return df.withColumns({k: _i(v) for k, v in out.items()})


def flag_panel(panel: DataFrame) -> DataFrame:
    """Gates, components and every overall flag on the imputed panel."""
    return overall_flags(component_flags(eligibility_gates(panel)))


def pack_flags(flagged: DataFrame) -> DataFrame:
    """The flagged panel with its 0/1 columns as bits of a few integers, which are far quicker to store."""
    def bits(flags: list[str]) -> Column:
        return reduce(Column.bitwiseOR, [F.shiftleft(_f(c).cast("long"), i) for i, c in enumerate(flags)])

    return flagged.withColumns({name: bits(flags) for name, flags in PACKED.items()}).drop(*ALL_FLAGS)


def unpack_flags(packed: DataFrame) -> DataFrame:
    """The flagged panel as it was before :func:`pack_flags`."""
    flags = {c: F.getbit(name, F.lit(i)).cast("int") for name, flags in PACKED.items() for i, c in enumerate(flags)}
    return packed.withColumns(flags).drop(*PACKED)
