"""Clinical constants used as default parameters by the operators.

All of them are plain literals so a site can override any one of them by
passing its own value to the operator that uses it.
"""

from __future__ import annotations

# Inclusive plausibility bounds for respiratory settings (FiO2 as a fraction).
RESP_BOUNDS = {
    "fio2_set": (0.21, 1.0),
    "resp_rate_set": (0.0, 60.0),
    "resp_rate_obs": (0.0, 100.0),
    "peep_set": (0.0, 50.0),
    "lpm_set": (0.0, 60.0),
}

# Inclusive plausibility bounds per vital category.
VITAL_BOUNDS = {
    "height_cm": (76.0, 255.0),
    "weight_kg": (20.0, 1100.0),
    "spo2": (60.0, 100.0),
    "map": (0.0, 150.0),
    "dbp": (0.0, 200.0),
    "sbp": (0.0, 300.0),
    "heart_rate": (0.0, 300.0),
    "respiratory_rate": (0.0, 60.0),
}

# Vital categories summarised per hour, in output column order.
HOURLY_VITALS = ["heart_rate", "respiratory_rate", "sbp", "dbp", "map", "spo2", "weight_kg", "height_cm"]

# Inclusive bounds of converted vasopressor doses (mcg/kg/min; vasopressin units/min).
PRESSOR_BOUNDS = {
    "norepinephrine": (0.0, 3.0),
    "epinephrine": (0.0, 0.1),
    "phenylephrine": (0.0, 5.0),
    "dopamine": (0.0, 20.0),
    "angiotensin": (0.0, 0.2),
    "vasopressin": (0.0, 0.1),
}

# Vasopressors of the hourly panel, in norepinephrine-equivalent term order.
PRESSORS = ["norepinephrine", "epinephrine", "phenylephrine", "dopamine", "vasopressin", "angiotensin"]

# Norepinephrine-equivalent weights: NE = norepinephrine + epinephrine
# + phenylephrine / 10 + dopamine / 100 + vasopressin * 2.5 + angiotensin * 10.
NE_TERMS = [
    ("norepinephrine", "mul", 1.0),
    ("epinephrine", "mul", 1.0),
    ("phenylephrine", "div", 10.0),
    ("dopamine", "div", 100.0),
    ("vasopressin", "mul", 2.5),
    ("angiotensin", "mul", 10.0),
]

# Unit conversion to each drug's standard unit, by lower-cased unit text.
# Each entry is (factor, weight_power): converted = dose * factor * weight ** weight_power.
CATECHOLAMINE_UNITS = {
    "mcg/kg/min": (1.0, 0),
    "mcg/kg/hr": (1.0 / 60.0, 0),
    "mg/kg/hr": (1000.0 / 60.0, 0),
    "mg/kg/min": (1000.0, 0),
    "mcg/min": (1.0, -1),
    "mg/hr": (1000.0 / 60.0, -1),
}
ANGIOTENSIN_UNITS = {
    "ng/kg/min": (1.0 / 1000.0, 0),
    "ng/kg/hr": (1.0 / 60000.0, 0),
    "mcg/kg/min": (1.0, 0),
}
VASOPRESSIN_UNITS = {
    "units/min": (1.0, 0),
    "units/hr": (1.0 / 60.0, 0),
    "units/hour": (1.0 / 60.0, 0),
    "milliunits/min": (1.0 / 1000.0, 0),
    "milliunits/hr": (1.0 / 60000.0, 0),
    "milliunits/kg/min": (1.0 / 1000.0, 1),
    "milliunits/kg/hr": (1.0 / 60000.0, 1),
}
DOSE_UNITS = {
    "norepinephrine": CATECHOLAMINE_UNITS,
    "epinephrine": CATECHOLAMINE_UNITS,
    "phenylephrine": CATECHOLAMINE_UNITS,
    "dopamine": CATECHOLAMINE_UNITS,
    "dobutamine": CATECHOLAMINE_UNITS,
    "metaraminol": CATECHOLAMINE_UNITS,
    "angiotensin": ANGIOTENSIN_UNITS,
    "vasopressin": VASOPRESSIN_UNITS,
}

ANTIHYPERTENSIVES = ["nicardipine", "nitroprusside", "clevidipine"]
PARALYTICS = ["cisatracurium", "vecuronium", "rocuronium"]
# Paralytics whose long runs exclude a stay under the older cohort rule.
RUN_PARALYTICS = ["cisatracurium", "vecuronium"]

# Drugs profiled by the dose summary.
SUMMARY_DRUGS = PRESSORS + ["milrinone"] + ANTIHYPERTENSIVES + PARALYTICS

# Acceptable infusion units per drug for the unit audit (exact text).
AUDIT_UNITS = {
    "norepinephrine": ["mcg/kg/min", "mcg/kg/hr", "mg/kg/hr", "mcg/min", "mg/hr"],
    "epinephrine": ["mcg/kg/min", "mcg/kg/hr", "mg/kg/hr", "mcg/min", "mg/hr"],
    "phenylephrine": ["mcg/kg/min", "mcg/kg/hr", "mg/kg/hr", "mcg/min", "mg/hr"],
    "dopamine": ["mcg/kg/min", "mcg/kg/hr", "mg/kg/hr", "mcg/min", "mg/hr"],
    "dobutamine": ["mcg/kg/min", "mcg/kg/hr", "mg/kg/hr", "mcg/min", "mg/hr"],
    "metaraminol": ["mg/hr", "mcg/min"],
    "angiotensin": ["ng/kg/min", "ng/kg/hr"],
    "vasopressin": [
        "units/min", "units/hr", "milliunits/min", "milliunits/hr", "milli-units/kg/hr",
        "milli-units/min", "milli-units/hr", "milli-units/kg/h", "milliunits/kg/h",
        "milli-units/kg/min", "milliunits/kg/min",
    ],
}

# Race labels and their descriptive groups (exact, case-sensitive).
RACE_GROUPS = {
    "Black or African American": "Black",
    "Black or African-American": "Black",
    "White": "White",
    "Asian": "Other",
    "American Indian or Alaska Native": "Other",
    "Native Hawaiian or Other Pacific Islander": "Other",
    "Other": "Other",
    "Unknown": "Other",
}

# FiO2 assumed for nasal-cannula oxygen at 1 to 10 litres per minute.
CANNULA_FIO2 = {1: 0.24, 2: 0.28, 3: 0.32, 4: 0.36, 5: 0.40, 6: 0.44, 7: 0.48, 8: 0.52, 9: 0.56, 10: 0.60}

# Respiratory devices, most intensive first, for the severity score.
DEVICE_RANK = ["imv", "nippv", "cpap", "high flow nc", "face mask", "trach collar", "nasal cannula", "other", "room air"]

# Mode categories that identify a ventilator when the device is missing.
VENT_MODES = ["simv", "pressure-regulated volume control", "assist control-volume control"]
ACVC = "assist control-volume control"

# Severity-score bounds for labs and vitals (inclusive).
SCORE_LAB_BOUNDS = {
    "creatinine": (0.0, 20.0),
    "bilirubin_total": (0.0, 80.0),
    "po2_arterial": (30.0, 700.0),
    "platelet_count": (0.0, 2000.0),
}
SCORED_PRESSORS = ["norepinephrine", "epinephrine", "dopamine", "dobutamine"]

# Categories that a site's tables must hold: category column, value column, names.
REQUIRED_CATEGORIES = {
    "vitals": ("vital_category", "vital_value", ["heart_rate", "respiratory_rate", "sbp", "dbp", "map", "spo2", "weight_kg", "height_cm"]),
    "labs": ("lab_category", "lab_value_numeric", ["lactate", "creatinine", "bilirubin_total", "po2_arterial", "platelet_count"]),
    "medication_admin_continuous": ("med_category", "med_dose", [
        "norepinephrine", "epinephrine", "phenylephrine", "vasopressin", "dopamine", "angiotensin", "nicardipine", "nitroprusside",
        "clevidipine", "cisatracurium", "vecuronium", "rocuronium",
    ]),
    "patient_assessments": ("assessment_category", "numerical_value", ["gcs_total"]),
}
