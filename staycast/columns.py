"""Column names shared across the library."""

# Identifies a stay: a sequence of closely spaced hospitalizations for one patient.
STAY_ID = "hospitalization_join_id"

# A prediction id is unique only within its task.
PREDICTION_KEYS = ["task", "prediction_id"]

DEMOGRAPHIC_COLUMNS = [
    "age_at_admission",
    "sex_category",
    "race_category",
    "ethnicity_category",
]
