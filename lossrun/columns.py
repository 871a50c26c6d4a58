"""Column name groups shared by tables, features and models."""

NUMERIC_RATING_COLUMNS = ("veh_age", "driv_age", "bonus_malus", "density", "exposure")
CATEGORICAL_RATING_COLUMNS = (
    "veh_brand",
    "veh_gas",
    "area",
    "region_code",
    "veh_power",
)
RATING_COLUMNS = NUMERIC_RATING_COLUMNS + CATEGORICAL_RATING_COLUMNS

RISK_FEATURES = (
    "log_density",
    "driv_age_sq",
    "bm_excess",
    "young_driver",
    "senior_driver",
    "new_vehicle",
)
FRAUD_FLAGS = ("high_risk_driver", "urban_area", "penalised_driver", "risk_interaction")

# Numeric inputs of the claim and severity models, and of the anomaly detectors.
MODEL_NUMERIC_FEATURES = (
    "veh_age",
    "driv_age",
    "bonus_malus",
    "exposure",
) + RISK_FEATURES
ANOMALY_NUMERIC_FEATURES = NUMERIC_RATING_COLUMNS + FRAUD_FLAGS

POLICY_COLUMNS = (
    "id_pol",
    "claim_nb",
    "exposure",
    "area",
    "veh_power",
    "veh_age",
    "driv_age",
    "bonus_malus",
    "veh_brand",
    "veh_gas",
    "density",
    "region_code",
)
CLAIM_TOTAL_COLUMNS = ("total_claim_amount", "num_claims")
TARGET_COLUMNS = ("has_claim", "claim_frequency", "avg_severity", "pure_premium")
ANALYTICAL_COLUMNS = POLICY_COLUMNS + CLAIM_TOTAL_COLUMNS + TARGET_COLUMNS

MODEL_GROUP_KEYS = ("model_name",)
