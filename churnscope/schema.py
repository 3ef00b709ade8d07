"""Names, types and value domains of the customer table and the scoring request."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 model inputs, in the order of the customer export and the scoring request.
FEATURES = [
    "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService",
    "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling",
    "PaymentMethod", "MonthlyCharges", "TotalCharges",
]
LABEL = "Churn"
POSITIVE = "Yes"
NEGATIVE = "No"

INTEGER_FEATURES = ["SeniorCitizen", "tenure"]
DOUBLE_FEATURES = ["MonthlyCharges", "TotalCharges"]
STRING_FEATURES = [f for f in FEATURES if f not in INTEGER_FEATURES + DOUBLE_FEATURES]
NUMERIC_COLUMNS = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]

# Add-on services shown in the service churn matrix.
SERVICES = ["OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
            "StreamingTV", "StreamingMovies"]

# Columns whose levels are one-hot encoded for the model, in feature-vector order.
ENCODED_CATEGORICALS = [
    "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaymentMethod",
]
TENURE_BUCKET = "Tenure_bucket"

_NO_YES = ["No", "Yes"]
_ADDON = ["No", "No internet service", "Yes"]
# Allowed levels per categorical column (exact strings).
DOMAINS: dict[str, list] = {
    "gender": ["Female", "Male"],
    "SeniorCitizen": [0, 1],
    "Partner": _NO_YES,
    "Dependents": _NO_YES,
    "PhoneService": _NO_YES,
    "MultipleLines": ["No", "No phone service", "Yes"],
    "InternetService": ["DSL", "Fiber optic", "No"],
    "OnlineSecurity": _ADDON,
    "OnlineBackup": _ADDON,
    "DeviceProtection": _ADDON,
    "TechSupport": _ADDON,
    "StreamingTV": _ADDON,
    "StreamingMovies": _ADDON,
    "Contract": ["Month-to-month", "One year", "Two year"],
    "PaperlessBilling": _NO_YES,
    "PaymentMethod": ["Bank transfer (automatic)", "Credit card (automatic)",
                      "Electronic check", "Mailed check"],
}
# Inclusive numeric ranges.
RANGES: dict[str, tuple[float, float]] = {
    "tenure": (0, 72),
    "MonthlyCharges": (0, 120),
    "TotalCharges": (0, 10000),
}


def feature_type(name: str) -> T.DataType:
    if name in INTEGER_FEATURES:
        return T.LongType()
    if name in DOUBLE_FEATURES:
        return T.DoubleType()
    return T.StringType()


FEATURE_SCHEMA = T.StructType([T.StructField(f, feature_type(f)) for f in FEATURES])
CUSTOMER_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())] + list(FEATURE_SCHEMA.fields)
    + [T.StructField(LABEL, T.StringType())])
