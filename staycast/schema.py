"""Feature names, category values and table schemas shared by all jobs."""

# Call types that count towards usage, in feature order.
CALL_TYPES = ("Day", "Eve", "Night", "Intl")

# Area codes that get a one-hot indicator column.
AREA_CODES = (408, 415, 510)

# Postal codes of the fifty US states and DC, in alphabetical order.
STATES = tuple(
    "AK AL AR AZ CA CO CT DC DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS "
    "MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY".split()
)

# Model input features. FEATURES defines their order in vectors, files and saved models.
FLAG_FEATURES = ("Intl_Plan", "VMail_Plan")
COUNT_FEATURES = ("VMail_Message", "CustServ_Calls")
USAGE_FEATURES = tuple(
    f"{call_type}_{measure}"
    for call_type in CALL_TYPES
    for measure in ("Mins", "Calls")
)
QUANTITY_FEATURES = COUNT_FEATURES + USAGE_FEATURES
NUMERIC_FEATURES = FLAG_FEATURES + QUANTITY_FEATURES
CATEGORIES = {"Area_Code": AREA_CODES, "State": STATES}
INDICATOR_FEATURES = tuple(
    f"{column}={code}" for column, codes in CATEGORIES.items() for code in codes
)
FEATURES = NUMERIC_FEATURES + INDICATOR_FEATURES

# A subscriber is predicted to churn when the probability is strictly above this threshold.
DECISION_THRESHOLD = 0.5

# A model may be released only if each of these metrics is strictly above its threshold.
RELEASE_THRESHOLDS = {"recall": 0.7, "accuracy": 0.9, "precision": 0.9}

# Default random seed for splitting, sampling and training.
DEFAULT_SEED = 1729

# Input table schemas, mapping column name to Spark type. Names are matched case-insensitively.
TABLE_SCHEMAS = {
    "subscribers": {
        "user_id": "bigint",
        "state": "string",
        "area_code": "int",
        "intl_plan": "string",
        "vmail_plan": "string",
        "vmail_message": "bigint",
        "custserv_calls": "bigint",
        "churn": "string",
    },
    "calls": {
        "user_id": "bigint",
        "call_type": "string",
        "duration": "double",
        "started_at": "timestamp",
        "load_date": "date",
    },
    "score_requests": {
        "request_id": "bigint",
        "endpoint_id": "string",
        "received_at": "timestamp",
        "body": "string",
    },
    "training_runs": {
        "entity_id": "string",
        "workflow_id": "string",
        "status": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "artefact_id": "string",
        "params": "struct<lr: double, num_leaves: int, n_estimators: int>",
    },
    "run_predictions": {
        "run_id": "string",
        "user_id": "bigint",
        "label": "int",
        "prob": "double",
    },
    "model_nodes": {
        "node_id": "string",
        "model_name": "string",
        "tree_index": "int",
        "node_depth": "int",
        "is_leaf": "boolean",
        "feature": "string",
        "threshold": "double",
        "left_id": "string",
        "right_id": "string",
        "leaf_value": "double",
        "cover": "bigint",
    },
}

# The columns of ``calls`` that usage features are built from.
USAGE_INPUT_SCHEMA = {
    name: TABLE_SCHEMAS["calls"][name] for name in ("user_id", "call_type", "duration")
}


def _feature_type(name: str) -> str:
    if name.endswith("_Mins"):
        return "double"
    return "bigint" if name in QUANTITY_FEATURES else "int"


# The preprocessed schema is the subscribers schema with integer-encoded flags plus usage columns.
USAGE_COLUMNS = {name.lower(): _feature_type(name) for name in USAGE_FEATURES}
FLAG_COLUMNS = (*(name.lower() for name in FLAG_FEATURES), "churn")
PREPROCESSED_SCHEMA = (
    TABLE_SCHEMAS["subscribers"] | dict.fromkeys(FLAG_COLUMNS, "int") | USAGE_COLUMNS
)

# Schemas of the two CSV files exchanged with external systems, mapping header name to Spark type.
FEATURE_FILE_SCHEMA = {name: _feature_type(name) for name in FEATURES} | {
    "Churn": "int",
    "User_id": "bigint",
}
SCORE_FILE_SCHEMA = {"User_id": "bigint", "Prob": "double"}
