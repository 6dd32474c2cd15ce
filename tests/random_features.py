"""Synthetic subscriber feature tables for tests."""

import numpy as np
import pyarrow as pa

from staycast.schema import QUANTITY_FEATURES, CATEGORIES, FLAG_FEATURES


def random_features(n_rows: int) -> pa.Table:
    """Generate binary, numeric and one-hot features, and a label that depends on each type."""
    rng = np.random.default_rng(7)
    columns = {name: rng.integers(0, 2, n_rows) for name in FLAG_FEATURES}
    for i, name in enumerate(QUANTITY_FEATURES):
        int_values = rng.integers(0, 5 + 40 * i, n_rows)
        columns[name] = (
            rng.normal(100, 60, n_rows) if name.endswith("_Mins") else int_values
        )
    for column, codes in CATEGORIES.items():
        sampled_codes = rng.choice(codes, n_rows)
        columns |= {
            f"{column}={code}": (sampled_codes == code).astype(int) for code in codes
        }
    margin = (
        columns["Day_Mins"] / 80
        - columns["Intl_Calls"] / 150
        + columns["Intl_Plan"]
        - 1.5
    )
    margin += 3 * columns["State=TX"] + columns["Area_Code=415"]
    churn = (rng.logistic(size=n_rows) < margin).astype(int)
    return pa.table(columns | {"Churn": churn, "User_id": np.arange(n_rows)})
