"""Column roles of the house-sale tables.

The lists below name the workload's features.  Their order matters: it fixes
slot numbers of the design matrix (numerics first, then categorical columns).
"""

from __future__ import annotations

# Categorical columns, in design order: 43 text columns, then 4 integer codes
# (building class and three years) that are treated as categories.
CATEGORICAL_TEXT = [
    "alley", "bldg_type", "bsmt_cond", "bsmt_exposure", "bsmt_fin_type1",
    "bsmt_fin_type2", "bsmt_qual", "central_air", "condition1", "condition2",
    "electrical", "exter_cond", "exter_qual", "exterior1st", "exterior2nd",
    "fence", "fireplace_qu", "foundation", "functional", "garage_cond",
    "garage_finish", "garage_qual", "garage_type", "heating", "heating_qc",
    "house_style", "kitchen_qual", "land_contour", "land_slope", "lot_config",
    "lot_shape", "ms_zoning", "mas_vnr_type", "misc_feature", "neighborhood",
    "paved_drive", "pool_qc", "roof_matl", "roof_style", "sale_condition",
    "sale_type", "street", "utilities",
]
CATEGORICAL_CODES = ["ms_sub_class", "year_built", "year_remod_add", "garage_yr_blt"]
CATEGORICAL = CATEGORICAL_TEXT + CATEGORICAL_CODES

# Numeric features, in design order (slots 0-30).
NUMERIC = [
    "first_flr_sf", "second_flr_sf", "three_ssn_porch", "bedroom_abv_gr",
    "bsmt_fin_sf1", "bsmt_fin_sf2", "bsmt_full_bath", "bsmt_half_bath",
    "bsmt_unf_sf", "enclosed_porch", "fireplaces", "full_bath", "garage_area",
    "garage_cars", "gr_liv_area", "half_bath", "kitchen_abv_gr", "lot_area",
    "lot_frontage", "low_qual_fin_sf", "mas_vnr_area", "misc_val", "mo_sold",
    "open_porch_sf", "overall_cond", "overall_qual", "pool_area", "screen_porch",
    "tot_rms_abv_grd", "total_bsmt_sf", "wood_deck_sf",
]
# The numeric features stored as doubles (the rest are integers).
DOUBLE_FEATURES = ["lot_frontage", "mas_vnr_area"]

ID = "id"
LABEL = "sale_price"
SALE_TIME = "recorded_at"
LISTING_TIME = "listed_at"
SALE_YEAR = "yr_sold"
SALE_MONTH = "mo_sold"

# Token that stands for a missing category level.
UNKNOWN_LEVEL = "unknown"

# Features every model may read: numerics and categoricals.
FEATURES = NUMERIC + CATEGORICAL

assert len(CATEGORICAL) == 47 and len(NUMERIC) == 31
assert len(set(FEATURES)) == 78


def role_of(column: str) -> str:
    """Role of a house_sales column, as reported by the table profile."""
    if column == ID:
        return "id"
    if column == LABEL:
        return "label"
    if column in (SALE_TIME, LISTING_TIME):
        return "time"
    if column in CATEGORICAL:
        return "categorical"
    if column in NUMERIC:
        return "numeric"
    return "other"

# Column order of the sales table (listings have listed_at in place of
# recorded_at and no sale_price).
SALES_LAYOUT = (
    ["id", "ms_sub_class", "ms_zoning", "lot_frontage", "lot_area", "street", "alley", "lot_shape",
     "land_contour", "utilities", "lot_config", "land_slope", "neighborhood", "condition1", "condition2",
     "bldg_type", "house_style", "overall_qual", "overall_cond", "year_built", "year_remod_add",
     "roof_style", "roof_matl", "exterior1st", "exterior2nd", "mas_vnr_type", "mas_vnr_area",
     "exter_qual", "exter_cond", "foundation", "bsmt_qual", "bsmt_cond", "bsmt_exposure",
     "bsmt_fin_type1", "bsmt_fin_sf1", "bsmt_fin_type2", "bsmt_fin_sf2", "bsmt_unf_sf", "total_bsmt_sf",
     "heating", "heating_qc", "central_air", "electrical", "first_flr_sf", "second_flr_sf",
     "low_qual_fin_sf", "gr_liv_area", "bsmt_full_bath", "bsmt_half_bath", "full_bath", "half_bath",
     "bedroom_abv_gr", "kitchen_abv_gr", "kitchen_qual", "tot_rms_abv_grd", "functional", "fireplaces",
     "fireplace_qu", "garage_type", "garage_yr_blt", "garage_finish", "garage_cars", "garage_area",
     "garage_qual", "garage_cond", "paved_drive", "wood_deck_sf", "open_porch_sf", "enclosed_porch",
     "three_ssn_porch", "screen_porch", "pool_area", "pool_qc", "fence", "misc_feature", "misc_val",
     "mo_sold", "yr_sold", "sale_type", "sale_condition", "recorded_at", "sale_price"]
)
SALES_DOUBLES = ["lot_frontage", "mas_vnr_area", "sale_price"]
TEXT_COLUMNS = CATEGORICAL_TEXT
