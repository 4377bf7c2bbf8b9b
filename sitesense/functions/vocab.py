"""Documented category vocabularies of the telemetry exports.

Values outside these lists (other case, surrounding spaces, unlisted
values, NULL) count as unknown. Matching is exact.
"""

UNKNOWN = "UNKNOWN"

# Measurement trigger types (qd_state.STYPE).
STYPE = ("LOCATION", "NF_BOOST_TECHNOLOGY", "NF_SERVICE", "NF_BOOST_COVERAGE",
         "TIMER", "WORKER", "UNKNOWN")
# Serving-cell network types (qd_state_cell.TYPE).
TYPE = ("GSM", "LTE", "UNKNOWN", "WCDMA")
# Location providers (qd_state_gps.SOURCE).
SOURCE = ("FUSED", "GPS", "NET")
# Battery charging states (qd_state_batt.BATT_CHARGE).
BATT_CHARGE = ("CHARGING", "FULL", "NOT_CHARGING", "UNCHARGING", "UNKNOWN")
# Activity recognition states (qd_state.ACTIVITY_STATE and its neighbours).
ACTIVITY = ("IN_VEHICLE", "ON_BICYCLE", "ON_FOOT", "STILL", "TILTING",
            "WALKING", "UNKNOWN")
# Parts of the day derived from the local hour.
TIME_DAY = ("MORNING", "AFTERNOON", "NIGHT")

# Category columns of the feature set and the vocabulary each is restricted to.
CATEGORY_VOCABULARIES = {
    "STYPE": STYPE,
    "TYPE": TYPE,
    "SOURCE": SOURCE,
    "BATT_CHARGE": BATT_CHARGE,
    "ACTIVITY_STATE": ACTIVITY,
    "LAG_ACTIVITY": ACTIVITY,
    "LEAD_ACTIVITY": ACTIVITY,
    "TIME_DAY": TIME_DAY,
}
