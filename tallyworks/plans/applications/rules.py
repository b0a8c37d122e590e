"""Business rules for the application reports: filters and mappings of the application system's codes."""

from datetime import date

from tallyworks.functions.expressions import is_in, literal

REPORT_START_DATE = date(2018, 1, 1)

# Post-approval status codes, and the application types that identify a first-time applicant.
APPROVED_CODES = (5, 8, 11, 24)
FIRST_TIME_TYPES = ("New", "Resubmitted")

# Anything above this is a founding year entered as an age.
MAX_YEARS_IN_BUSINESS = 400

IS_REPORTED = f"application_date >= {literal(REPORT_START_DATE)}"
IS_APPROVED = is_in("app_status", APPROVED_CODES)
IS_BANKRUPT = "bankrupt = 1"
IS_VALID_BUSINESS = "upper(business_name) <> 'TEST'"

APP_TYPE = f"IF({is_in('app_type', FIRST_TIME_TYPES)}, 'New', 'Subsequent')"
SALES_CHANNEL = "IF(last_name = 'Outside', 'Outside', 'InHouse')"
