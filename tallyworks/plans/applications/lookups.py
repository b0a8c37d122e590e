"""Join key relationships that the reports depend on."""

from tallyworks.operators.integrity import Lookup

REPORT_LOOKUPS = (
    Lookup("applications.account_id", "accounts.account_id"),
    Lookup("loans.account_id", "accounts.account_id"),
    Lookup("applications.rep_id", "representatives.rep_id"),
    Lookup("accounts.rep_id", "representatives.rep_id"),
    Lookup("accounts.industry_id", "industries.industry4"),
    Lookup("accounts.prospect_industry_id", "industries.industry4"),
    Lookup("applications.app_id", "loans.app_id"),
    Lookup("offers.app_id", "applications.app_id"),
    Lookup("applications.account_id", "credit_reports.account_id"),
    Lookup("loans.loan_id", "credit_reports.loan_id"),
)
