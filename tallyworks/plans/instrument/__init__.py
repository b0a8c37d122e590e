"""Validation of a 30-item instrument in two cohorts: reliability, factor structure and treatment differences."""
