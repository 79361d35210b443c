"""Read-only reports and audits on billing, sheets and uploads, returned as DataFrames."""
