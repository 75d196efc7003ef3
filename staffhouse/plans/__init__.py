"""Load plans, reports and audits built from the operators."""
