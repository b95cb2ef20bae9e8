"""Star schema sales reports and promotion reports."""
