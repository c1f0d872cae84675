"""DataFrame-to-DataFrame operators: cleaning profiles, reports and checks."""
