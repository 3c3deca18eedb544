"""DataFrame operators: profiles, rules, detectors, alert-table state, traffic reports."""
