SELECT * EXCLUDE (family) FROM silver_rule_counts WHERE family = 'activity'
