"""ML models that replace the rule-based risk score and fixed tier thresholds."""
