"""Models fitted on build history: risk, duration, load, job clustering, failure attribution and anomaly detection."""
