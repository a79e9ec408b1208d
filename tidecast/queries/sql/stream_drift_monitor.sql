SELECT * FROM $drift_check
