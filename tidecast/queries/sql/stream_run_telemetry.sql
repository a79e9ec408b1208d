SELECT * FROM $run_telemetry
