SELECT report_id FROM monitor_files
QUALIFY row_number() OVER (PARTITION BY series_id, kind ORDER BY written_at DESC, report_id DESC) = 1
