WITH judged AS $triage_source_rows
SELECT series_id, ds, y
FROM judged
WHERE verdict = 'kept' AND series_id NOT IN (SELECT series_id FROM judged WHERE verdict = 'bad_ds')
