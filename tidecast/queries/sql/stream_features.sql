WITH input AS $points_in_time_order
SELECT * EXCLUDE (pos) FROM $features_of_input
