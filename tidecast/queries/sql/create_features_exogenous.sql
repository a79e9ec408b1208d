WITH input AS $points
SELECT * EXCLUDE (pos, n) FROM $features_of_input WHERE NOT isnan(price) AND promo IS NOT NULL
