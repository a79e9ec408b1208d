WITH input AS $points
SELECT * EXCLUDE (price, promo, pos, n) FROM $features_of_input
