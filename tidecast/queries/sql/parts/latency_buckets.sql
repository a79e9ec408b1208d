SELECT unnest(bounds) AS upper_bound, generate_subscripts(bounds, 1) AS bucket_no
FROM (SELECT [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10,
              'inf'::DOUBLE] AS bounds)
