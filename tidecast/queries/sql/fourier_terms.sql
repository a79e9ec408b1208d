SELECT row_id, series_id, ds, t_days,
       flatten([[sin(2 * pi() * k * t_days), cos(2 * pi() * k * t_days)]
                FOR k IN range(1, 5)]) AS daily_terms,
       flatten([[sin(2 * pi() * k * t_days / 7), cos(2 * pi() * k * t_days / 7)]
                FOR k IN range(1, 4)]) AS weekly_terms,
       flatten([[sin(2 * pi() * k * t_days / 365.25), cos(2 * pi() * k * t_days / 365.25)]
                FOR k IN range(1, 11)]) AS yearly_terms
FROM (SELECT *, epoch_us(ds) / 86400e6 AS t_days FROM $points)
