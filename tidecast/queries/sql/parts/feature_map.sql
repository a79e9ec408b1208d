MAP {
    'day_of_week': day_of_week::DOUBLE, 'day_of_month': day_of_month, 'month': month,
    'is_weekend': is_weekend, 'lag_1': lag_1, 'lag_2': lag_2, 'lag_3': lag_3, 'lag_7': lag_7,
    'lag_14': lag_14, 'lag_28': lag_28, 'roll_mean_7': roll_mean_7, 'roll_std_7': roll_std_7,
    'roll_mean_14': roll_mean_14, 'roll_std_14': roll_std_14
}
