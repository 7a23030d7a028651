-- The trial log as CSV gives it back: unchanged, but with null for NaN.
SELECT * REPLACE (
    nullif(learning_rate, 'NaN') AS learning_rate, nullif(dropout_rate, 'NaN') AS dropout_rate,
    nullif(val_mae, 'NaN') AS val_mae, nullif(val_mape, 'NaN') AS val_mape, nullif(val_r2, 'NaN') AS val_r2,
    nullif(time_seconds, 'NaN') AS time_seconds
)
FROM trial_log
