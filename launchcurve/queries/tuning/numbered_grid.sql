-- Per search, all combinations of an enclosing query's "choices": search_id, param_name, param_value, sort_key.
SELECT search_id,
       (row_number() OVER (
           PARTITION BY search_id ORDER BY r.sort_key, l.sort_key, u.sort_key, d.sort_key, b.sort_key
       ))::INT AS trial,
       r.param_value AS learning_rate, l.param_value::INT AS num_layers, u.param_value::INT AS hidden_units,
       d.param_value AS dropout_rate, b.param_value::INT AS batch_size
FROM (FROM choices WHERE param_name = 'learning_rate') AS r
JOIN (FROM choices WHERE param_name = 'num_layers') AS l USING (search_id)
JOIN (FROM choices WHERE param_name = 'hidden_units') AS u USING (search_id)
JOIN (FROM choices WHERE param_name = 'dropout_rate') AS d USING (search_id)
JOIN (FROM choices WHERE param_name = 'batch_size') AS b USING (search_id)
