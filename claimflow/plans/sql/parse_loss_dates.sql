-- parse_loss_dates: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
SELECT DISTINCT date_of_loss, CASE WHEN regexp_full_match(date_of_loss, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(date_of_loss, '%Y-%m-%d') AS DATE) END AS parsed FROM auto_fnol
