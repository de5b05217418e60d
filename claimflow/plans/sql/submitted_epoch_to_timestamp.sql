-- submitted_epoch_to_timestamp: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
SELECT DISTINCT submitted_at, make_timestamp(CAST(floor(submitted_at) AS BIGINT) * 1000000) AS submitted_ts FROM auto_fnol
