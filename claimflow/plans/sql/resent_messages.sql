-- resent_messages: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
SELECT min(msg_offset) AS first_offset, msg_key, count(*) AS copies,
       timezone('UTC', min(record_ts)) AS first_ts, timezone('UTC', max(record_ts)) AS last_ts
FROM fnol_messages WHERE msg_value IS NOT NULL
GROUP BY msg_key, msg_value HAVING count(*) >= 2
