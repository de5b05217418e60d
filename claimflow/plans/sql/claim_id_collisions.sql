-- claim_id_collisions: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
SELECT claim_id, sum(n) AS occurrences, count(*) AS distinct_rows, count(*) > 1 AS conflicting,
       count(DISTINCT account_id) AS accounts
FROM (SELECT claim_id, account_id, loss_type, date_of_loss, submitted_at, state_of_loss, amount_of_loss,
             police_report_uploaded, pictures_needed, pictures_uploaded, record_ts, count(*) AS n
      FROM auto_fnol GROUP BY ALL)
GROUP BY claim_id HAVING sum(n) >= 2
