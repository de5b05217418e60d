-- account_claim_counts: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
SELECT account_id, count(*) AS claims, CAST(sum(amount_of_loss) AS BIGINT) AS total_loss,
       count(*) / (SELECT count(*) FROM auto_fnol) AS share
FROM auto_fnol GROUP BY account_id
