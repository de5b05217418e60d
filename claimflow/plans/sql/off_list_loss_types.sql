-- off_list_loss_types: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
SELECT loss_type, count(*) AS claims, CAST(sum(amount_of_loss) AS BIGINT) AS total_loss
FROM auto_fnol WHERE loss_type NOT IN ('ACCIDENT', 'THEFT', 'OTHER') OR loss_type IS NULL GROUP BY loss_type
