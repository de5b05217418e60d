-- version_time_ties: the expected result, stated in DuckDB SQL over the input tables; tests compare the job with it.
SELECT account_id, updated_at, changes, winning_seq,
       list_filter(seqs, lambda s: s <> winning_seq) AS losing_seqs
FROM (SELECT account_id, updated_at, count(*) AS changes, max(seq) AS winning_seq, list(seq ORDER BY seq) AS seqs
FROM (SELECT DISTINCT CAST(trunc(ACCOUNT_ID) AS INTEGER) AS account_id,
             date_trunc('millisecond', timezone('UTC', change_ts)) AS updated_at, seq
      FROM customers_cdc WHERE src_table = 'ORCL.ADMIN1.CUSTOMERS')
GROUP BY account_id, updated_at HAVING count(*) >= 2)
