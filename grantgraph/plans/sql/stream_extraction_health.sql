-- uses: answered_calls
SELECT make_timestamp(epoch_us(called_at))::DATE AS call_day, endpoint, count(*) AS n_calls,
       count(*) - count(results) AS n_failed, count(*) FILTER (len(results) = 0) AS n_empty,
       coalesce(sum(len(results)), 0)::BIGINT AS n_records
FROM answered_calls
GROUP BY 1, 2
