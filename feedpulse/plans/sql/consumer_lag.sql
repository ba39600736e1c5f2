-- consumer_lag: DuckDB statement of the job's result over the stored tables, registered as views.
with c as (select distinct * from stream_commits),
q as (select query_id, partition, max(end_offset) filter (where committed_at is not null) as committed,
             max(committed_at) as last_commit_at, min(start_offset) as first_offset from c group by all),
e as (select partition, max("offset") + 1 as log_end from post_messages group by all)
select q.query_id, q.partition, q.committed, q.last_commit_at, e.log_end,
       e.log_end - coalesce(q.committed, q.first_offset) as lag
from q left join e using (partition)
